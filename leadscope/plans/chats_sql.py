"""Independent SQL statements (DuckDB dialect) of the chat reports, with the jobs' default parameters."""

from .broadcast_sql import BROADCAST_LEADS_CTE, _business_minutes, _json_scalar

CHAT_WAITS_SQL = f"""
with ev as (
  select distinct on (event_id) e.*, s.broadcast_zone from crm_events e join brand_settings s using (dataset)
  where name in ('chat_inbound_message_received', 'chat_outbound_message_sent')),
rep as (
  select dataset, internal_customer_id, timestamp as respondido, first({_json_scalar('data', 'agent_name')} order by event_id) as agente
  from ev where name = 'chat_outbound_message_sent' group by all),
msg as (select * from ev where name = 'chat_inbound_message_received'),
answered as (
  select m.dataset, m.internal_customer_id, m.event_id, m.timestamp, m.broadcast_zone, r.respondido, r.agente
  from msg m asof left join rep r
    on r.dataset = m.dataset and r.internal_customer_id = m.internal_customer_id and r.respondido > m.timestamp),
waits as (
  select dataset, internal_customer_id, min(timestamp) as espera_desde, count(*) as mensajes, respondido, agente,
    timezone(any_value(broadcast_zone), min(timestamp)) as a, timezone(any_value(broadcast_zone), respondido) as b
  from answered group by dataset, internal_customer_id, respondido, agente)
select dataset, internal_customer_id, espera_desde, mensajes, respondido, agente, cast({_business_minutes('a', 'b')} as bigint) as minutos_habiles
from waits"""

BROADCAST_FOLLOWUPS_SQL = BROADCAST_LEADS_CTE + f""",
later as (
  select f.dataset, f.internal_customer_id, r.event_id, timezone(f.zone, f.t_any) as a, timezone(f.zone, r.timestamp) as b
  from firsts f join rep r on r.dataset = f.dataset and r.internal_customer_id = f.internal_customer_id and r.timestamp > f.t_any),
counts as (
  select dataset, internal_customer_id, count(distinct event_id) as n from later
  where coalesce({_business_minutes('a', 'b')}, 0) <= 600 group by all)
select f.dataset, f.internal_customer_id, timezone(f.zone, f.t_any) as primera_respuesta, coalesce(n, 0) as respuestas_posteriores
from firsts f left join counts using (dataset, internal_customer_id)"""

#: A minute counts once its end is reached, so the 240th end of an open minute after the start is when the alert is due.
LATE_REPLY_ALERTS_SQL = f"""
with waits as materialized (
  select w.*, s.broadcast_zone as zone, timezone(s.broadcast_zone, espera_desde) as a, coalesce(respondido, (select max(timestamp) from crm_events)) as until
  from ({CHAT_WAITS_SQL}) w join brand_settings s using (dataset)),
late as materialized (select * from waits where {_business_minutes('a', 'timezone(zone, until)')} >= 240)
select dataset, internal_customer_id, espera_desde, timezone(zone, list_filter(
  generate_series(date_trunc('minute', a) + interval 1 minute, date_trunc('minute', a) + interval 5 day, interval 1 minute),
  lambda m: isodow(m) <= 5 and m::time > TIME '08:00' and m::time <= TIME '18:00')[240]) as alerta, respondido
from late"""
