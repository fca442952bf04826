"""Independent SQL statements (DuckDB dialect) of the broadcast reports.

They restate each report the way a warehouse analyst would write it: a
self-join of events on their anchors, one row per calendar day for business
minutes, ``row_number`` for the latest profile.  Tests run them over the same
tables, registered as views under the table names, and compare with the
Spark jobs using the jobs' default parameters.
"""

from ..functions.text import WHITE_SPACE_CLASS
from .broadcast import DEFAULT_EXCLUDED_AGENTS, DEFAULT_SINCE


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def _json_scalar(doc: str, field: str) -> str:
    valid = f"case when json_valid({doc}) then {doc} end"
    return (f"case when json_type({valid}, '$.{field}') not in ('OBJECT', 'ARRAY', 'NULL') "
            f"then json_extract_string({valid}, '$.{field}') end")


def _business_minutes(a: str, b: str) -> str:
    days = f"generate_series({a}::date::timestamp, {b}::date::timestamp, interval 1 day)"
    per_day = (f"greatest(0, date_diff('minute', greatest({a}, d + interval 8 hour), "
               f"least({b}, d + interval 18 hour)))")
    work = f"list_filter({days}, lambda d: isodow(d) <= 5)"
    return (f"case when {a} is null or {b} is null or len({work}) = 0 then null "
            f"else list_sum(list_transform({work}, lambda d: {per_day})) end")


_EXCLUDED = ", ".join(f"'{a}'" for a in DEFAULT_EXCLUDED_AGENTS)
_SINCE = f"TIMESTAMPTZ '{DEFAULT_SINCE}+00'"

# CTEs ending in ``leads``: one row per accepted, anchored customer.
BROADCAST_LEADS_CTE = f"""
with s as (select * from brand_settings where broadcast_event is not null),
prof as (
  select p.*, s.promo_value, s.requires_accepted_flag, s.has_attitude, s.has_objection
  from lead_profiles p join s using (dataset)),
acc as (
  select distinct dataset, internal_customer_id from prof
  where lower({_trim('promo')}) = promo_value
    and (not requires_accepted_flag or lower({_trim('promo_aceptada')}) = 'true')),
latest as (
  select * from prof
  qualify row_number() over (partition by dataset, internal_customer_id
    order by _created_at desc, last_name desc nulls last, id desc nulls last,
             agente_asignado desc nulls last, etapa_funnel desc nulls last,
             actitud_preaprobacion desc nulls last, objecion_preaprobacion desc nulls last) = 1),
ev as (
  select e.*, s.broadcast_event, s.broadcast_zone from crm_events e join s using (dataset)
  where e.timestamp >= {_SINCE}),
anchor as (
  select dataset, internal_customer_id, min(timestamp) as t0, any_value(broadcast_zone) as zone
  from ev where name = broadcast_event group by dataset, internal_customer_id),
rep as (
  select dataset, internal_customer_id, timestamp, event_id, {_json_scalar('data', 'agent_name')} as agent
  from ev where name = 'chat_outbound_message_sent'),
firsts as (
  select a.dataset, a.internal_customer_id, a.t0, a.zone,
    min(r.timestamp) filter (where r.agent is not null and r.agent not in ({_EXCLUDED})) as t_com,
    first(r.agent order by r.timestamp, r.event_id)
      filter (where r.agent is not null and r.agent not in ({_EXCLUDED})) as ag,
    min(r.timestamp) as t_any
  from anchor a left join rep r
    on r.dataset = a.dataset and r.internal_customer_id = a.internal_customer_id and r.timestamp > a.t0
  group by a.dataset, a.internal_customer_id, a.t0, a.zone),
loc as (
  select f.*, timezone(zone, t0) as la, timezone(zone, t_com) as lc, timezone(zone, t_any) as ly
  from firsts f),
mins as (
  select l.*, {_business_minutes('la', 'lc')} as m_com, {_business_minutes('la', 'ly')} as m_any from loc l),
leads as (
  select m.dataset, m.internal_customer_id, lt.last_name as apellido, lt.id as telefono,
    lt.agente_asignado, m.la as fecha_difusion, dayname(m.la) as dia_semana_difusion,
    m.lc as fecha_primera_respuesta, m.ag as agente_respuesta,
    cast(case when m.t_com is not null then 1 else 0 end as integer) as respondio_agente,
    cast(m.m_com as bigint) as minutos_habiles_respuesta,
    cast(coalesce(m.m_com, m.m_any) as bigint) as minutos_habiles_respuesta_todos,
    case when m.m_com is null then 'Sin respuesta' when m.m_com < 30 then '< 30 min'
         when m.m_com < 60 then '30-60 min' when m.m_com < 120 then '1-2 horas'
         when m.m_com < 240 then '2-4 horas' else '> 4 horas' end as bucket_respuesta,
    case when lt.has_objection then lt.objecion_preaprobacion end as objecion_preaprobacion,
    case when lt.has_attitude then lt.actitud_preaprobacion end as actitud_preaprobacion,
    lt.etapa_funnel
  from mins m join acc using (dataset, internal_customer_id)
  join latest lt using (dataset, internal_customer_id))
"""

BROADCAST_LEADS_SQL = BROADCAST_LEADS_CTE + "select * from leads"

ACCEPTED_CUSTOMERS_SQL = BROADCAST_LEADS_CTE + "select dataset, internal_customer_id from acc"

FIRST_BROADCAST_SQL = BROADCAST_LEADS_CTE + """
select dataset, internal_customer_id, t0 as ts_difusion_utc, timezone(zone, t0) as ts_difusion_local
from anchor"""

FIRST_REPLY_AFTER_BROADCAST_SQL = BROADCAST_LEADS_CTE + """
select dataset, internal_customer_id, t0 as anchor_utc, t_com as first_commercial_utc, ag as agente,
       t_any as first_any_utc
from firsts"""

BUSINESS_MINUTES_TO_ANY_REPLY_SQL = BROADCAST_LEADS_CTE + """
select dataset, internal_customer_id, la as desde, ly as hasta, cast(m_any as bigint) as minutos
from mins"""

# Customers targeted by the promo, per brand.
_TARGETED_CTE = f"""
with s as (select * from brand_settings where broadcast_event is not null),
targeted as (
  select p.dataset, p.internal_customer_id from lead_profiles p join s using (dataset)
  where lower({_trim('p.promo')}) = s.promo_value
  union
  select e.dataset, e.internal_customer_id from crm_events e join s using (dataset)
  where e.name = 'chat_outbound_template_failed' and e.timestamp >= {_SINCE}
    and {_json_scalar('e.data', 'message_template')} = s.promo_value),
per_brand as (
  select s.dataset, cast(count(t.internal_customer_id) as bigint) as total_enviados
  from s left join targeted t using (dataset) group by s.dataset)
"""

BROADCAST_TOTAL_SENT_SQL = _TARGETED_CTE + "select * from per_brand"

TOTAL_SENT_ALL_BRANDS_SQL = _TARGETED_CTE + """
select cast((select sum(total_enviados) from per_brand) as bigint) as suma_marcas,
       cast((select count(distinct internal_customer_id) from targeted) as bigint) as distintos"""

_L = BROADCAST_LEADS_CTE

BROADCAST_KPIS_SQL = _TARGETED_CTE.replace("with s as", "with s0 as (select 1),\ns as", 1) + "," + \
    _L.strip()[len("with "):].replace("s as (select * from brand_settings where broadcast_event is not null),", "", 1) + """
select cast(count(*) as bigint) as total,
  cast(coalesce(sum(respondio_agente), 0) as bigint) as respondio,
  case when count(*) > 0 then sum(respondio_agente) * 100.0 / count(*) else 0.0 end as pct_respondio,
  cast(count(*) - coalesce(sum(respondio_agente), 0) as bigint) as no_comercial,
  case when count(*) > 0 then (count(*) - sum(respondio_agente)) * 100.0 / count(*) else 0.0 end as pct_no_comercial,
  cast(count(*) filter (where minutos_habiles_respuesta_todos is null) as bigint) as sin_respuesta,
  case when count(*) > 0 then count(*) filter (where minutos_habiles_respuesta_todos is null) * 100.0 / count(*)
       else 0.0 end as pct_sin_respuesta,
  coalesce(avg(minutos_habiles_respuesta_todos / 60.0), 0.0) as media_h,
  coalesce(median(minutos_habiles_respuesta_todos / 60.0), 0.0) as mediana_h,
  (select cast(sum(total_enviados) as bigint) from per_brand) as total_enviados,
  case when (select sum(total_enviados) from per_brand) > 0
       then count(*) * 100.0 / (select sum(total_enviados) from per_brand) else 0.0 end as pct_aceptados
from leads"""

BRAND_RESPONSE_SQL = _L + """
select dataset, cast(count(*) as bigint) as total, cast(sum(respondio_agente) as bigint) as respondio,
  cast(count(*) - sum(respondio_agente) as bigint) as no_respondio,
  sum(respondio_agente) * 100.0 / count(*) as pct_resp
from leads group by dataset"""

BRAND_RESPONSE_LONG_SQL = _L + """
select dataset, 'Con respuesta' as estado, cast(sum(respondio_agente) as bigint) as count from leads group by dataset
union all
select dataset, 'Sin respuesta', cast(count(*) - sum(respondio_agente) as bigint) from leads group by dataset"""

BRAND_BUCKETS_SQL = _L + """
select dataset, bucket_respuesta,
  cast(case bucket_respuesta when '< 30 min' then 1 when '30-60 min' then 2 when '1-2 horas' then 3
       when '2-4 horas' then 4 when '> 4 horas' then 5 when 'Sin respuesta' then 6 end as integer) as ord,
  cast(count(*) as bigint) as count,
  count(*) * 100.0 / sum(count(*)) over (partition by dataset) as pct
from leads group by dataset, bucket_respuesta"""

_RESPONDED = f"""responded as (
  select * from leads where respondio_agente = 1
    and not coalesce(agente_respuesta in ({_EXCLUDED}), false))"""

AGENT_TOP_RESPONSES_SQL = _L + "," + _RESPONDED + """
select agente_respuesta, cast(count(*) as bigint) as n from responded where agente_respuesta is not null
group by agente_respuesta order by n desc, agente_respuesta asc limit 15"""

AGENT_RESPONSE_TIME_SQL = _L + "," + _RESPONDED + """
select agente_respuesta as agente, cast(count(*) as bigint) as n, avg(minutos_habiles_respuesta) as avg_min,
  avg(minutos_habiles_respuesta) / 60.0 as avg_h
from responded where minutos_habiles_respuesta is not null and agente_respuesta is not null
group by agente_respuesta order by n desc, agente asc limit 15"""

AGENT_SUMMARY_SQL = _L + "," + _RESPONDED + """
select agente_respuesta as agente, cast(count(*) as bigint) as respuestas,
  round_even(sum(minutos_habiles_respuesta) / (60.0 * count(minutos_habiles_respuesta)), 1) as tiempo_prom_h
from responded where agente_respuesta is not null group by agente_respuesta"""

NO_RESPONSE_KPIS_SQL = _L + """
select cast(count(*) filter (where respondio_agente = 0) as bigint) as sin_respuesta,
  case when count(*) > 0 then count(*) filter (where respondio_agente = 0) * 100.0 / count(*) else 0.0 end as pct,
  (select dataset from leads where respondio_agente = 0 group by dataset
   order by count(*) desc, dataset asc limit 1) as marca_top
from leads"""

NO_RESPONSE_BY_BRAND_SQL = _L + """
select dataset, cast(count(*) filter (where respondio_agente = 0) as bigint) as sin_respuesta,
  cast(count(*) as bigint) as total,
  count(*) filter (where respondio_agente = 0) * 100.0 / count(*) as pct
from leads group by dataset having count(*) filter (where respondio_agente = 0) > 0"""

NO_RESPONSE_BY_AGENT_SQL = _L + """
select agente_asignado, cast(count(*) as bigint) as n from leads
where respondio_agente = 0 and agente_asignado is not null
group by agente_asignado order by n desc, agente_asignado asc limit 15"""

NO_RESPONSE_BY_ATTITUDE_SQL = _L + """
select actitud_preaprobacion, cast(count(*) as bigint) as n from leads
where respondio_agente = 0 and actitud_preaprobacion is not null group by actitud_preaprobacion"""

ATTITUDE_DISTRIBUTION_SQL = _L + """
select actitud_preaprobacion, cast(count(*) as bigint) as n from leads
where actitud_preaprobacion is not null group by actitud_preaprobacion"""

OBJECTION_DISTRIBUTION_SQL = _L + """
select objecion_preaprobacion, cast(count(*) as bigint) as n from leads
where objecion_preaprobacion is not null group by objecion_preaprobacion"""

BUCKETS_BY_WEEKDAY_SQL = _L + """
select dia_semana_difusion, bucket_respuesta, cast(count(*) as bigint) as n,
  count(*) * 100.0 / sum(count(*)) over (partition by dia_semana_difusion) as pct
from leads group by dia_semana_difusion, bucket_respuesta"""

BROADCAST_DAILY_SQL = _L + """
select dataset, cast(fecha_difusion as date) as fecha, cast(count(*) as bigint) as leads,
  cast(sum(respondio_agente) as bigint) as respondio,
  cast(median(minutos_habiles_respuesta_todos) as double) as mediana_min
from leads group by dataset, cast(fecha_difusion as date)"""

NO_RESPONSE_LIST_EXPORT_SQL = _L + """
select dataset, internal_customer_id, apellido, telefono, agente_asignado, fecha_difusion,
  actitud_preaprobacion, objecion_preaprobacion
from leads where respondio_agente = 0"""

BROADCAST_DETAIL_EXPORT_SQL = _L + """
select dataset, internal_customer_id, apellido, telefono, agente_asignado, etapa_funnel, fecha_difusion,
  fecha_primera_respuesta, agente_respuesta, respondio_agente,
  round_even(minutos_habiles_respuesta / 60.0, 2) as horas_habiles, bucket_respuesta,
  actitud_preaprobacion, objecion_preaprobacion,
  cast(count(*) over () as bigint) as shown, (select cast(count(*) as bigint) from leads) as total
from leads"""

SALES_AFTER_BROADCAST_SQL = _L + """,
sold as (
  select l.dataset, l.internal_customer_id, l.respondio_agente,
    exists (select 1 from erp_sales v where v.dataset = l.dataset and v.cio_matching = l.internal_customer_id
            and v.fecha >= cast(l.fecha_difusion as date)) as vendido
  from leads l)
select dataset, respondio_agente, cast(count(*) as bigint) as leads,
  cast(count(*) filter (where vendido) as bigint) as vendidos,
  count(*) filter (where vendido) * 100.0 / count(*) as pct
from sold group by dataset, respondio_agente"""

BROADCAST_CAMPAIGN_RESPONSE_SQL = _L + f""",
first_bc as (
  select dataset, internal_customer_id,
    first({_json_scalar('data', 'campaign')} order by timestamp, event_id) as campaign
  from ev where name = broadcast_event group by dataset, internal_customer_id)
select l.dataset, f.campaign, cast(count(*) as bigint) as leads, cast(sum(l.respondio_agente) as bigint) as respondio,
  sum(l.respondio_agente) * 100.0 / count(*) as pct_resp,
  cast(median(l.minutos_habiles_respuesta_todos) as double) as mediana_min
from leads l left join first_bc f using (dataset, internal_customer_id)
group by l.dataset, f.campaign"""

AGENT_REPLY_HOURS_SQL = _L + """
select agente_respuesta, cast(hour(fecha_primera_respuesta) as integer) as hora, cast(count(*) as bigint) as n
from leads where agente_respuesta is not null group by all"""
