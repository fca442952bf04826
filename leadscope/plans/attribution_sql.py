"""Independent SQL statements (DuckDB dialect) of the attribution reports, with the jobs' default parameters."""

from .leads_sql import _CLASS, _CLASSES

SALE_ATTRIBUTION_SQL = """
with sold as (select distinct on (documento) e.*, s.broadcast_event, s.broadcast_zone from erp_sales e join brand_settings s using (dataset)),
ev as (select distinct on (event_id) * from crm_events),
touch as (
  select s.dataset, s.documento, e.name, e.timestamp, e.event_id
  from sold s join ev e on e.dataset = s.dataset and e.internal_customer_id = s.cio_matching
  where (e.name = s.broadcast_event or e.name in ('chat_outbound_message_sent', 'chat_inbound_message_received', 'email_opened', 'email_clicked', 'page_viewed'))
    and timezone(s.broadcast_zone, e.timestamp)::date between s.fecha - 60 and s.fecha - 1),
ranked as (
  select *, row_number() over (partition by dataset, documento order by timestamp desc, event_id) as place, count(*) over (partition by dataset, documento) as n from touch),
parts as (
  select dataset, name as contacto, count(distinct documento) as ventas, count(*) filter (place = 1) as ultimas, sum(1.0::double / n) as credito from ranked group by all
  union all
  select dataset, 'Sin contacto', count(*), count(*), count(*)::double from sold where documento not in (select documento from touch) group by all)
select * from parts"""

BROADCAST_UPLIFT_SQL = f"""
with cls(clase, ord) as ({_CLASSES}),
weeks as (
  select dataset, broadcast_event, cast(d as date) as monday, timezone(broadcast_zone, d) as a, timezone(broadcast_zone, d + interval 7 day) as b
  from brand_settings, generate_series(TIMESTAMP '2026-01-05', TIMESTAMP '2026-03-02', interval 7 day) g(d)),
people as (
  select w.*, v.internal_customer_id, v.clase
  from weeks w join (select *, {_CLASS} as clase from lead_profiles) v on v.dataset = w.dataset and v._created_at < w.a join cls using (clase)
  qualify row_number() over (partition by w.dataset, w.monday, v.internal_customer_id order by v._created_at desc, cls.ord) = 1),
candidates as (
  select p.*,
    exists (select 1 from crm_events e where e.dataset = p.dataset and e.internal_customer_id = p.internal_customer_id and e.name = p.broadcast_event and e.timestamp >= p.a and e.timestamp < p.b) as receives,
    exists (select 1 from erp_sales x where x.dataset = p.dataset and x.cio_matching = p.internal_customer_id and x.fecha >= p.monday and x.fecha < p.monday + 30) as buys
  from people p
  where not exists (select 1 from crm_events e where e.dataset = p.dataset and e.internal_customer_id = p.internal_customer_id and e.name = p.broadcast_event and e.timestamp < p.a)
    and not exists (select 1 from erp_sales x where x.dataset = p.dataset and x.cio_matching = p.internal_customer_id and x.fecha < p.monday)),
groups as (
  select dataset, monday, clase, count(*) filter (receives) as r, count(*) filter (receives and buys) as rb, count(*) filter (not receives) as c, count(*) filter (not receives and buys) as cb
  from candidates group by all having r > 0 and c > 0)
select dataset, sum(r)::bigint as difundidos, sum(rb)::bigint as compradores, sum(r * cb / c::double) as esperados,
  (sum(rb) - sum(r * cb / c::double)) / sum(r) * 100 as efecto_pct
from groups group by dataset"""
