"""Independent SQL statement (DuckDB dialect) of the daily lead stock: every customer's class looked up for every day."""

from .lead_stock import DEFAULT_END, DEFAULT_START
from .leads_sql import _CLASS, _CLASSES

LEAD_STOCK_DAILY_SQL = f"""
with cls(clasificacion, ord) as ({_CLASSES}),
days as (select dataset, lead_zone, cast(d as date) as fecha from brand_settings, generate_series(TIMESTAMP '{DEFAULT_START}' - interval 1 day, TIMESTAMP '{DEFAULT_END}', interval 1 day) g(d)),
v as (select dataset, internal_customer_id, _created_at, {_CLASS} as clasificacion from lead_profiles where gochat_users_ns is not null),
newest as (
  select dataset, internal_customer_id, _created_at, arg_min(clasificacion, ord) as clasificacion from v join cls using (clasificacion) group by all),
customers as (select distinct dataset, internal_customer_id from v),
held as (
  select c.dataset, c.internal_customer_id, c.fecha, n.clasificacion
  from (select *, timezone(lead_zone, fecha::timestamp + interval 1 day) as midnight from customers join days using (dataset)) c
  asof join newest n on n.dataset = c.dataset and n.internal_customer_id = c.internal_customer_id and n._created_at < c.midnight),
steps as (
  select coalesce(a.dataset, b.dataset) as dataset, coalesce(a.fecha, b.fecha + 1) as fecha, a.clasificacion as now, b.clasificacion as before
  from held a full join held b on a.dataset = b.dataset and a.internal_customer_id = b.internal_customer_id and a.fecha = b.fecha + 1)
select d.dataset, d.fecha, c.clasificacion, count(s.now) filter (s.now = c.clasificacion) as leads,
  count(*) filter (s.now = c.clasificacion and s.before is distinct from c.clasificacion) as entraron,
  count(*) filter (s.before = c.clasificacion and s.now is distinct from c.clasificacion) as salieron
from days d cross join cls c left join steps s on s.dataset = d.dataset and s.fecha = d.fecha
where d.fecha >= DATE '{DEFAULT_START}' group by all"""
