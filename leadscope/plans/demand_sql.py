"""Independent SQL statement (DuckDB dialect) of the demand for models, with the job's default parameters."""

from .folders_sql import FOLDERS_DEDUP_UPSERT_SQL
from .leads import DEFAULT_END, DEFAULT_START
from .leads_sql import _model

_PERIOD = f"fecha between DATE '{DEFAULT_START}' and DATE '{DEFAULT_END}'"
_NAME = _model("current", "t.brand", "t.text")

MODEL_DEMAND_SQL = f"""
with asked as (
  select distinct dataset, s.brand, internal_customer_id, model_requested as text from lead_profiles p join brand_settings s using (dataset)
  where gochat_users_ns is not null and timezone(lead_zone, _created_at)::date between DATE '{DEFAULT_START}' and DATE '{DEFAULT_END}'
    and exists (select 1 from model_rules r where r.brand = s.brand and r.rule_set = 'current')),
opened as (select dataset, s.brand, f.modelo as text from ({FOLDERS_DEDUP_UPSERT_SQL}) f join brand_settings s using (dataset) where {_PERIOD}),
sold as (select dataset, s.brand, e.modelo as text from (select distinct on (documento) * from erp_sales) e join brand_settings s using (dataset) where {_PERIOD}),
named as (
  select dataset, {_NAME} as modelo, internal_customer_id as lead, 0 as c, 0 as v from asked t
  union all select dataset, {_NAME}, null, 1, 0 from opened t
  union all select dataset, {_NAME}, null, 0, 1 from sold t)
select dataset, modelo, count(distinct lead) as leads, sum(c)::bigint as carpetas, sum(v)::bigint as ventas,
  case when count(distinct lead) > 0 then sum(v) * 100.0::double / count(distinct lead) end as ventas_por_100_leads
from named group by dataset, modelo"""
