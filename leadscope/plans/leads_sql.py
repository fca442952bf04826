"""Independent SQL statements (DuckDB dialect) of the lead panorama reports,
with the jobs' default parameters.  The rule lists are applied by a
correlated lookup into ``model_rules`` (first matching position)."""

from .broadcast_sql import _trim
from .leads import DEFAULT_AS_OF, DEFAULT_CLASS, DEFAULT_DATASET, DEFAULT_END, DEFAULT_START
from .periods import PRESETS, as_date, period_bounds


def _model(rule_set: str, brand: str, text: str) -> str:
    k = f"upper({_trim(text)})"
    return f"""(select r.output from model_rules r
   where r.brand = {brand} and r.rule_set = '{rule_set}' and (
     (r.kind = 'empty' and ({k} is null or list_contains(r.patterns, {k})))
     or (r.kind = 'equals' and list_contains(r.patterns, {k}))
     or (r.kind = 'contains' and len(list_filter(r.patterns, lambda x: contains({k}, x))) > 0)
     or r.kind = 'default')
   order by r.position limit 1)"""


_CLASS = """case when lower(etapa_funnel) = 'descartado' then 'Descartado'
  when lower(etapa_funnel) = 'externo comercial' then 'Call center'
  when lower(clasificacion_de_lead) in ('warm', 'tibio') then 'Tibio'
  when lower(clasificacion_de_lead) in ('cold', 'frio') then 'Frio'
  when lower(clasificacion_de_lead) in ('hot', 'caliente') then 'Caliente'
  when lower(clasificacion_de_lead) = 'sin respuesta' then 'Sin Respuesta'
  else 'Sin clasificar' end"""

_CLASSES = "values ('Caliente', 1), ('Tibio', 2), ('Frio', 3), ('Sin Respuesta', 4), ('Call center', 5), " \
           "('Sin clasificar', 6), ('Descartado', 7)"


def _panorama_cte(rule_set: str = "current") -> str:
    return f"""
with s as (select * from brand_settings where dataset = '{DEFAULT_DATASET}'),
pan as (
  select p.internal_customer_id, p._created_at, {_model(rule_set, 's.brand', 'p.model_requested')} as modelo,
    {_CLASS} as clasificacion,
    coalesce(nullif({_trim("coalesce(p.nombre, '') || ' ' || coalesce(p.apellido, '')")}, ''),
             p.first_name_wpp, 'Sin nombre') as cliente,
    coalesce(p.agente_asignado, 'Sin asignar') as vendedor, p.id as telefono, p.origen_lead
  from lead_profiles p join s using (dataset)
  where p.gochat_users_ns is not null
    and p._created_at >= timezone(s.lead_zone, TIMESTAMP '{DEFAULT_START} 00:00:00')
    and p._created_at < timezone(s.lead_zone, TIMESTAMP '{DEFAULT_END} 00:00:00' + interval 1 day)
    and exists (select 1 from model_rules r where r.brand = s.brand and r.rule_set = '{rule_set}')),
cls(clasificacion, ord) as ({_CLASSES}),
counts as (
  select c.clasificacion, cast(c.ord as integer) as ord, cast(count(pan.clasificacion) as bigint) as n
  from cls c left join pan using (clasificacion) group by c.clasificacion, c.ord)
"""


LEAD_PANORAMA_SQL = _panorama_cte() + "select * from pan"

LEAD_PANORAMA_LEGACY_SQL = _panorama_cte("legacy") + "select * from pan"

LEAD_KPIS_SQL = _panorama_cte() + """
select clasificacion, ord, n,
  case when sum(n) over () > 0 then n * 100.0 / sum(n) over () else 0.0 end as pct,
  cast(sum(n) over () as bigint) as total,
  cast(sum(case when clasificacion = 'Call center' then 0 else n end) over () as bigint) as total_sin_call_center
from counts"""

LEAD_WATERFALL_SQL = _panorama_cte() + """
select clasificacion as label, ord, n as value,
  cast(coalesce(sum(n) over (order by ord rows between unbounded preceding and 1 preceding), 0) as bigint) as base,
  cast(coalesce(sum(n) over (order by ord rows between unbounded preceding and current row), 0) as bigint) as top
from counts
union all
select 'Total', 8, cast(sum(n) as bigint), 0, cast(sum(n) as bigint) from counts"""

LEAD_DRILL_MODELS_SQL = _panorama_cte() + f"""
select modelo, cast(count(*) as bigint) as n from pan where clasificacion = '{DEFAULT_CLASS}' group by modelo"""

LEAD_DRILL_SELLERS_SQL = _panorama_cte() + f"""
select vendedor, cast(count(*) as bigint) as n from pan where clasificacion = '{DEFAULT_CLASS}' group by vendedor"""

LEAD_DRILL_CLIENTS_SQL = _panorama_cte() + f"""
select cliente, modelo, vendedor, telefono, origen_lead from pan where clasificacion = '{DEFAULT_CLASS}'"""

MODEL_TEXT_MAPPING_SQL = f"""
select brand, model_requested, {_model('current', 'g.brand', 'g.model_requested')} as modelo, n
from (select brand, model_requested, cast(count(*) as bigint) as n from lead_profiles
      group by brand, model_requested) g"""

RAW_MODEL_FALLBACK_SQL = f"""
select brand, coalesce(nullif({_trim('model_requested')}, ''), 'Sin modelo') as modelo, cast(count(*) as bigint) as n
from lead_profiles group by all"""

LEAD_CLASSES_ALL_BRANDS_SQL = f"""
with cls(clasificacion, ord) as ({_CLASSES}),
rows as (
  select s.brand, {_CLASS} as clasificacion
  from lead_profiles p join brand_settings s using (dataset)
  where p.gochat_users_ns is not null
    and p._created_at >= timezone(s.lead_zone, TIMESTAMP '{DEFAULT_START} 00:00:00')
    and p._created_at < timezone(s.lead_zone, TIMESTAMP '{DEFAULT_END} 00:00:00' + interval 1 day)),
grid as (select s.brand, c.clasificacion from brand_settings s, cls c),
counts as (
  select g.brand, g.clasificacion, cast(count(r.brand) as bigint) as n
  from grid g left join rows r using (brand, clasificacion) group by g.brand, g.clasificacion)
select brand, clasificacion, n,
  case when sum(n) over (partition by brand) > 0 then n * 100.0 / sum(n) over (partition by brand) else 0.0 end
    as share
from counts"""


def _preset_values() -> str:
    t = as_date(DEFAULT_AS_OF)
    return ", ".join(f"('{p}', DATE '{a}', DATE '{b}')" for p in PRESETS for a, b in [period_bounds(p, t)])


LEAD_CLASSES_BY_PRESET_SQL = f"""
with s as (select * from brand_settings where dataset = '{DEFAULT_DATASET}'),
cls(clasificacion, ord) as ({_CLASSES}),
presets(preset, desde, hasta) as (values {_preset_values()}),
rows as (
  select p._created_at, s.lead_zone, {_CLASS} as clasificacion
  from lead_profiles p join s using (dataset) where p.gochat_users_ns is not null)
select pr.preset, pr.desde, pr.hasta, c.clasificacion,
  cast((select count(*) from rows r where r.clasificacion = c.clasificacion
        and r._created_at >= timezone(r.lead_zone, pr.desde::timestamp)
        and r._created_at < timezone(r.lead_zone, pr.hasta::timestamp + interval 1 day)) as bigint) as n
from presets pr, cls c"""
