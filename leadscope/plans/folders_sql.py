"""Independent SQL statements (DuckDB dialect) of the folder reports, default parameters."""

from datetime import timedelta

from .folders import DEFAULT_AS_OF, DEFAULT_CUT, DEFAULT_DATASET, DEFAULT_DAYS
from .periods import as_date

_SINCE = as_date(DEFAULT_AS_OF) - timedelta(days=DEFAULT_DAYS)

FOLDERS_CURRENT_CTE = """
with cur as (
  select * exclude (rn) from (
    select distinct *, row_number() over (partition by folder_id order by fecha_ins desc nulls last,
      dataset desc nulls last, fecha desc nulls last, estado desc nulls last, marca desc nulls last, modelo desc nulls last,
      vendedor desc nulls last, score_desc desc nulls last, fase desc nulls last, rubro desc nulls last,
      contactociudad desc nulls last) as rn
    from crm_folders) where rn = 1)"""

FOLDERS_DEDUP_UPSERT_SQL = FOLDERS_CURRENT_CTE + """
select folder_id, dataset, fecha, estado, marca, modelo, vendedor, score_desc, fase, rubro, contactociudad,
  fecha_ins from cur"""

FOLDERS_RECENT_CTE = FOLDERS_CURRENT_CTE + f""",
recent as (
  select folder_id, dataset, fecha, estado, marca, modelo, vendedor, score_desc, fase, rubro, contactociudad,
    fecha_ins
  from cur where dataset = '{DEFAULT_DATASET}' and fecha >= DATE '{_SINCE}'
  order by fecha desc, folder_id asc limit {DEFAULT_CUT})"""

FOLDERS_RECENT_SQL = FOLDERS_RECENT_CTE + " select * from recent"

FOLDER_KPIS_SQL = FOLDERS_RECENT_CTE + """
select cast(count(*) as bigint) as carpetas, cast(count(distinct marca) as bigint) as marcas,
  cast(count(distinct vendedor) as bigint) as vendedores, cast(count(distinct modelo) as bigint) as modelos
from recent"""

FOLDERS_BY_STATE_SQL = FOLDERS_RECENT_CTE + """
select estado, cast(count(*) as bigint) as n from recent where estado is not null group by estado"""

FOLDERS_BY_PHASE_SQL = FOLDERS_RECENT_CTE + """
select fase, cast(count(*) as bigint) as n from recent where fase is not null group by fase"""

FOLDERS_TOP_MODELS_SQL = FOLDERS_RECENT_CTE + """
select modelo, cast(count(*) as bigint) as n from recent where modelo is not null group by modelo
order by n desc, modelo asc limit 15"""

FOLDERS_TOP_SELLERS_SQL = FOLDERS_RECENT_CTE + """
select vendedor, cast(count(*) as bigint) as n from recent where vendedor is not null group by vendedor
order by n desc, vendedor asc limit 15"""

FOLDERS_DRILL_SQL = FOLDERS_RECENT_CTE + """
select *, cast(count(*) over () as bigint) as shown, cast(count(*) over () as bigint) as total from recent"""
