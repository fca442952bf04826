"""Independent SQL statement (DuckDB dialect) of the leaderboards, with the job's default parameters."""

from .folders_sql import FOLDERS_CURRENT_CTE
from .leaderboards import DEFAULT_AS_OF
from .sales_sql import SALES_INGEST_SQL


def _counted(lista: str, value: str, rows: str, day: str, days: int, k: int) -> str:
    start = f"DATE '{DEFAULT_AS_OF}' - {days}"
    return f"""
  select dataset, '{lista}' as lista, {value} as valor, {k} as k, count(*) filter ({day} >= {start}) as n, count(*) filter ({day} < {start}) as n_anterior
  from {rows} where {day} between {start} - {days + 1} and DATE '{DEFAULT_AS_OF}' and {value} is not null group by all"""


_LISTS = [
    ("carpetas_modelo", "modelo", "cur", "fecha", 90, 15), ("carpetas_vendedor", "vendedor", "cur", "fecha", 90, 15),
    ("ventas_modelo", "modelo", "sold", "fecha", 60, 15), ("ventas_vendedor", "vendedor", "sold", "fecha", 60, 15),
    ("campanas", "campaign_name", "sent", "cast(created_at at time zone 'UTC' as date)", 30, 20)]

BRAND_LEADERBOARDS_SQL = FOLDERS_CURRENT_CTE + f""",
sold as ({SALES_INGEST_SQL}),
sent as (select distinct on (delivery_id) * from mail_deliveries where metric is not null),
counts as ({" union all ".join(_counted(*x) for x in _LISTS)}),
ranked as (
  select *, row_number() over (partition by dataset, lista order by n desc, valor) as puesto
  from counts join (select dataset from brand_settings) using (dataset) where n > 0)
select dataset, lista, cast(puesto as integer) as puesto, valor, n, n_anterior from ranked where puesto <= k"""
