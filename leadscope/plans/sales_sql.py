"""Independent SQL statements (DuckDB dialect) of the sales reports, default parameters."""

from datetime import timedelta

from .periods import as_date
from .sales import DEFAULT_AS_OF, DEFAULT_DATASET, DEFAULT_DAYS

_SINCE = as_date(DEFAULT_AS_OF) - timedelta(days=DEFAULT_DAYS)

SALES_INGEST_SQL = "select distinct on (documento) * from erp_sales"

SALES_RECENT_CTE = f"""
with clean as ({SALES_INGEST_SQL}),
recent as (select * from clean where dataset = '{DEFAULT_DATASET}' and fecha >= DATE '{_SINCE}')"""

SALES_RECENT_SQL = SALES_RECENT_CTE + " select * from recent"

SALES_KPIS_SQL = SALES_RECENT_CTE + """
select cast(count(*) as bigint) as ventas, cast(count(distinct modelo) as bigint) as modelos,
  cast(count(distinct sucursal) as bigint) as sucursales, avg(dias_hasta_venta) as dias_prom
from recent"""

SALES_TOP_MODELS_SQL = SALES_RECENT_CTE + """
select modelo, cast(count(*) as bigint) as n from recent where modelo is not null group by modelo
order by n desc, modelo asc limit 15"""

SALES_TOP_SELLERS_SQL = SALES_RECENT_CTE + """
select vendedor, cast(count(*) as bigint) as n from recent where vendedor is not null group by vendedor
order by n desc, vendedor asc limit 15"""

SALES_BY_ORIGIN_SQL = SALES_RECENT_CTE + """
select origen_lead, cast(count(*) as bigint) as n from recent where origen_lead is not null group by origen_lead"""

SALES_BY_BRANCH_SQL = SALES_RECENT_CTE + """
select sucursal, cast(count(*) as bigint) as n from recent where sucursal is not null group by sucursal"""

_STEPS = " union all ".join(f"select {m * 10 ** j} as step" for j in range(17) for m in (1, 2, 5))

SALES_DAYS_HISTOGRAM_SQL = SALES_RECENT_CTE + f""",
v as (select dias_hasta_venta as x from recent where dias_hasta_venta is not null),
st as (select min(s.step) as step from ({_STEPS}) s, (select min(x) lo, max(x) hi from v) r
       where r.hi - r.lo <= s.step * 30)
select cast(floor(x / step) * step as bigint) as bin_start, cast(floor(x / step) * step + step as bigint) as bin_end,
  cast(count(*) as bigint) as n
from v, st group by all"""

SALES_DRILL_SQL = SALES_RECENT_CTE + """
select *, cast(count(*) over () as bigint) as shown, cast(count(*) over () as bigint) as total from recent"""
