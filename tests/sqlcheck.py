"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

import datetime as dt

import duckdb
import pandas as pd

TABLES = ["lead_profiles", "crm_events", "brand_settings", "model_rules", "mail_deliveries", "crm_folders",
          "erp_sales"]


def duck(base: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{base}/{t}.parquet'")
    return con


def _value(x):
    if x is None or x is pd.NA or x is pd.NaT or (isinstance(x, float) and x != x):
        return "None"
    if isinstance(x, pd.Timestamp):
        x = x.tz_convert("UTC").tz_localize(None) if x.tzinfo else x
        return str(x.to_pydatetime())
    if isinstance(x, dt.datetime):
        return str(x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x)
    if isinstance(x, dt.date):
        return str(dt.datetime(x.year, x.month, x.day))
    if isinstance(x, float):
        x = round(x, 6)  # sums of fractions depend on their order in the last digits
        return str(int(x)) if x.is_integer() else f"{x:.6f}"
    if hasattr(x, "item"):
        return _value(x.item())
    return str(x)


def rows(df: pd.DataFrame):
    return sorted(tuple(_value(v) for v in r) for r in df.astype(object).itertuples(index=False))


def assert_same(spark_df, sql: str, base: str):
    exp = duck(base).sql(sql).df()
    got = spark_df.toPandas()
    assert list(got.columns) == list(exp.columns)
    a, b = rows(exp), rows(got)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(b)} vs {len(a)} rows; only spark {sorted(sb - sa)[:3]}; "
                             f"only sql {sorted(sa - sb)[:3]}")
