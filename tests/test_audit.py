"""The input audit and the demand for models against SQL."""

import os

import pytest
from pyspark.sql import functions as F

from leadscope.plans import audit, audit_sql, demand, demand_sql
from leadscope.sources import tables

from sqlcheck import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(audit.input_audit_job, audit_sql.INPUT_AUDIT_SQL), (demand.model_demand_job, demand_sql.MODEL_DEMAND_SQL)], ids=["audit", "demand"])
def test_reports_match_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    assert_same(job(spark, base), sql, base)


def test_every_control_finds_its_rows(spark, small):
    """Rows made up for the test: a copy, an unknown brand and customer, broken JSON, and a padded event name."""
    events = spark.createDataFrame([
        ("a", "lot_aurora", "known", "page_viewed", "{}"), ("a", "lot_aurora", "known", "page_viewed", "{}"),
        ("b", "lot_aurora", "nobody", " Chat_Outbound_Message_Sent ", '{"cut'), ("c", "elsewhere", "known", "page_viewed", None),
    ], "event_id string, dataset string, internal_customer_id string, name string, data string")
    profiles = spark.createDataFrame([("lot_aurora", "known")], "dataset string, internal_customer_id string")
    found = audit.input_audit({"lead_profiles": profiles, "crm_events": events}, tables.brand_settings(spark, small)).where(F.col("tabla") == "crm_events").collect()
    assert {(r.dataset, r.control): (r.filas, r.malas) for r in found} == {
        ("lot_aurora", "repetida"): (3, 1), ("lot_aurora", "marca_desconocida"): (3, 0), ("lot_aurora", "json_invalido"): (3, 1),
        ("lot_aurora", "nombre_parecido"): (3, 1), ("lot_aurora", "cliente_desconocido"): (3, 1),
        ("elsewhere", "repetida"): (1, 0), ("elsewhere", "marca_desconocida"): (1, 1), ("elsewhere", "json_invalido"): (1, 0),
        ("elsewhere", "nombre_parecido"): (1, 0), ("elsewhere", "cliente_desconocido"): (1, 1)}
