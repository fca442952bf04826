"""Each lead's chance to buy soon, learned from earlier leads and what they bought.

Leads are described as they were known at a date: nothing that was saved, sent
or sold later is read.  A logistic regression learns from the leads one horizon
before the wanted date, whose purchases are known by then.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import lead_class
from ..functions.text import lower_trim
from ..sources import tables
from .broadcast import REPLY_EVENT
from .chats import MESSAGE_EVENT
from .periods import as_date

KEYS = ["dataset", "internal_customer_id"]
TRAITS = ["dataset", "etapa", "clase", "origen", "con_agente", "con_chat", "acepta"]
AMOUNTS = ["versiones", "dias_registro", "dias_version", "mensajes", "respuestas", "otros", "dias_evento"]
DEFAULT_AT, DEFAULT_DAYS = "2026-01-31", 60


def _instant(day: date):
    return F.lit(f"{day} 00:00:00").cast("timestamp")


def buyers(sales: DataFrame, start: date | None, end: date) -> DataFrame:
    """Customers matched to a sale from ``start`` (from ever if null) until the day before ``end``."""
    rows = sales.where((F.col("fecha") < F.lit(end)) & F.col("cio_matching").isNotNull())
    if start:
        rows = rows.where(F.col("fecha") >= F.lit(start))
    return rows.select("dataset", F.col("cio_matching").alias("internal_customer_id")).distinct()


def leads_at(profiles: DataFrame, events: DataFrame, sales: DataFrame, at: date) -> DataFrame:
    """Customers with a profile and without a purchase before a date, with traits and amounts known by then."""
    since = lambda c: F.log1p(F.greatest(F.lit(0), F.unix_seconds(_instant(at)) - F.unix_seconds(c)) / 86_400)
    traits = F.struct(
        "_created_at", lower_trim("etapa_funnel").alias("etapa"), lead_class("etapa_funnel", "clasificacion_de_lead").alias("clase"), lower_trim("origen_lead").alias("origen"),
        F.col("agente_asignado").isNotNull().cast("string").alias("con_agente"), F.col("gochat_users_ns").isNotNull().cast("string").alias("con_chat"), lower_trim("promo_aceptada").alias("acepta"))
    known = profiles.where(F.col("_created_at") < _instant(at)).groupBy(*KEYS).agg(
        F.max(traits).alias("t"), F.log1p(F.count_distinct("_created_at")).alias("versiones"), since(F.min("_created_at")).alias("dias_registro"), since(F.max("_created_at")).alias("dias_version"))
    amount = lambda condition: F.log1p(F.count_if(condition))
    contacts = events.where(F.col("timestamp") < _instant(at)).select(*KEYS, "event_id", "name", "timestamp").distinct().groupBy(*KEYS).agg(
        amount(F.col("name") == MESSAGE_EVENT).alias("mensajes"), amount(F.col("name") == REPLY_EVENT).alias("respuestas"),
        amount(~F.col("name").isin(MESSAGE_EVENT, REPLY_EVENT)).alias("otros"), since(F.max("timestamp")).alias("dias_evento"))
    leads = known.join(buyers(sales, None, at), KEYS, "left_anti").join(contacts, KEYS, "left")
    return leads.select(*KEYS, *[F.col(f"t.{c}").alias(c) for c in TRAITS if c not in KEYS], *[F.coalesce(c, F.lit(0.0)).alias(c) for c in AMOUNTS])


def purchase_scores(profiles: DataFrame, events: DataFrame, sales: DataFrame, at=DEFAULT_AT, days: int = DEFAULT_DAYS) -> DataFrame:
    """dataset, internal_customer_id, score: the estimated chance of each lead at ``at`` to buy within ``days`` days.

    One made-up buyer without any traits is learned from too, so that scores
    stay above 0 where hardly anybody has bought yet.
    """
    at = as_date(at)
    start = at - timedelta(days=days)
    hasher = FeatureHasher(inputCols=TRAITS + AMOUNTS, outputCol="features", numFeatures=1024)
    bought = buyers(sales, start, at).withColumn("label", F.lit(1.0))
    earlier = leads_at(profiles, events, sales, start).join(bought, KEYS, "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    made_up = profiles.sparkSession.createDataFrame([(1.0,)], "label double").select("label", *[F.lit(None).cast("string").alias(c) for c in TRAITS], *[F.lit(0.0).alias(c) for c in AMOUNTS])
    examples = earlier.select("label", *TRAITS, *AMOUNTS).unionByName(made_up)
    model = LogisticRegression(regParam=0.01, maxIter=100, tol=1e-8).fit(hasher.transform(examples))
    scored = model.transform(hasher.transform(leads_at(profiles, events, sales, at)))
    return scored.select(*KEYS, F.round(vector_to_array("probability")[1], 6).alias("score"))


def lead_purchase_score_job(spark: SparkSession, base: str, at=DEFAULT_AT, days: int = DEFAULT_DAYS) -> DataFrame:
    return purchase_scores(tables.lead_profiles(spark, base), tables.crm_events(spark, base), tables.erp_sales(spark, base), at, days)
