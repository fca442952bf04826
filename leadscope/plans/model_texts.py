"""Known spellings next to model texts that no rule recognises, to extend the rule lists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import model_from_rules
from ..functions.text import upper_trim
from ..sources import tables
from ..sources.brands import load_rules


def model_text_suggestions(profiles: DataFrame, rules: DataFrame, rule_set: str = "current") -> DataFrame:
    """Per brand and text that only the default rule matches: its rows, the nearest pattern and that pattern's model.

    Nearest is by edit distance over whole texts; ties go to the smaller
    pattern, then to the earlier rule.  Texts are counted first, so each is
    compared once, however many rows have it.  Without text or patterns there
    is no suggestion.
    """
    lists = load_rules(rules, rule_set)
    texts = profiles.groupBy("brand", upper_trim("model_requested").alias("texto")).agg(F.count(F.lit(1)).alias("filas"))
    kinds = {brand: [replace(rule, output=rule.kind) for rule in of_brand] for brand, of_brand in lists.items()}
    unknown = texts.where(model_from_rules("texto", "brand", kinds, F.col("texto")) == "default")
    patterns = [(brand, [(p, rule.position, rule.output) for rule in of_brand if rule.kind in ("equals", "contains") for p in rule.patterns]) for brand, of_brand in lists.items()]
    known = profiles.sparkSession.createDataFrame(patterns, "brand string, patterns array<struct<patron:string,position:int,modelo:string>>")
    nearest = F.array_min(F.transform("patterns", lambda p: F.struct(F.levenshtein("texto", p["patron"]).alias("distancia"), p["patron"].alias("patron"), p["position"].alias("position"), p["modelo"].alias("modelo"))))
    found = unknown.join(F.broadcast(known), "brand").withColumn("_near", F.when(F.col("texto").isNotNull(), nearest))
    return found.select("brand", "texto", "filas", F.col("_near.patron").alias("patron"), F.col("_near.distancia").alias("distancia"), F.col("_near.modelo").alias("modelo_sugerido"))


def model_text_suggestions_job(spark: SparkSession, base: str) -> DataFrame:
    return model_text_suggestions(tables.lead_profiles(spark, base), tables.model_rules(spark, base))
