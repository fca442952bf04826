"""Readers for the project tables.

A table lives in ``<base>/<name>.parquet`` (a file or a folder of files).  Every
reader applies the declared schema (a column that a file lacks reads as null)
and returns a lazy DataFrame; filters and projections applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import pin_settings
from .schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one project table with its declared schema.

    Pins the session time zone to UTC: instants are stored in UTC and every
    local wall clock is derived from a named zone.
    """
    pin_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def lead_profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lead_profiles")


def crm_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crm_events")


def mail_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mail_deliveries")


def crm_folders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crm_folders")


def erp_sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "erp_sales")


def brand_settings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "brand_settings")


def model_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_rules")


def stream_location(path: str) -> tuple[str, str | None]:
    """Folder and file-name glob for a file-stream source reading ``path``.

    A file source watches a folder (files in sub-folders included, so each
    arrival may be its own folder); a single local file is read through its
    parent folder with a file-name filter.
    """
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """CRM events as a stream, in the order in which their files arrived."""
    pin_settings(spark)
    folder, file_name = stream_location(path)
    options = {"pathGlobFilter": file_name, "maxFilesPerTrigger": max_files_per_trigger, "recursiveFileLookup": None if file_name else True}
    return spark.readStream.schema(SCHEMAS["crm_events"]).options(**{k: v for k, v in options.items() if v is not None}).parquet(folder)
