"""Readers of the standard input tables, stored as Parquet below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLE = "trust_reports"
PORTAL_TABLE = "portal_pages"
STAGED_TABLE = "staged_files"
HOLIDAY_TABLE = "holidays"
RUN_TABLE = "run_log"

# Columns of the source extract, in their stored order.
SOURCE_COLUMNS = (
    "cut_date", "entity_type", "entity_code", "business_type", "business_type_name",
    "business_subtype", "state", "closed", "valid_until", "business_id",
    "participation_type", "loaded_at",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One standard table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trust_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE_TABLE)


def portal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PORTAL_TABLE)


def staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED_TABLE)


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOLIDAY_TABLE)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUN_TABLE)
