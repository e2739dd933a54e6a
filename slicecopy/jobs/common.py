"""Loading the source tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicecopy.sources.tables import audit_table, fact_source, fact_target, keys_source, table_path


def facts(spark: SparkSession, folder: str, name: str = "t_data") -> DataFrame:
    return fact_source(spark, table_path(folder, name))


def keys(spark: SparkSession, folder: str, name: str = "t_keys") -> DataFrame:
    return keys_source(spark, table_path(folder, name))


def target(spark: SparkSession, folder: str) -> DataFrame:
    return fact_target(spark, table_path(folder, "t_data_target"))


def audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit_table(spark, table_path(folder, "t_data_stats"))


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
