"""Declared schemas and readers for the delivered tables.

Every reader uses a fixed schema (no inference), so a changed file fails
loudly instead of silently changing types, and Parquet column pruning and
filter pushdown apply to every query that selects from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS = T.StructType(
    [
        T.StructField("geo", T.StringType()),
        T.StructField("geo_label", T.StringType()),
        T.StructField("geo_object_label", T.StringType()),
        T.StructField("id_tab", T.StringType()),
        T.StructField("tab_measure", T.StringType()),
        T.StructField("tab_measure_label", T.StringType()),
        T.StructField("time_period", T.IntegerType()),
        T.StructField("obs_value", T.StringType()),
        T.StructField("release_ts", T.TimestampType()),
    ]
)

TERRITORIES = T.StructType(
    [
        T.StructField("geo", T.StringType()),
        T.StructField("geo_label", T.StringType()),
        T.StructField("geo_object_label", T.StringType()),
    ]
)

COMMUNES = T.StructType(
    [
        T.StructField("code_commune", T.StringType()),
        T.StructField("nom_standard", T.StringType()),
        T.StructField("dep_code", T.StringType()),
        T.StructField("latitude_centre", T.StringType()),
        T.StructField("longitude_centre", T.StringType()),
    ]
)

COORDINATES = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

BOUNDARIES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("coordinates", COORDINATES),
    ]
)

LABEL_ALIASES = T.StructType(
    [
        T.StructField("id_tab", T.StringType()),
        T.StructField("label_2022", T.StringType()),
        T.StructField("label_2023", T.StringType()),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS,
    "territories": TERRITORIES,
    "communes": COMMUNES,
    "boundaries": BOUNDARIES,
    "label_aliases": LABEL_ALIASES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a delivered table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations")


def read_territories(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "territories")


def read_communes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "communes")


def read_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "boundaries")


def read_label_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "label_aliases")


def read_territories_csv(spark: SparkSession, path: str) -> DataFrame:
    """Territory list delivered as CSV with a header; every column is text."""
    return spark.read.option("header", True).schema(TERRITORIES).csv(path)


def write_territories_csv(df: DataFrame, path: str) -> None:
    df.select(*TERRITORIES.fieldNames()).write.mode("overwrite").option("header", True).csv(path)
