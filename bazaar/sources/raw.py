"""Readers for the raw landing tables.

A landing folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file
or a folder of part files). Readers pass the declared schema, so no footer sampling or
inference happens, and callers select only the columns they need so that the scan's
``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.schemas import BY_NAME


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def raw_table(spark: SparkSession, source_dir: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """One raw table with its declared schema, optionally narrowed to ``columns``."""
    spec = BY_NAME[table]
    df = spark.read.schema(spec.schema).parquet(raw_path(source_dir, table))
    return df.select(*(columns or spec.column_names))


class RawTables:
    """Lazy accessor for the six raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __call__(self, table: str, *columns: str) -> DataFrame:
        return raw_table(self.spark, self.source_dir, table, list(columns) or None)

    @property
    def users(self) -> DataFrame:
        return self("user_info")

    @property
    def products(self) -> DataFrame:
        return self("product_info")

    @property
    def sessions(self) -> DataFrame:
        return self("session_info")

    @property
    def interactions(self) -> DataFrame:
        return self("interaction_info")

    @property
    def purchases(self) -> DataFrame:
        return self("purchase_info")

    @property
    def reviews(self) -> DataFrame:
        return self("review_info")
