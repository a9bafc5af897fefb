"""Scan the catalogue tables with their fixed schemas.

Every reader takes the folder holding the tables; nothing here names a
particular location.  Parquet scans prune columns and push filters down, so
operators can select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fondspark.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table as ``<tables_dir>/<name>.parquet`` with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Catalogue:
    """Lazy access to every table of one catalogue folder, by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
