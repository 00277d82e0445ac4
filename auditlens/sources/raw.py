"""Readers for the raw exam tables (Parquet or header CSV)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import RAW_SCHEMAS


def table_path(raw_dir: str, table: str, fmt: str = "parquet") -> str:
    suffix = "parquet" if fmt == "parquet" else "csv"
    return os.path.join(raw_dir, f"{table}.{suffix}")


def read_table(spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table as stored (no casts); column pruning reaches the scan."""
    path = table_path(raw_dir, table, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_csv(spark, path, table)


def read_csv(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Header CSV with quoted commas and multi-line quoted fields; empty is null.

    A declared schema is used when the table is known, so no inference pass
    runs over the data.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("mode", "PERMISSIVE"))
    if table in RAW_SCHEMAS:
        return reader.schema(RAW_SCHEMAS[table]).csv(path)
    return reader.option("inferSchema", True).csv(path)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a raw table to its declared types; absent columns stay absent.

    Casting is lenient (``try_cast``) so a malformed value becomes null and is
    reported by the data-quality checks instead of failing the read.
    """
    schema = RAW_SCHEMAS[table]
    present = set(df.columns)
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in present else None
            for f in schema.fields]
    return df.select(*[c for c in cols if c is not None])


def read_typed(spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    return conform(read_table(spark, raw_dir, table, fmt), table)


class RawTables:
    """Lazily read, typed raw tables of one examination cycle."""

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str = "parquet",
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_typed(self.spark, self.raw_dir, name, self.fmt)
        return self._cache[name]

    def untyped(self, name: str) -> DataFrame:
        """The table as stored, for checks that must see missing columns."""
        if name in self._cache:
            return self._cache[name]
        return read_table(self.spark, self.raw_dir, name, self.fmt)
