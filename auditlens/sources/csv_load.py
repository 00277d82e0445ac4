"""Load CSV exports of the raw tables into typed Parquet tables, with rows that don't fit set aside.

Every field is read as text and then cast. A row with a value that its column's
type can't hold is rejected whole and kept with the table, the column, the text
and all of its fields, so that it can be mended and loaded later.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path
from .schemas import RAW_SCHEMAS, RAW_TABLES

DAMAGED = "_damaged_record"
REJECTED = "rejected_rows"


def read_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV export with header as text columns; an empty field is null, quoted or not.

    Quoted text may hold line breaks, and then a file can only be read from its start.
    So tables with text columns are read by one task per file; export large ones to many files.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(DAMAGED, T.StringType())])
    rows = (spark.read.schema(text).option("header", True).option("enforceSchema", False).option("escape", '"')
            .option("multiLine", any(f.dataType == T.StringType() for f in schema.fields)).option("columnNameOfCorruptRecord", DAMAGED).csv(path))
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])


def typed(field: T.StructField) -> Column:
    """The text of a field as its type, null if it doesn't fit."""
    text = F.col(field.name)
    if field.dataType == T.BooleanType():
        return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
    return text if field.dataType == T.StringType() else text.try_cast(field.dataType)


def checked(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """(row, faults, fields): typed values, columns with the text that doesn't fit, and all fields as text in JSON."""
    fault = "struct<column_name:string,text:string>"
    faults = [F.when(F.col(f.name).isNotNull() & typed(f).isNull(), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("text")).cast(fault))
              for f in schema.fields if f.dataType != T.StringType()]
    faults.append(F.when(F.col(DAMAGED).isNotNull(), F.struct(F.lit(None).cast("string").alias("column_name"), F.col(DAMAGED).alias("text")).cast(fault)))
    return rows.select(F.struct(*[typed(f).alias(f.name) for f in schema.fields]).alias("row"), F.array_compact(F.array(*faults)).alias("faults"),
                       F.to_json(F.struct(*[f.name for f in schema.fields])).alias("fields"))


def load_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Load ``<table>.csv`` of every table to ``<table>.parquet`` in the new folder ``out_dir``, which any job then takes as its raw tables.

    Rows that don't fit go to ``rejected_rows`` there (table_name, column_name, text,
    fields), one for each value; column_name is null for records with too many or too
    few fields. Returns for each table rows_read, rows_loaded, rows_rejected and
    null_values, the nulls in all columns of the loaded rows.
    """
    reports = []
    for table in tables:
        schema, path = RAW_SCHEMAS[table], scratch_path(spark, f"csv-{table}")
        checked(read_text(spark, os.path.join(csv_dir, f"{table}.csv"), schema), schema).write.parquet(path)
        rows = spark.read.parquet(path)
        fits = F.size("faults") == 0
        rows.where(fits).select("row.*").write.parquet(os.path.join(out_dir, f"{table}.parquet"))
        (rows.where(~fits).select(F.lit(table).alias("table_name"), F.explode("faults").alias("fault"), "fields")
         .select("table_name", "fault.*", "fields").write.mode("append").parquet(os.path.join(out_dir, REJECTED)))
        nulls = sum((F.col(f"row.{f.name}").isNull().cast("long") for f in schema.fields), F.lit(0))
        reports.append(rows.agg(F.count("*").alias("rows_read"), F.count_if(fits).alias("rows_loaded"), F.count_if(~fits).alias("rows_rejected"),
                                F.coalesce(F.sum(F.when(fits, nulls)), F.lit(0)).alias("null_values")).select(F.lit(table).alias("table_name"), "*"))
    out = reports[0]
    for report in reports[1:]:
        out = out.union(report)
    return out


def rejections_by_column(spark: SparkSession, out_dir: str) -> DataFrame:
    """Number of values that a load could not take, per table and column."""
    found = spark.read.parquet(os.path.join(out_dir, REJECTED)).groupBy("table_name", "column_name").agg(F.count("*").alias("n"))
    return found.select("table_name", F.lit("bad_type").alias("check"), "column_name", "n")
