"""A bitmap of fixed size that tells where rows are read which of them a join may concern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.session import scratch_path

MARKS = 1 << 19  # numbers of 64 bits
BLOCK = 1 << 10  # places gathered at a time


def in_order(values: DataFrame) -> DataFrame:
    """One row with all of (place, value) as an array; ``values`` has every place from 0 once, their number is fixed."""
    def gathered(by: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(by, "value"))), lambda x: x["value"])

    blocks = values.groupBy(F.expr(f"place div {BLOCK}").alias("block")).agg(gathered("place").alias("value"))
    return blocks.groupBy().agg(F.flatten(gathered("block")))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written and read back; its size is then known, so that Spark broadcasts it only if it is small."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def marks(keys: DataFrame) -> DataFrame:
    """One row with a bitmap of fixed size that marks the hashes ``key`` of ``keys``."""
    known = keys.select(F.expr(f"cast(key & {MARKS - 1} as int)").alias("place"), F.expr("shiftleft(1L, cast(shiftright(key, 32) & 63 as int))").alias("bit"))
    known = stored(known.groupBy("place").agg(F.bit_or("bit").alias("bits")), "marks")
    every = keys.sparkSession.range(MARKS).select(F.col("id").cast("int").alias("place"))
    return in_order(every.join(known, "place", "left").select("place", F.coalesce("bits", F.lit(0).cast("long")).alias("value")))


def marked(bitmap: DataFrame, key: Column) -> Column:
    """Whether ``key`` may be among the marked hashes; true for all that are."""
    place = F.get(bitmap.scalar(), key.bitwiseAND(MARKS - 1).cast("int"))
    return F.getbit(place, F.shiftright(key, 32).bitwiseAND(63).cast("int")) == 1
