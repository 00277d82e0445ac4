"""Pack documents into training sequences of a fixed number of tokens.

Large-item matching. A document of more tokens than fit is cut into full
pieces and one shorter first piece. Pieces above a third of the capacity can
share a sequence with at most one other such piece, so they are matched
greedily, largest first, each with the largest partner that fits. All smaller
pieces then go, largest first, where they leave the smallest gap.

Only lengths decide where a piece goes. So the plan is made from the number of
pieces of each length (at most ``capacity`` numbers, whatever the corpus size)
and says where the n-th piece of a length lies. Spark numbers the pieces of
each length in parallel and looks their places up.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import scratch_path

CAPACITY = 1024
END_ID = 2
ROWS_PER_BUCKET = 250_000
#: How byte-level BPE cuts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=4)
def byte_bpe(vocabulary: str) -> Callable[[str], list[int]]:
    """A fast encoder of texts with the vocabulary of a byte-level BPE ``tokenizer.json`` text.

    Its ids are the merge ranks. As in the tokenizers library, the string of a
    special token in a text becomes that token.
    """
    import tiktoken
    import tokenizers

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable}
    shown |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(printable)))}
    content = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(shown[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # its pattern gives up on hundreds of thousands of blanks in a row
            return tokenizers.Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids

    return encode


def token_ids(encoder, text: str | None, end_id: int = END_ID) -> np.ndarray:
    ids = encoder(text or "")
    ids.append(end_id)
    return np.array(ids, "<u4")


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter than the capacity."""
    first = total % capacity or capacity
    return [(0, min(first, total)), *((at, capacity) for at in range(first, total, capacity))]


def piece_table(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                with_ids: bool = False) -> DataFrame:
    """The pieces of all documents: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(encoder, text.as_py(), end_id)
                for n, (start, length) in enumerate(cut(len(ids), capacity)):
                    part = ids[start:start + length]
                    rows.append((doc_id, n, start, length, zlib.crc32(part.tobytes())) + (part.astype("i4"),) * with_ids)
            columns = list(zip(*rows)) or [[]] * (5 + with_ids)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES + ", ids array<int>" * with_ids)


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Rows (length, first, last, sequence, offset): the n-th piece of a
    length, first <= n < last, goes to ``sequence + n - first`` at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    given = dict.fromkeys(left, 0)
    rows, used = [], 0
    gaps: list[int] = []  # sorted gap sizes that have open sequences
    open_at: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, number of sequences)

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        rows.append((length, given[length], given[length] + n, sequence, offset))
        given[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in open_at:
                insort(gaps, gap)
            open_at.setdefault(gap, []).append((sequence, n))

    def fill(length: int, sequence: int, n: int, gap: int) -> None:
        """Put as many pieces of a length into each of n sequences as fit, then close or reopen them."""
        each = gap // length
        whole = min(n, left[length] // each)
        for k in range(each if whole else 0):
            place(length, whole, sequence, capacity - gap + k * length)
        leave(gap - each * length, sequence, whole)
        if whole < n:
            rest = left[length]
            for k in range(rest):
                place(length, 1, sequence + whole, capacity - gap + k * length)
            leave(gap - rest * length, sequence + whole, 1)
            leave(gap, sequence + whole + 1, n - whole - 1)

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((m for m in reversed(large) if m <= min(length, capacity - length) and left[m] > (m == length)), None)
            n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, n, used, 0)
            if partner is not None:
                place(partner, n, used, length)
            leave(capacity - length - (partner or 0), used, n)
            used += n
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                sequence, n = open_at[gap].pop()
                if not open_at[gap]:
                    del open_at[gap], gaps[at]
            else:
                gap, sequence, n = capacity, used, -(-left[length] // (capacity // length))
                used += n
            fill(length, sequence, n, gap)
    return rows


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY,
                   end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Place every document's tokens in as few sequences as the method finds.

    ``docs`` has doc_id and text; further columns are ignored. A null text
    counts as empty and still takes its end id. Repeated rows are packed
    separately. No documents give no rows. One row per piece: doc_id, piece,
    start, length, ids_crc32, sequence_id, offset and, if asked for, ids.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "pieces")
    piece_table(docs, tokenizer_file, capacity, end_id, with_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        pd.DataFrame(packing_plan(counts, capacity), columns=["length", "first", "last", "sequence", "offset"], dtype="int64"),
        "length long, first long, last long, sequence long, offset long")

    buckets = 1 + sum(counts.values()) // ROWS_PER_BUCKET
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    before = sizes.select("length", "bucket", (F.sum("size").over(
        Window.partitionBy("length").orderBy("bucket")) - F.col("size")).alias("before"))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("n", F.row_number().over(order) - 1).join(before, ["length", "bucket"])
                .withColumn("n", F.col("n") + F.col("before")))
    placed = numbered.join(F.broadcast(plan), (numbered["length"] == plan["length"])
                           & (numbered["n"] >= plan["first"]) & (numbered["n"] < plan["last"]))
    return placed.select("doc_id", "piece", "start", numbered["length"], "ids_crc32",
                         (F.col("sequence") + F.col("n") - F.col("first")).alias("sequence_id"),
                         "offset", *["ids"] * with_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))
