"""Near-duplicate documents: all pairs whose sets of 5-word windows have a Jaccard similarity of 0.8.

A MinHash LSH forest finds the candidates. In each of several prefix tries a
document has a path of one byte per level, kept as one number, so that a branch
is a range of sorted numbers. Documents meet if their paths share a prefix in some
trie. Prefixes start at full depth and are shortened level by level. Pairs that
meet in only one or two tries tell how many pairs have not met yet; shortening ends
when these are few enough for the target recall, and at the latest at the depth
that reaches it for the least similarity asked for.

Documents that meet, directly or through others, form a family. The exact
check runs within families: one task compares all members of a small family
by a matrix product of their window sets; large ones are cut into blocks, and
one task compares two blocks. Links are counted, not listed, so a large group
of near copies costs no more rows than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.components import connected_components
from auditlens.llm.text_blocks import mix, shingle_hashes, span_hashes, text_slices, word_spans
from auditlens.session import scratch_path

WINDOW = 5
SIMILARITY = 0.8
TREES = 32
DEPTH = 8
RECALL = 0.9999
BLOCK_DOCS = 1500
BLOCK_BYTES = 8_000_000


def least_depth(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which two documents of this similarity meet in some trie with the target recall."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def window_sets(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word windows of every text, sorted, and each text's first."""
    starts, ends, first = word_spans(data, offsets)
    hashes, at = shingle_hashes(span_hashes(data, starts, ends), first, window)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(at)))


def least_hashes(docs: DataFrame, window: int, tries: int) -> DataFrame:
    """Of every document with words: the least hash of its windows under each of some functions, in full length."""
    factors = mix(np.arange(1, tries + 1, dtype=np.uint64)) | np.uint64(1)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            hashes, at = window_sets(data, offsets, window)
            has = np.flatnonzero(np.diff(at))
            if len(has):
                least = np.stack([np.minimum.reduceat(hashes * factor, at[has]) for factor in factors], 1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1, dtype=np.int32) * tries), pa.array(least.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(has)), lists], ["doc_id", "least"])

    return docs.mapInArrow(hashed, "doc_id long, least array<long>")


def signatures(docs: DataFrame, window: int, trees: int, depth: int) -> DataFrame:
    """Of every document with words: number of windows, an identity of their set, and its path in each trie."""
    factors = mix(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            hashes, at = window_sets(data, offsets, window)
            has = np.flatnonzero(np.diff(at))
            if not len(has):
                continue
            starts = at[has]
            paths = np.zeros((trees, len(has)), np.uint64)
            for k, factor in enumerate(factors):
                tree = k // depth
                branch = mix(np.minimum.reduceat(hashes * factor, starts)) >> np.uint64(56)
                paths[tree] = paths[tree] << np.uint64(8) | branch
            identity = [np.add.reduceat(mix(hashes ^ np.uint64(seed)), starts).view(np.int64) for seed in (1, 2)]
            flat = pa.array(paths.T.ravel().view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1, dtype=np.int32) * trees), flat)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(has)), pa.array(np.diff(at)[has]), pa.array(identity[0]),
                 pa.array(identity[1]), pa.array(np.diff(offsets)[has]), lists],
                ["doc_id", "windows", "set_1", "set_2", "bytes", "paths"])

    return docs.mapInArrow(signed, "doc_id long, windows long, set_1 long, set_2 long, bytes long, paths array<long>")


def pairs_not_met(once: int, twice: int) -> float:
    """Pairs that met in no trie, from those that met in just one and in just two (Chao's estimate).

    One more pair than seen is assumed to have met once, as few pairs prove little.
    """
    return (once + 1) ** 2 / (2 * (twice + 1))


def meeting_pairs(documents: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Pairs (a, b) of each document of (doc_id, paths) and the first one on its branch, in any trie.

    Prefixes are shortened until the target recall.
    """
    spark = documents.sparkSession
    for depth in range(DEPTH, least_depth(similarity, recall) - 1, -1):
        on_branch = (documents.select("doc_id", F.posexplode("paths").alias("tree", "path"))
                     .select("doc_id", "tree", F.shiftrightunsigned("path", 8 * (DEPTH - depth)).alias("prefix")))
        shared = on_branch.groupBy("tree", "prefix").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
        path = scratch_path(spark, "meeting-pairs")
        (on_branch.join(shared, ["tree", "prefix"]).where("doc_id <> least")
         .groupBy(F.col("doc_id").alias("a"), F.col("least").alias("b")).agg(F.count("*").alias("tries")).write.parquet(path))
        pairs = spark.read.parquet(path)
        met, once, twice = pairs.agg(F.count("*"), F.count_if(F.col("tries") == 1), F.count_if(F.col("tries") == 2)).first()
        missing = pairs_not_met(once, twice)
        if met >= recall * (met + missing):
            break
    return pairs.select("a", "b")


def linked(sets: np.ndarray, at: np.ndarray, similarity: float) -> np.ndarray:
    """Which texts are similar, as a symmetric matrix; exact, from the sizes of all intersections."""
    n = len(at) - 1
    sizes = np.diff(at)
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(sets, return_inverse=True, return_counts=True)
    shared = count > 1
    column_of = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], column_of[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((n, n), np.float32)
    width = max(64, min(4096, 8_000_000 // max(n, 1)))
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        both += has @ has.T
    total = sizes[:, None] + sizes[None, :]
    return both >= np.ceil(similarity / (1 + similarity) * total - 1e-9)


def least_reached(links: np.ndarray) -> np.ndarray:
    """For every row the smallest row that it reaches over links."""
    label = np.arange(len(links))
    while True:
        new = np.array([label[row].min(initial=own) for row, own in zip(links, label)])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_blocks(table: pa.Table, window: int, similarity: float) -> pa.Table:
    """Links of each text with the others of the table; of two blocks, only those from one to the other count."""
    sets, sizes = [], []
    table = table.sort_by("doc_id").combine_chunks()
    for _, data, offsets in text_slices(table.to_batches()):
        own, at = window_sets(data, offsets, window)
        sets.append(own)
        sizes.append(np.diff(at))
    at = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    links = linked(np.concatenate(sets), at, similarity)
    np.fill_diagonal(links, False)
    block, pair = table["block"].to_numpy(), (table["low"][0].as_py(), table["high"][0].as_py())
    if pair[0] != pair[1]:
        links &= block[:, None] != block[None, :]
    ids = table["doc_id"].to_numpy()
    return pa.table({"doc_id": ids, "reached": ids[least_reached(links)], "n_links": links.sum(1).astype(np.int64)})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, window: int = WINDOW, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, copy_of and n_links.

    ``copy_of`` is the smallest doc_id with the same set of word windows (the
    document's own where there is no earlier copy); ``n_links`` is the number
    of different such sets at the given similarity or above; ``class_id`` is
    the smallest doc_id reached over copies and links.

    A text of fewer words than a window has one window of all its words. A text
    without words, or null, is like no other. Rows that share a doc_id count as
    one document, compared by one of these rows. Further columns are ignored.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = scratch_path(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(signatures(texts, window, TREES, DEPTH), "signatures")
    same = ["windows", "set_1", "set_2"]
    copies = signed.groupBy(*same).agg(F.min("doc_id").alias("copy_of"))
    first = signed.join(copies, same).where("doc_id = copy_of").select("doc_id", "bytes", "paths")
    family = stored(connected_components(meeting_pairs(first, similarity, recall)).toDF("doc_id", "family"), "families")

    members = family.join(first.select("doc_id", "bytes").dropDuplicates(["doc_id"]), "doc_id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    sized = members.groupBy("family").agg(blocks.alias("blocks"))
    placed = members.join(sized, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    dealt = (texts.join(placed, "doc_id").dropDuplicates(["doc_id"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "text", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    compared = stored(dealt.groupBy("family", "low", "high").applyInArrow(
        lambda table: compare_blocks(table, window, similarity), "doc_id long, reached long, n_links long"), "links")

    links = compared.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(compared.select(F.col("doc_id").alias("a"), F.col("reached").alias("b")))
    copy_of = signed.join(copies, same).groupBy("doc_id").agg(F.min("copy_of").alias("copy_of"))
    found = (copy_of.join(links.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left")
             .join(classes.toDF("copy_of", "class_id"), "copy_of", "left"))
    return (texts.select("doc_id").distinct().join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "copy_of", "doc_id").alias("class_id"),
                    F.coalesce("copy_of", "doc_id").alias("copy_of"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest doc_id of its class, with all their columns."""
    first = near_duplicates(docs, similarity).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)
