"""Group spelling variants: words of a corpus that differ by one character.

All pairs of near words are found through pivotal grams. The character pairs
(grams) of a word are ordered from rare to common. One edit touches two grams
at most, so of two near words, one holds an untouched pivot among the other's
three rarest grams; pivots are two grams that share no character, chosen by
dynamic programming as the rarest such pair.

The edit lies on one side of the untouched pivot. So the other side is equal to
the letter, which fixes the pivot's position, and of the side with the edit one
half is equal. The index holds each gram with both. So only words that agree in
more than half of their characters meet, and the work grows with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import scratch_path

RUN = re.compile("[A-Za-zÀ-ÿ]+")
GAP = re.compile("[^A-Za-zÀ-ÿ]")
SPAN = 1 << 20  # characters of a text that are split at a time
TABLE = 500_000  # different words that a task counts before it passes them on
LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5


def runs(text: str) -> Iterator[list[str]]:
    """All maximal runs of letters, some at a time, so that a very long text is never split whole."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + SPAN)
        end = gap.start() if gap else len(text)
        yield RUN.findall(text, at, end)
        at = end


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all words that are long and frequent enough; only A to Z are lower-cased."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for words in runs(text.as_py() or ""):
                    counts.update(words)
                    if len(counts) > TABLE:
                        yield rows(counts)
                        counts.clear()
        yield rows(counts)

    def rows(counts: Counter[str]) -> pa.RecordBatch:
        long = {w: n for w, n in counts.items() if len(w) >= least_length}
        return pa.RecordBatch.from_arrays([pa.array([w.encode().lower().decode() for w in long], pa.string()), pa.array(long.values(), pa.int64())],
                                          ["word", "n"])

    counts = docs.select("text").mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def pivots(grams: list[tuple[int, int]], number: int = 2) -> list[int]:
    """Positions of ``number`` grams without a common character that are rarest together.

    ``grams`` has (position, frequency) in order of position. ``best[k]`` holds the
    cheapest choice of k grams among those that end before the current one.
    """
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * number]
    for i, (position, weight) in enumerate(grams):
        free = next((j for j in range(i, 0, -1) if grams[j - 1][0] + 2 <= position), 0)
        row = list(best[i])
        for k in range(1, number + 1):
            before = best[free][k - 1]
            if before and (row[k] is None or before[0] + weight < row[k][0]):
                row[k] = (before[0] + weight, [*before[1], position])
        best.append(row)
    return best[-1][number][1]


def anchors(word: str, position: int) -> Iterator[int]:
    """Index keys of the gram at a position: two near words share one if their edit misses the gram.

    One side of the gram is equal, and of the other side its first or its last half.
    ``short`` is the length of that side in the shorter word.
    """
    for side, same, rest in (("<", word[:position + 2], word[position + 2:]), (">", word[position:], word[:position])):
        for short in range(max(0, len(rest) - 1), len(rest) + 1):
            half = short // 2
            yield xxhash.xxh3_64_intdigest(f"{side}{short}a{same} {rest[:half]}") - (1 << 63)
            yield xxhash.xxh3_64_intdigest(f"{side}{short}z{same} {rest[len(rest) - short + half:]}") - (1 << 63)


def index_keys(word: str, frequency: dict[str, int]) -> tuple[set[int], set[int]]:
    """Keys of a word's pivots, and of all grams that another word's pivots may meet."""
    grams = [word[i:i + 2] for i in range(len(word) - 1)]
    order = sorted(range(len(grams)), key=lambda i: (frequency[grams[i]], grams[i]))
    last = grams[order[2]]
    front = order[:3] + [i for i in order[3:] if grams[i] == last]
    chosen = pivots(sorted((i, frequency[grams[i]]) for i in order[:3]))
    keys = {i: set(anchors(word, i)) for i in front}
    return set().union(*(keys[i] for i in chosen)), set().union(*keys.values())


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (word, other) that differ by one inserted, deleted or replaced character.

    ``words`` has each word once, of four characters or more.
    """
    gram = F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))"))
    # As many rows as there are pairs of letters, whatever the corpus size.
    frequency = {r["gram"]: r["count"] for r in words.select(gram.alias("gram")).groupBy("gram").count().collect()}

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 5_000):
                rows = [(w, k, pivot) for w in batch.column(0).slice(at, 5_000).to_pylist()
                        for pivot, keys in zip((True, False), index_keys(w, frequency)) for k in keys]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.bool_()))],
                                                 ["word", "key", "pivot"])

    path = scratch_path(words.sparkSession, "gram-index")
    words.select("word").mapInArrow(indexed, "word string, key long, pivot boolean").write.parquet(path)
    index = words.sparkSession.read.parquet(path)
    met = (index.where("pivot").alias("p").join(index.where("not pivot").alias("f"), "key")
           .where("p.word <> f.word and abs(length(p.word) - length(f.word)) <= 1 and levenshtein(p.word, f.word, 1) = 1")
           .select(F.least("p.word", "f.word").alias("word"), F.greatest("p.word", "f.word").alias("other")).distinct())
    return met.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("pair")).select("pair.*")


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form), which has no cycles: the last form of each chain.

    Every step doubles the part of a chain that is followed.
    """
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = _stored(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.drop("moved")
        now = now.drop("moved")


def group_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every frequent word with its likely correct form.

    A word's form is its most frequent near word (of equal ones the first in code-point
    order), if that is ``ratio`` times as frequent; ``root`` follows forms to the last.

    ``docs`` has text; further columns are ignored. Null and empty texts hold no word,
    repeated rows count as often as they occur, and no documents give no rows.
    Columns: word, form, root, n, n_near, form_n.
    """
    words = _stored(word_counts(docs, least_length, least_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    known = words.join(best, "word", "left")
    better = -F.col("best.n") >= ratio * F.col("n")
    known = _stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(better, F.col("best.other")).alias("form"),
                                 F.when(better, -F.col("best.n")).alias("form_n")), "word-forms")
    return (known.join(roots(known.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
