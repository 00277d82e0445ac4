"""Toxicity by a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain Latin letters, everything else a
blank. Terms are word beginnings and whole words that labelled documents use
almost only when toxic. An Aho-Corasick automaton finds all terms in one pass.
A document's evidence is the sum of the weights of its matches, without those
in phrases that clean documents use, and is normalised by length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.near_duplicates import least_hashes
from auditlens.llm.samples import bounded_sample
from auditlens.session import scratch_path

SAMPLE = 20_000
STEMS = range(4, 10)
MIN_EVIDENCE = 25.0

#: Letters of other scripts that look like Latin ones, and digits written for letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁвнкмтαοερντυικ", "aeopcyxijsdbhkmtaoepvtuik"))
DIGITS = dict(zip("0134578", "oieastb"))


class Fold(dict):
    """Translation of code points, worked out when first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = LOOK_ALIKES.get(char, DIGITS.get(char, char))
        if 0xFF41 <= ord(char[0]) <= 0xFF5A:  # full-width letters
            char = chr(ord(char[0]) - 0xFF41 + 97)
        self[code] = out = char if char.isalpha() else " "
        return out


FOLD = Fold()


def folded(text: str | None) -> str:
    """The words of a text in folded form, one blank before and after each."""
    return f" {' '.join((text or '').translate(FOLD).split())} "


def term_counts(labelled: DataFrame) -> DataFrame:
    """For every word and word beginning: labelled documents with it, toxic and clean."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(folded(text).split())
                terms = {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n} | {f" {w} " for w in words if len(w) > 2}
                counts[bool(toxic)].update(terms)
            if len(counts[0]) + len(counts[1]) > 1_000_000:
                yield from rows(counts)
                counts = (Counter(), Counter())
        yield from rows(counts)

    def rows(counts) -> Iterator[pa.RecordBatch]:
        for toxic, own in enumerate(counts):
            n = pa.array(own.values(), pa.int64())
            none = pa.array(np.zeros(len(n), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.string()), n if toxic else none, none if toxic else n],
                                             ["term", "toxic", "clean"])

    return (labelled.select("text", "toxic").mapInArrow(counted, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def unlike_texts(labelled: DataFrame, tries: int = 4) -> DataFrame:
    """Drop most near copies: of rows that share the least hash of their 5-word windows under any of some functions, the smallest doc_id stays."""
    least = least_hashes(labelled.select("doc_id", "text"), 5, tries)
    rows = labelled.join(least.dropDuplicates(["doc_id"]), "doc_id")
    for k in range(tries):
        rows = rows.groupBy(F.col("least")[k]).agg(F.min_by(F.struct(*rows.columns), "doc_id").alias("row")).select("row.*")
    return rows.select(labelled.columns)


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[dict[str, float], frozenset[str]]:
    """Terms with weights, and excepted phrases, from at most about ``sample`` labelled documents.

    A term counts if its share of toxic documents exceeds the usual share by
    more than chance can explain over millions of terms. Its weight is the log
    odds. Of terms that begin alike, the one with the largest odds stays. Of
    near copies only one document is counted, or their rare words would seem
    toxic.
    """
    known = docs.select("doc_id", "text").join(
        labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    path = scratch_path(docs.sparkSession, "toxicity-sample")
    unlike_texts(bounded_sample(known, sample)).write.parquet(path)
    labelled = docs.sparkSession.read.parquet(path)
    totals = {bool(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    if not n_toxic or not n_clean:
        return {}, frozenset()
    usual = n_toxic / (n_toxic + n_clean)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = (F.col("toxic") * F.log(share / usual)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - usual))).otherwise(0.0))
    strong = (term_counts(labelled).where((F.col("toxic") > 0) & (share > 0.8)).withColumn("evidence", evidence)
              .where(F.col("evidence") > MIN_EVIDENCE))
    terms: dict[str, float] = {}
    odds = {r["term"]: math.log((r["toxic"] + 0.5) / n_toxic) - math.log((r["clean"] + 0.5) / n_clean) for r in strong.collect()}
    for term, weight in sorted(odds.items(), key=lambda x: (-round(x[1]), len(x[0]), x[0])):
        if not any(term.startswith(t) or t.startswith(term) for t in terms):
            terms[term] = weight
    return terms, excepted_phrases(labelled, terms) if terms else frozenset()


@lru_cache(maxsize=2)
def automaton(terms: tuple[tuple[str, float], ...]):
    import ahocorasick

    out = ahocorasick.Automaton()
    for term, weight in terms:
        out.add_word(term, (len(term), weight))
    out.make_automaton()
    return out


def matches(finder, text: str) -> Iterator[tuple[str, float]]:
    """The phrase of each match (the word before and the matched word) and the term's weight."""
    for end, (length, weight) in finder.iter(text):
        start = end - length + 1
        before = text.rfind(" ", 0, start) + 1 if start else 0
        yield text[before:text.index(" ", start + 1)].strip(), weight


def excepted_phrases(labelled: DataFrame, terms: dict[str, float]) -> frozenset[str]:
    """Phrases with a term that clean documents use more often than toxic ones, at least three times."""
    shipped = tuple(terms.items())

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = automaton(shipped)
        for batch in batches:
            rows = [{"phrase": p, "toxic": bool(toxic)} for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for p in {p for p, _ in matches(finder, folded(text))}]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("phrase", pa.string()), ("toxic", pa.bool_())]))

    counts = labelled.select("text", "toxic").mapInArrow(found, "phrase string, toxic boolean").groupBy("phrase").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    return frozenset(r["phrase"] for r in counts.where("clean >= 3 and clean > toxic").collect())


def score_text(finder, exceptions: frozenset[str], text: str | None) -> tuple[float, int]:
    """Score from 0 to 1, and the number of matches that count."""
    plain = folded(text)
    weights = [w for phrase, w in matches(finder, plain) if phrase not in exceptions]
    evidence = sum(weights) / (1 + math.log10(1 + plain.count(" ") / 1000))
    return 1 / (1 + math.exp(2 - min(evidence, 40))), len(weights)


def score_toxicity(docs: DataFrame, terms: dict[str, float], exceptions: frozenset[str] = frozenset()) -> DataFrame:
    """doc_id, score (0 to 1) and n_matches of every row; a null or empty text has no match and a low score."""
    shipped = tuple(terms.items())

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = automaton(shipped) if shipped else None
        for batch in batches:
            rows = [score_text(finder, exceptions, t.as_py()) if finder else (0.12, 0) for t in batch.column(1)]
            scores, n = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(n, pa.int64())],
                                             ["doc_id", "score", "n_matches"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, n_matches long")
