"""Language of a text from averaged hashed subword embeddings.

Every run of three or four bytes is a subword with an embedding, shared by
hash. The mean embedding of a text goes through one linear softmax layer. Both
are trained by stochastic gradient descent. A temperature, fitted on rows kept
back from training, makes the scores honest, and a least score below which a
prediction is marked as rejected keeps the error of the accepted ones low.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.text_blocks import text_slices
from auditlens.session import scratch_path

BUCKETS = 1 << 16
WIDTH = 16
ROWS_PER_LANGUAGE = 600
SAMPLE_ROWS = 120_000  # in all, where languages are many
LEAST_ROWS = 20  # of each language even then
ACCEPTED_ERROR = 0.01


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 3 and of 4 bytes: their buckets, in order, and each text's first run."""
    d = data.astype(np.uint32)
    for n in (3, 4):
        size = max(0, len(d) - n + 1)
        h = np.full(size, n, np.uint32)
        for k in range(n):
            h = (h ^ d[k:k + size]) * np.uint32(0x01000193)
        h = (h ^ (h >> np.uint32(15))) & np.uint32(BUCKETS - 1)
        left = np.repeat(offsets[1:], np.diff(offsets))[:size] - np.arange(size)
        inside = left >= n
        yield h[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(offsets, size)]


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # for each bucket its language scores or, where languages are many, its shorter embedding
    layer: np.ndarray  # from means of the table to language scores
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, n = np.zeros((len(offsets) - 1, len(self.table))), np.zeros(len(offsets) - 1)
        for buckets, at in subwords(data, offsets):
            has = np.flatnonzero(np.diff(at))
            n += np.diff(at)
            if len(has):
                for k in range(len(self.table)):
                    total[has, k] += np.add.reduceat(self.table[k][buckets], at[has], dtype=np.float64)
        z = (total / np.maximum(n, 1)[:, None] @ self.layer + self.bias) / self.temperature
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def _mean_parts(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    buckets = np.concatenate([b for b, _ in subwords(data, np.array([0, len(data)]))])
    own, n = np.unique(buckets, return_counts=True)
    return own, (n / max(n.sum(), 1)).astype(np.float32)


def train(texts: list[str], langs: list[str], passes: int = 4, rate: float = 2.0, seed: int = 1) -> LanguageModel:
    """Fit the model on some rows; every tenth is kept back to calibrate it, but never all of a language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(langs))
    target = np.searchsorted(np.array(languages, object), np.array(langs, object))
    order = rng.permutation(len(texts))
    tenth = np.arange(len(order)) % 10 == 0
    tenth[np.unique(target[order], return_index=True)[1]] = False
    held, fit = (order[tenth], order[~tenth]) if len(order) >= 50 and tenth.any() else (order, order)
    parts = {i: _mean_parts(texts[i]) for i in fit}
    embed = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    out = rng.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for step in range(passes):
        for i in rng.permutation(fit):
            own, share = parts[i]
            hidden = share @ embed[own]
            z = hidden @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[target[i]] -= 1
            p *= rate / (1 + step)
            embed[own] -= share[:, None] * (out @ p) * 10
            out -= np.outer(hidden, p)
            bias -= 0.1 * p
    table, layer = (embed @ out, np.eye(len(languages))) if len(languages) <= WIDTH else (embed, out.astype(np.float64))
    model = LanguageModel(languages, np.ascontiguousarray(table.T), layer, bias.astype(np.float64))
    encoded = [texts[i].encode("utf-8", "replace") for i in held]
    data, offsets = np.frombuffer(b"".join(encoded), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in encoded])])
    loss = {}
    for model.temperature in np.geomspace(0.25, 8, 21):
        p = model.probabilities(data, offsets)
        loss[model.temperature] = -np.log(p[np.arange(len(held)), target[held]] + 1e-9).mean()
    model.temperature = min(loss, key=loss.get)
    p = model.probabilities(data, offsets)
    best = np.sort(p.max(1))[::-1]
    wrong = np.cumsum((p.argmax(1) != target[held])[np.argsort(-p.max(1), kind="stable")])
    fine = np.flatnonzero(wrong <= ACCEPTED_ERROR * np.arange(1, len(held) + 1))
    model.least_score = float(best[fine[-1]]) if len(fine) and fine[-1] < len(best) - 1 else 0.0
    return model


def learn_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``rows_per_language`` whole texts of every language, fewer where languages are many; None without any."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    wanted = min(rows_per_language, max(LEAST_ROWS, SAMPLE_ROWS // len(counts)))
    limits = docs.sparkSession.createDataFrame([(r["lang"], min(1.0, wanted / r["count"]) * (1 << 30)) for r in counts], "lang string, top double")
    path = scratch_path(docs.sparkSession, "language-sample")
    known.join(F.broadcast(limits), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("top")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path).orderBy("doc_id", "text").toArrow()
    return train(rows["text"].to_pylist(), rows["lang"].to_pylist())


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and rejected of every row.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if there was nothing to learn from.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped.value
        for rows, data, offsets in text_slices(batches):
            letters = pc.fill_null(pc.match_substring_regex(rows.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
            if own is None:
                names, score = np.full(len(letters), "und", object), np.zeros(len(letters))
            else:
                p = own.probabilities(data, offsets)
                names = np.where(letters, np.array(own.languages, object)[p.argmax(1)], "und")
                score = np.where(letters, p.max(1), 0.0)
            rejected = ~letters | (score < (own.least_score if own else 1))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double, rejected boolean")
