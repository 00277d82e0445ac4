"""Text quality by attention over passages (gated multiple-instance learning).

A document is a bag of passages, of which only some may give its quality away.
Each passage is encoded from the frequencies of its bytes and byte pairs. Two
small gates decide from the encoding how much attention a passage gets. The
document is scored on the weighted mean of its passages. Labels exist for
documents only, so encoder, attention and score are trained together on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.samples import bounded_sample
from auditlens.llm.text_blocks import text_slices, word_spans
from auditlens.session import scratch_path

PASSAGE_WORDS = 100
PAIRS = 512
FEATURES = 256 + PAIRS
WIDTH = 24
SAMPLE = 6_000


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and each text's first passage; a text without words is one empty passage."""
    starts, _, first = word_spans(data, offsets)
    n = np.maximum(1, -(-np.diff(first) // PASSAGE_WORDS))
    at = np.concatenate([[0], np.cumsum(n)])
    owner = np.repeat(np.arange(len(n)), np.diff(first))
    number = np.arange(len(starts)) - first[owner]
    begins = number % PASSAGE_WORDS == 0
    own = np.zeros(len(data), np.int64)
    own[starts[begins & (number > 0)]] = 1
    before = np.cumsum(own)
    text = np.repeat(np.arange(len(n)), np.diff(offsets))
    lowest = np.concatenate([[0], before])[offsets[:-1]]
    passage = at[text] + before - lowest[text]
    pairs = (data[:-1].astype(np.int64) * 31 + data[1:].astype(np.int64) * 17) % PAIRS
    inside = text[:-1] == text[1:]
    size = at[-1] * FEATURES
    counts = np.bincount(passage * FEATURES + data, minlength=size).astype(np.float32)
    if len(pairs):
        counts += np.bincount((passage[:-1] * FEATURES + 256 + pairs)[inside], minlength=size)
    counts = counts.reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(counts[:, :256].sum(1, keepdims=True), 1)), at


def initial(seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, WIDTH), "encode_bias": (WIDTH,), "tanh_gate": (WIDTH, WIDTH), "sigmoid_gate": (WIDTH, WIDTH),
              "attend": (WIDTH,), "score": (WIDTH,), "score_bias": (1,)}
    return {k: (rng.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict[str, np.ndarray], x: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Encodings, gates, attention weights (they add up to 1 in each document) and document scores."""
    h = np.tanh(x @ model["encode"] + model["encode_bias"])
    t, g = np.tanh(h @ model["tanh_gate"]), sigmoid(h @ model["sigmoid_gate"])
    e = np.exp(np.clip((t * g) @ model["attend"], -20, 20))
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    a = e / np.add.reduceat(e, at[:-1])[owner]
    z = np.add.reduceat(a[:, None] * h, at[:-1], axis=0)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "owner": owner, "p": sigmoid(z @ model["score"] + model["score_bias"])}


def gradients(model: dict[str, np.ndarray], x: np.ndarray, at: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy of the document labels."""
    f = forward(model, x, at)
    d = ((f["p"] - y) / len(y)).astype(np.float32)
    dz = d[:, None] * model["score"]
    spread = dz[f["owner"]]
    da = (spread * f["h"]).sum(1)
    ds = f["a"] * (da - np.add.reduceat(f["a"] * da, at[:-1])[f["owner"]])
    gate = ds[:, None] * model["attend"]
    dt, dg = gate * f["g"] * (1 - f["t"] ** 2), gate * f["t"] * f["g"] * (1 - f["g"])
    dh = (f["a"][:, None] * spread + dt @ model["tanh_gate"].T + dg @ model["sigmoid_gate"].T) * (1 - f["h"] ** 2)
    return {"encode": x.T @ dh, "encode_bias": dh.sum(0), "tanh_gate": f["h"].T @ dt, "sigmoid_gate": f["h"].T @ dg,
            "attend": (f["t"] * f["g"]).T @ ds, "score": f["z"].T @ d, "score_bias": d.sum(keepdims=True)}


def train(x: np.ndarray, at: np.ndarray, y: np.ndarray, passes: int = 25, batch: int = 64, rate: float = 0.01,
          seed: int = 1) -> dict[str, np.ndarray]:
    """Adam on batches of documents, with a falling rate and a little weight decay."""
    model, rng, step = initial(seed), np.random.default_rng(seed), 0
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for done in range(passes):
        order = rng.permutation(len(y))
        for low in range(0, len(y), batch):
            docs = order[low:low + batch]
            rows = np.concatenate([np.arange(at[i], at[i + 1]) for i in docs])
            own = np.concatenate([[0], np.cumsum(at[docs + 1] - at[docs])])
            step += 1
            for k, g in gradients(model, x[rows], own, y[docs]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                model[k] -= rate * (1 - done / passes) * (change + 1e-3 * model[k])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray] | None:
    """Fit on the whole texts of about ``sample`` labelled documents; None if they don't show both labels."""
    known = docs.select("doc_id", "text").join(
        labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
    path = scratch_path(docs.sparkSession, "quality-sample")

    def featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            x, at = passages(data, offsets)
            packed = [x[a:b].astype(np.float16).tobytes() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array(packed, pa.binary())],
                                             ["doc_id", "quality", "passages"])

    bounded_sample(known, sample).select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text").mapInArrow(
        featured, "doc_id long, quality int, passages binary").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path).orderBy("doc_id", "passages").toArrow()
    y = rows["quality"].to_numpy().astype(np.float32)
    if len(set(y.tolist())) < 2:
        return None
    bags = [np.frombuffer(b.as_py(), np.float16).reshape(-1, FEATURES) for b in rows["passages"]]
    return train(np.concatenate(bags).astype(np.float32), np.concatenate([[0], np.cumsum([len(b) for b in bags])]), y)


def score_quality(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and n_passages of every row.

    A null or empty text is scored as one empty passage. Without a model every
    score is 0.5.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            x, at = passages(data, offsets)
            p = forward(shipped.value, x, at)["p"] if shipped.value else np.full(len(at) - 1, 0.5)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(p.astype(np.float64)), pa.array(np.diff(at))],
                                             ["doc_id", "score", "n_passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, n_passages long")
