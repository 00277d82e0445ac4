"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed rules find the regular forms. A character-level bidirectional LSTM with a
CRF on top finds irregular ones, such as a phone number without its country
code. It learns from spans that the rules label in a sample of the corpus, half
of them rewritten into irregular forms.

Every kind needs a digit or an @ sign. So the network reads the surroundings of
these characters and nothing else. Long surroundings are read in overlapping
windows; each character takes its tag from the window in which it lies nearest
the middle. Spans of the rules always stay, and learned ones are added where
they don't overlap them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.samples import bounded_sample
from auditlens.session import scratch_path

KINDS = ["email", "ip", "card", "phone"]
SAMPLE = 4_000
MARGIN = 24
WINDOW = 96
STRIDE = 48
WIDTH = 16
TAGS = 1 + 2 * len(KINDS)

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]+")

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans of the regular forms, leftmost and without overlaps within a kind; linear in the text's length."""
    spans, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            spans.append((start, 0, last))
        at = text.find("@", last)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() < 40 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def windows(text: str) -> list[tuple[int, int]]:
    """Parts of the text, of at most the window size, that cover all surroundings of digits and @ signs."""
    regions: list[list[int]] = []
    for m in TRIGGER.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if regions and start <= regions[-1][1]:
            regions[-1][1] = end
        else:
            regions.append([start, end])
    return [(low, min(low + WINDOW, end)) for start, end in regions
            for low in range(start, max(start + 1, end - WINDOW + STRIDE), STRIDE)]


_SIGNS = " \n@.+-()_%:/,#*'\""
CLASSES = 6 + len(_SIGNS)  # 0 beyond the text, 1 other, 2 digit, 3 small, 4 capital, 5 other letter, then each sign
_CLASS = np.ones(0x250, np.uint8)
for _code in range(0x250):
    _char = chr(_code)
    _CLASS[_code] = (6 + _SIGNS.index(_char) if _char in _SIGNS else 2 if _char in "0123456789" else
                     3 if "a" <= _char <= "z" else 4 if "A" <= _char <= "Z" else 5 if _char.isalpha() else 1)


def classes(parts: list[str]) -> np.ndarray:
    """Character classes of the parts, one row each, filled up with 0."""
    out = np.zeros((len(parts), WINDOW), np.uint8)
    for row, part in zip(out, parts):
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        row[:len(codes)] = np.where(codes < len(_CLASS), _CLASS[np.minimum(codes, len(_CLASS) - 1)], 5)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial(seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    model = {f"{name}{way}": rng.normal(0, scale, shape).astype(np.float32) for way in "lr" for name, scale, shape in
             (("read_", 0.3, (CLASSES, 4 * WIDTH)), ("keep_", 0.2, (WIDTH, 4 * WIDTH)))}
    return model | {"emit": rng.normal(0, 0.2, (2 * WIDTH, TAGS)).astype(np.float32), "emit_bias": np.zeros(TAGS, np.float32),
                    "follow": np.zeros((TAGS, TAGS), np.float32)}


def run_lstm(read: np.ndarray, keep: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each character, and what the way back needs."""
    h = c = np.zeros((len(x), WIDTH), np.float32)
    states, trace = [], []
    for t in range(x.shape[1]):
        z = read[x[:, t]] + h @ keep
        gates, new = sigmoid(z[:, :3 * WIDTH]), np.tanh(z[:, 3 * WIDTH:])
        i, f, o = np.split(gates, 3, axis=1)
        before, c = c, f * c + i * new
        squashed = np.tanh(c)
        trace.append((h, before, i, f, o, new, squashed))
        h = o * squashed
        states.append(h)
    return np.stack(states, 1), trace


def lstm_gradients(keep: np.ndarray, x: np.ndarray, trace: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_keep, all_dz = np.zeros_like(keep), np.zeros((*x.shape, 4 * WIDTH), np.float32)
    dh = dc = np.zeros((len(x), WIDTH), np.float32)
    for t in reversed(range(x.shape[1])):
        h, before, i, f, o, new, squashed = trace[t]
        dh = dh + d_states[:, t]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], 1)
        all_dz[:, t] = dz
        d_keep += h.T @ dz
        dh, dc = dz @ keep.T, dc * f
    of_class = (x.reshape(-1, 1) == np.arange(CLASSES)).astype(np.float32)
    return of_class.T @ all_dz.reshape(-1, 4 * WIDTH), d_keep


def emissions(model: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    left, left_trace = run_lstm(model["read_l"], model["keep_l"], x)
    right, right_trace = run_lstm(model["read_r"], model["keep_r"], x[:, ::-1])
    states = np.concatenate([left, right[:, ::-1]], 2)
    return states @ model["emit"] + model["emit_bias"], states, left_trace, right_trace


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def gradients(model: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Of the CRF's negative log likelihood, by the forward-backward algorithm and back through both LSTMs."""
    e, states, left_trace, right_trace = emissions(model, x)
    n, length, _ = e.shape
    follow = model["follow"]
    ahead, back = np.zeros_like(e), np.zeros_like(e)
    ahead[:, 0] = e[:, 0]
    for t in range(1, length):
        ahead[:, t] = e[:, t] + log_sum(ahead[:, t - 1, :, None] + follow, 1)
    for t in range(length - 2, -1, -1):
        back[:, t] = log_sum(follow + (e[:, t + 1] + back[:, t + 1])[:, None, :], 2)
    total = log_sum(ahead[:, -1], 1)
    de = np.exp(ahead + back - total[:, None, None])
    np.put_along_axis(de, y[:, :, None], np.take_along_axis(de, y[:, :, None], 2) - 1, 2)
    pairs = np.exp(ahead[:, :-1, :, None] + follow + (e + back)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
    np.subtract.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
    de /= n
    d_states = de @ model["emit"].T
    read_l, keep_l = lstm_gradients(model["keep_l"], x, left_trace, d_states[:, :, :WIDTH])
    read_r, keep_r = lstm_gradients(model["keep_r"], x[:, ::-1], right_trace, d_states[:, ::-1, WIDTH:])
    return {"read_l": read_l, "keep_l": keep_l, "read_r": read_r, "keep_r": keep_r, "follow": pairs / n,
            "emit": np.tensordot(states, de, ([0, 1], [0, 1])), "emit_bias": de.sum((0, 1))}


def decode(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The likeliest tags of each row (Viterbi)."""
    e = emissions(model, x)[0]
    score, came = e[:, 0], []
    for t in range(1, e.shape[1]):
        paths = score[:, :, None] + model["follow"]
        came.append(paths.argmax(1))
        score = paths.max(1) + e[:, t]
    tags = [score.argmax(1)]
    for step in reversed(came):
        tags.append(np.take_along_axis(step, tags[-1][:, None], 1)[:, 0])
    return np.stack(tags[::-1], 1)


def irregular(kind: int, span: str, rng: np.random.Generator) -> str:
    """Another way in which people write the same data."""
    if kind == 0:
        return span.replace("@", rng.choice([" @ ", "@ ", " @"]))
    if kind == 2:
        digits = re.sub("[ -]", "", span)
        return rng.choice([".", "  "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        return re.sub(r"^\+[0-9]{1,3}[ -]?", "", span)
    return span


def labelled_part(text: str, spans: list[Span], low: int, high: int, rng: np.random.Generator) -> tuple[str, np.ndarray]:
    """A window's text and tags; spans wholly inside are rewritten in half of the windows."""
    out, tags, at, rewrite = "", [], low, rng.random() < 0.5
    for start, kind, end in spans:
        if start < at or end > high:
            continue
        own = irregular(kind, text[start:end], rng) if rewrite else text[start:end]
        out += text[at:start] + own
        tags += [0] * (start - at) + [1 + 2 * kind] + [2 + 2 * kind] * (len(own) - 1)
        at = end
    tags += [0] * (high - at)
    return (out + text[at:high])[:WINDOW], np.array((tags + [0] * WINDOW)[:WINDOW])


def train(texts: list[str], steps: int = 400, batch: int = 48, rate: float = 0.02, seed: int = 1) -> dict[str, np.ndarray] | None:
    """Fit on windows of the texts, half of each batch with personal data; None if the texts hold none."""
    rng = np.random.default_rng(seed)
    parts: tuple[list, list] = ([], [])
    for text in texts:
        spans = rule_spans(text)
        for low, high in windows(text):
            inside = [s for s in spans if s[0] < high and s[2] > low]
            if all(low <= start and end <= high for start, _, end in inside):
                parts[bool(inside)].append((text, inside, low, high))
    if not parts[1]:
        return None
    model, mean, square = initial(seed), {}, {}
    for step in range(1, steps + 1):
        chosen = [pool[rng.integers(len(pool))] for pool in (parts[0] or parts[1], parts[1]) for _ in range(batch // 2)]
        made = [labelled_part(*c, rng) for c in chosen]
        for k, g in gradients(model, classes([m[0] for m in made]), np.stack([m[1] for m in made])).items():
            g = np.clip(g, -1, 1)
            mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
            square[k] = 0.999 * square.get(k, 0) + 0.001 * g * g
            change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
            model[k] = (model[k] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    return model


def learn_spans(docs: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray] | None:
    """Fit on about ``sample`` whole texts of those that hold a digit or an @ sign."""
    path = scratch_path(docs.sparkSession, "personal-data-sample")
    bounded_sample(docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]")), sample).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path).orderBy("doc_id", "text").toArrow()
    return train(rows["text"].to_pylist())


def plausible(kind: int, span: str) -> bool:
    """Whether a learned span holds enough of what its kind needs."""
    digits = sum(c in "0123456789" for c in span)
    return ("@" in span and "." in span, span.count(".") == 3 and digits <= 12, 12 <= digits <= 19, 9 <= digits <= 15)[kind]


def learned_spans(model: dict[str, np.ndarray], texts: list[str], batch: int = 1024) -> Iterator[list[Span]]:
    """What the network finds in each text, with overlapping windows brought together."""
    places = [(n, low, high) for n, text in enumerate(texts) for low, high in windows(text)]
    tags: dict[int, dict[int, tuple[int, int]]] = {}
    for first in range(0, len(places), batch):
        own = places[first:first + batch]
        found = decode(model, classes([texts[n][low:high] for n, low, high in own]))
        for row in np.flatnonzero(found.any(1)):
            n, low, high = own[row]
            known = tags.setdefault(n, {})
            for k, tag in enumerate(found[row, :high - low].tolist()):
                margin = min(k, high - low - 1 - k)
                if margin >= known.get(low + k, (-1, 0))[0]:
                    known[low + k] = (margin, tag)
        for row in np.flatnonzero(~found.any(1)):
            n, low, high = own[row]
            for k in range(high - low) if n in tags else ():
                margin = min(k, high - low - 1 - k)
                if margin > tags[n].get(low + k, (-1, 0))[0]:
                    tags[n][low + k] = (margin, 0)
    for n, text in enumerate(texts):
        spans, start, kind, last = [], None, 0, -2
        for at, (_, tag) in [*sorted(tags.get(n, {}).items()), (len(text) + 1, (0, 0))]:
            if start is not None and (at != last + 1 or tag != 2 + 2 * kind):
                spans.append((start, kind, last + 1))
                start = None
            if tag % 2:
                start, kind = at, tag // 2
            last = at
        yield [s for s in spans if plausible(s[1], text[s[0]:s[2]])]


def with_learned(base: list[Span], learned: list[Span]) -> list[Span]:
    return sorted(base + [s for s in learned if all(s[2] <= b[0] or s[0] >= b[2] for b in base)])


def spans_of(model: dict[str, np.ndarray] | None, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """Of each text: the rules' spans, and all spans."""
    base = [rule_spans(t) for t in texts]
    learned = learned_spans(model, texts) if model else ([] for _ in texts)
    yield from ((own, with_learned(own, more)) for own, more in zip(base, learned))


def find_personal_data(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """doc_id, number of rule spans of each kind, the rule spans and all spans (kind:start:end) of every row.

    A null text counts as empty and has no spans. Without a model, only the
    rules apply. Positions are code points, ends exclusive.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = [[sum(s[1] == k for s in base) for k in range(4)] + [written(base), written(spans)]
                    for base, spans in spans_of(shipped.value, texts)]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds))],
                ["doc_id", *(f"n_{k}" for k in KINDS), "rule_spans", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, rule_spans string, spans string")


def mask_personal_data(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; all rows and columns stay, n_chars is updated."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def masked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            out = []
            for text, (_, spans) in zip(texts, spans_of(shipped.value, [t or "" for t in texts])):
                end, parts = 0, []
                for start, kind, to in spans:
                    if start >= end:
                        parts += [text[end:start], f"<{KINDS[kind]}>"]
                    end = max(end, to)
                out.append("".join([*parts, text[end:]]) if spans else text)
            columns = [pa.array(out, pa.string()) if k == at else column for k, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    out = docs.mapInArrow(masked, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
