"""SentencePiece encoding and decoding of whole corpora through distinct chunks.

Where no piece of a model holds a whitespace marker behind another character,
no merge can cross the border in front of a marker. A text then splits into
chunks, each a run of markers and the word behind it, that the library
segments one by one to the same ids as the whole text. Each task keeps a table
of distinct chunks: the library segments each of them once, and the ids are
joined back by the position of the chunk in its text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
CHUNK = re.compile(f"{MARKER}+[^{MARKER}]*")
TABLE_CHARS = 24_000_000


class ChunkTable:
    """Distinct chunks with their ids as text, their number and what they decode to."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        self.splits = not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        self.rows: dict[str, tuple[str, int, str]] = {}
        self.chars = 0

    def chunks(self, text: str) -> list[str]:
        """The first chunk's first marker is the one that the library puts before a text."""
        marked = MARKER + text.replace(" ", MARKER)
        return CHUNK.findall(marked) if self.splits else [marked]

    def add(self, chunks: set[str]) -> None:
        """Segment chunks that the table lacks; it starts anew when it holds many characters."""
        if self.chars > TABLE_CHARS:
            self.rows, self.chars = {}, 0
        new = [c for c in chunks if c not in self.rows]
        ids = self.library.encode([c[1:] for c in new], out_type=int, num_threads=1)
        if MARKER in new:  # a single blank at the end of a text, not an empty text
            ids[new.index(MARKER)] = [self.library.piece_to_id(MARKER)]
        for chunk, own, back in zip(new, ids, self.library.decode(ids, num_threads=1) if new else []):
            self.rows[chunk] = (" ".join(map(str, own)), len(own), " " + back)
            self.chars += len(chunk) + 10

    def encode(self, texts: list[str]) -> Iterator[tuple[str, int, str]]:
        """Of each text: its ids joined by spaces, their number, the decoded text."""
        split = [self.chunks(t) if t else [] for t in texts]
        self.add(set().union(*split))
        rows = self.rows
        for chunks in split:
            ids, sizes, back = zip(*map(rows.__getitem__, chunks)) if chunks else ((), (), ())
            yield " ".join(ids), sum(sizes), "".join(back)[1:]


@lru_cache(maxsize=2)
def chunk_table(model: bytes) -> ChunkTable:
    return ChunkTable(model)


def _groups(texts: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def _mapped(docs: DataFrame, model_file: str | None, schema: str, finish) -> DataFrame:
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def mapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(model.value)
        end = table.library.eos_id()
        for batch in batches:
            at = 0
            for texts in _groups([t or "" for t in batch.column(1).to_pylist()]):
                rows = [finish((f"{ids} {end}" if ids else str(end)), n + 1, back) for ids, n, back in table.encode(texts)]
                ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_pylist([{"doc_id": d.as_py(), **r} for d, r in zip(ids, rows)], kinds)

    kinds = pa.schema([("doc_id", pa.int64()), *schema_fields(schema)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mapped, f"doc_id long, {schema}")


def schema_fields(schema: str) -> list[tuple[str, pa.DataType]]:
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    return [(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))]


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, ids and decoded text of every document, exactly as the library gives them with an end id.

    ``docs`` has doc_id and text; further columns are ignored. A null text
    counts as empty and has the end id alone. Repeated rows stay, and no
    documents give no rows.
    """
    return _mapped(docs, model_file, "ids array<int>, decoded string",
                   lambda ids, n, back: {"ids": [int(i) for i in ids.split()], "decoded": back})


def encoding_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Number of ids and SHA-256 of ids and decoded text of every document, to compare encodings by."""
    sha = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
    return _mapped(docs, model_file, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                   lambda ids, n, back: {"n_tokens": n, "ids_sha256": sha(ids), "decoded_sha256": sha(back)})
