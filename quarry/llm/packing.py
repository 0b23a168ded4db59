"""Packing token sequences under several limits at once.

A training sequence has room for a number of tokens, of segments and of tokens
that bear loss. An example asks for some of each, so filling sequences is
vector bin packing: the next example to go in is the one whose needs point the
same way as the room that is left (the largest dot product), among those that
fit. When none fits, the best one is cut to fill the sequence exactly.

Texts are tokenized and packed where they are read. Each task carries its
unfinished sequence from batch to batch and ends with fewer than one sequence
of rest, which it cuts into powers of two. So there is no shuffle and almost
no padding, and a task holds one batch of tokens at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tokens import word_tokenizer
from quarry.session import table_path

VOCABULARY = "word_bpe_49k.json"
# Rows tokenized and packed together; the choice of the next example is among them.
PACK_ROWS = 1000
PIECE_TYPE = (
    "start long, length long, doc_tokens long, loss_tokens long, sequence_id long, offset long, tokens binary"
)


@dataclass(frozen=True)
class Limits:
    """Room in one sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Example:
    """Token ids not packed yet, from ``start`` on; the first ``prompt`` ids of the example bear no loss."""

    key: object
    ids: np.ndarray
    prompt: int
    start: int = 0


@dataclass
class Packer:
    """Fills one sequence after the other; ``pieces`` holds what the open one has."""

    limits: Limits
    cut: bool
    first_id: int
    sequences: int = 0
    pieces: list[tuple[Example, int, int]] = field(default_factory=list)

    def room(self) -> np.ndarray:
        used = sum(b - a for _, a, b in self.pieces)
        loss = sum(max(0, b - max(a, e.prompt)) for e, a, b in self.pieces)
        return np.array([self.limits.tokens - used, self.limits.segments - len(self.pieces),
                         self.limits.loss_tokens - loss])

    def add(self, examples: list[Example]) -> Iterator[tuple]:
        """Place all examples; the rows of every sequence that is complete come out."""
        size = np.array([[len(e.ids), 1, len(e.ids) - min(e.prompt, len(e.ids))] for e in examples]).reshape(-1, 3)
        open_ = size[:, 0] > 0
        scale = 1 / np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        room = self.room()
        while open_.any():
            score = size @ (room * scale * scale)
            fits = open_ & (size <= room).all(axis=1)
            if fits.any():
                at = int(np.argmax(np.where(fits, score, -1)))
                take = int(size[at, 0])
            elif room.min() <= 0 or (not self.cut and self.pieces):
                yield from self.close()
                room = self.room()
                continue
            else:
                at = int(np.argmax(np.where(open_, score, -1)))
                e = examples[at]
                take = int(min(room[0], max(0, e.prompt - e.start) + room[2], size[at, 0]))
            e = examples[at]
            loss = max(0, e.start + take - max(e.start, e.prompt))
            self.pieces.append((e, e.start, e.start + take))
            room = room - [take, 1, loss]
            e.start += take
            size[at] -= [take, 0, loss]
            open_[at] = size[at, 0] > 0
            if room.min() <= 0:
                yield from self.close()
                room = self.room()

    def close(self) -> Iterator[tuple]:
        """The rows of the open sequence, which is then empty."""
        offset = 0
        for e, a, b in self.pieces:
            loss = max(0, b - max(a, e.prompt))
            yield e.key, a, b - a, len(e.ids), loss, self.first_id + self.sequences, offset, e.ids[a:b].tobytes()
            offset += b - a
        self.sequences += bool(self.pieces)
        self.pieces = []

    def finish(self) -> Iterator[tuple]:
        """The rest, cut into sequences whose lengths are powers of two if cuts are allowed."""
        rest, left = self.pieces, sum(b - a for _, a, b in self.pieces)
        while self.cut and left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            self.pieces = []
            while room:
                e, a, b = rest[0]
                to = min(b, a + room)
                self.pieces.append((e, a, to))
                room -= to - a
                rest = rest[1:] if to == b else [(e, to, b), *rest[1:]]
            yield from self.close()
        yield from self.close()


def pack_examples(
    docs: DataFrame, tokenizer: str, limits: Limits = Limits(), key: str = "doc_id", text: str = "text",
    prompt: str | None = None, end_id: int = 2, cut: bool = True,
) -> DataFrame:
    """The pieces of all sequences: ``key``, ``start``, ``length``, ``doc_tokens``, ``loss_tokens``,
    ``sequence_id``, ``offset`` and the ids as little-endian 32-bit ``tokens``.

    ``tokenizer`` is the path of the vocabulary on every worker. Each example
    is the ids of ``prompt`` (no loss) and ``text``, then ``end_id``. A null
    or empty text is just ``end_id``; repeated rows are packed each by itself;
    an empty table has no pieces. Without ``cut`` an example stays whole unless
    it is longer than a sequence, and the last sequences may be short.
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), *T.StructType.fromDDL(PIECE_TYPE).fields])
    columns = [key, text, *([prompt] if prompt else [])]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_tokenizer(tokenizer)
        packer = Packer(limits, cut, TaskContext.get().partitionId() << 33)
        into = None
        for batch in batches:
            into = pa.schema([batch.schema.field(0), *_PIECE_SCHEMA])
            for at in range(0, batch.num_rows, PACK_ROWS):
                yield _rows(packer.add(_examples(batch.slice(at, PACK_ROWS), known, end_id)), into)
        if into:
            yield _rows(packer.finish(), into)

    return docs.select(*(F.col(f"`{c}`") for c in columns)).mapInArrow(pack, schema)


_PIECE_SCHEMA = [
    *(pa.field(c, pa.int64()) for c in ("start", "length", "doc_tokens", "loss_tokens", "sequence_id", "offset")),
    pa.field("tokens", pa.binary()),
]


def _examples(rows: pa.RecordBatch, known, end_id: int) -> list[Example]:
    parts = [known.tokenize(column) for column in reversed(rows.columns[1:])]  # the prompt, if any, comes first
    end = np.array([end_id], np.int32)
    prompts = np.diff(parts[0][1]) if len(parts) > 1 else np.zeros(rows.num_rows, np.int64)
    return [
        Example(key, np.concatenate([*(ids[at[i] : at[i + 1]] for ids, at in parts), end]), int(prompts[i]))
        for i, key in enumerate(rows.column(0).to_pylist())
    ]


def _rows(pieces: Iterator[tuple], into: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*pieces, strict=True)) or [[]] * len(into)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, into, strict=True)], schema=into)


def pack_documents(docs: DataFrame) -> DataFrame:
    """The documents packed with the vocabulary that the setting TOKENIZER_DIR points to."""
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def sequence_packing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 4096 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
