"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes or text.

A byte-level vocabulary writes every byte as a printable character, so a token
is a string of such characters and may hold only part of a real one. Encoding
maps the bytes that each token covers to characters of the text; tokens that
split a character all name that character. Decoding looks the bytes up again.

A ``.tiktoken`` file has only tokens and ranks. The merges that the
``tokenizers`` library needs follow from them: a token is the last merge of
the two parts that lower ranks alone make of its bytes.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from quarry.llm.tokens import KnownPieces, encode_all
from quarry.llm.textarrays import Texts, byte_set, running, slices
from quarry.session import table_path

RANKS = "byte_bpe_50k.tiktoken"
# The vocabulary's split pattern: contractions, then words, numbers and marks with the blank before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct words, with the blanks before them, that a worker remembers.
KNOWN_PIECES = 1_000_000

_BLANKS = byte_set(" \t\n\r")
_PRINTED = byte_set("".join(map(chr, range(0x21, 0x7F))))


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if Latin-1 prints it, else the next one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printed else next(spare)) for b in range(256)]


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts left of a token when its bytes are merged by all ranks below its own."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            raise ValueError(f"token {ranks[token]} cannot be made from tokens of lower rank")
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


class ByteTokenizer:
    """Encodes and decodes Arrow columns with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str, pattern: str = SPLIT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        letters = byte_characters()
        spell = lambda token: "".join(letters[b] for b in token)
        merges = [tuple(map(spell, last_merge(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
        self.tokenizer = Tokenizer(models.BPE(vocab={spell(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.words = KnownPieces(lambda pieces: encode_all(self.tokenizer, pieces), KNOWN_PIECES)
        # The reversed byte table: the bytes of all tokens in a row, and where each token's bytes begin.
        byte_of = {c: b for b, c in enumerate(letters)}
        spelled = [self.tokenizer.id_to_token(i) or "" for i in range(max(ranks.values()) + 1)]
        self.size = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.begin = running(self.size)[:-1]
        self.bytes = np.frombuffer(bytes(byte_of[c] for token in spelled for c in token), np.uint8)

    def encode(self, column: pa.Array) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
        """Some texts at a time, their ids in a row, and where each text's ids begin and end."""
        for texts in slices(column):
            yield texts, *self.words.tokenize(texts, *_pieces(texts))

    def characters(self, texts: Texts, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every id the first character that it covers a byte of, the one after the last, and whether it splits one.

        Characters are counted through all ``texts``.
        """
        ends = running(self.size[ids])
        begins = (texts.data & 0xC0) != 0x80
        character = np.cumsum(begins) - 1
        whole = np.append(begins, True)
        return character[ends[:-1]], character[ends[1:] - 1] + 1, ~(whole[ends[:-1]] & whole[ends[1:]])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and where each id's bytes begin and end."""
        ends = running(self.size[ids])
        return self.bytes[np.repeat(self.begin[ids] - ends[:-1], self.size[ids]) + np.arange(ends[-1])], ends


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the words with the blanks before them; no match of the split pattern crosses their bounds.

    That holds where something printed stands before a blank. Beyond ASCII only
    two-byte characters from U+00C0 on count as printed, none of them is white space.
    """
    data = texts.data
    printed = _PRINTED[data]
    printed[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    bounds = np.unique(np.concatenate([texts.offsets, np.flatnonzero(printed[:-1] & _BLANKS[data[1:]]) + 1]))
    return bounds[:-1], bounds[1:]


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The worker's tokenizer for a file."""
    return ByteTokenizer(path)


def _packed(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of one value for each two neighbouring ``ends``, which count bytes of ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes())])


def encoded(docs: DataFrame, ranks: str, column: str = "text", split: str | None = None) -> DataFrame:
    """``docs`` with the texts of ``column`` replaced by their token ids, little-endian 32-bit integers in a row.

    ``ranks`` is the path of the vocabulary on every worker. ``split`` names a
    column to add with the number of tokens that split a character. A null or
    empty text has no tokens, and strings that look like special tokens are
    ordinary text. A text is encoded whole, however long; repeated rows and all
    other columns stay as they are.
    """
    at = docs.columns.index(column)
    schema = T.StructType([T.StructField(column, T.BinaryType()) if i == at else f for i, f in enumerate(docs.schema)])
    if split:
        schema = T.StructType([*schema, T.StructField(split, T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, done = byte_tokenizer(ranks), 0
            for texts, ids, ends in known.encode(batch.column(at)):
                columns = batch.slice(done, len(texts)).columns
                columns[at] = _packed(ids.astype("<u4"), 4 * ends)
                if split:
                    columns.append(pa.array(np.diff(running(known.characters(texts, ids)[2])[ends])))
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                done += len(texts)

    return docs.mapInArrow(encode, schema)


def decoded(docs: DataFrame, ranks: str, column: str = "text") -> DataFrame:
    """``docs`` with the token ids of ``column`` replaced by the bytes that they stand for; null has none.

    These are a whole text's bytes if all its ids are there. Ids cut out of a
    text may begin or end inside a character: ``readable`` shows such bytes.
    """
    names, at = docs.columns, docs.columns.index(column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, done = byte_tokenizer(ranks), 0
            for values in slices(batch.column(at)):
                data, ends = known.decode(values.data.view("<u4"))
                columns = batch.slice(done, len(values)).columns
                columns[at] = _packed(data, ends[values.offsets // 4])
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(values)

    return docs.mapInArrow(decode, docs.schema)


def readable(data: str | Column) -> Column:
    """Decoded bytes as text, with U+FFFD for what is only part of a character."""
    return F.make_valid_utf8(F.col(data).cast("string") if isinstance(data, str) else data.cast("string"))


def token_spans(text: str | Column, ranks: str) -> Column:
    """For each token of a text the first character it covers and the one after the last (``start``, ``end``).

    Tokens that split a character all name it.
    """

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def of(column: pa.Array) -> pa.Array:
        known, spans, counts = byte_tokenizer(ranks), [np.zeros((2, 0), np.int32)], [np.zeros(0, np.int64)]
        for texts, ids, at in known.encode(column):
            start, end, _ = known.characters(texts, ids)
            before = np.repeat(running((texts.data & 0xC0) != 0x80)[texts.offsets[:-1]], np.diff(at))
            spans.append(np.stack([start - before, end - before]).astype(np.int32))
            counts.append(np.diff(at))
        pairs = pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(spans, axis=1))), ["start", "end"])
        return pa.ListArray.from_arrays(pa.array(running(np.concatenate(counts)).astype(np.int32)), pairs)

    return of(text)


def byte_tokens_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per document the number of tokens, digests of its ids and of the bytes they decode to, and how many tokens split a character."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    ids = encoded(docs, ranks, split="n_split").select(
        "doc_id", (F.octet_length("text") / 4).cast("long").alias("n_tokens"), F.sha2("text", 256).alias("ids_sha256"), "text", "n_split")
    return decoded(ids, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"), "n_split")
