"""Quality rules: an isolation forest over rule statistics, calibrated on labelled documents.

Each text is reduced to a few statistics of the kind that hand-written quality
rules look at: how long its words are, how much of it is symbols, capitals or
repeats. Two fixed rules reject texts that are too short or mostly repeat
themselves. The isolation forest judges the rest: random splits separate an
unusual text from the others after few steps, so a short mean path marks an
anomaly. The forest grows on labelled good documents, and the path length
below which a document is dropped is chosen on labelled good and bad ones.

The forest and the threshold come from at most ``FIT_ROWS`` labelled
documents. Every document of the table is then scored where it is read: there
is no shuffle, and the text crosses to Python once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, quoted
from quarry.llm.textarrays import WHITE, Texts, byte_set, running, shingles, slices
from quarry.session import table_path

# Labelled documents that the forest and its threshold are fitted on.
FIT_ROWS = 8000
TREES = 100
TREE_ROWS = 256
TREE_DEPTH = 8
# Labelled good documents that a threshold may reject, as a share.
GOOD_LOSS = 0.002

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNTS = ("n_lines", "n_capitals", "n_marks", "n_lone_marks", "n_capital_words", "n_stutters")
VERDICT_TYPE = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, path_length double, kept boolean"

_SYMBOLS = byte_set("#*$%&|<>")
_CAPITALS = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = byte_set("!?\"'()[]{}:;=+/\\_~^@`-")


def count_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The statistics of each text: ``COUNTS`` and ``EXTRA_COUNTS``, as arrays of whole numbers."""
    data = texts.data
    start, end = texts.spans(WHITE)
    totals = texts.hash_totals()
    first_word = np.searchsorted(start, texts.offsets)
    n_words = np.diff(first_word)
    out = {"n_words": n_words}
    out["word_chars"] = texts.sums(((data & 0xC0) != 0x80) & ~WHITE[data])
    out["n_symbols"] = texts.sums(_SYMBOLS[data])

    line_start, line_end = texts.lines()
    line_text = np.repeat(np.arange(len(texts)), texts.line_counts())
    filled = np.searchsorted(start, line_start) < np.searchsorted(start, line_end)
    key = texts.hashes(line_start[filled], line_end[filled], totals)
    out["n_dup_lines"] = _later_repeats(key, line_text[filled], len(texts))
    words = texts.hashes(start, end, totals)
    out["n_repeat_words"] = _repeat_words(words, n_words, first_word)

    capitals = _CAPITALS[data]
    seen = running(capitals, np.int32)
    all_capitals = (seen[end] - seen[start] >= 2) & (2 * (seen[end] - seen[start]) > end - start)
    lone = (end - start == 1) & (_SYMBOLS | _MARKS)[data[start]]
    out["n_lines"] = np.bincount(line_text[filled], minlength=len(texts))
    out["n_capitals"] = np.diff(seen[texts.offsets])
    out["n_marks"] = texts.sums(_MARKS[data])
    out["n_lone_marks"] = np.diff(running(lone)[first_word])
    out["n_capital_words"] = np.diff(running(all_capitals)[first_word])
    stutters = np.zeros(len(words), bool)
    stutters[1:] = words[1:] == words[:-1]
    stutters[first_word[:-1][n_words > 0]] = False
    out["n_stutters"] = np.diff(running(stutters)[first_word])
    return out


def _later_repeats(key: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Per owner, how many of its keys equal an earlier key of the same owner."""
    order = np.lexsort((key, owner))
    same = (key[order][1:] == key[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return np.bincount(owner[order][1:][same], minlength=n)


def _repeat_words(words: np.ndarray, n_words: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of ``REPEAT_WINDOW`` words found twice or more in it."""
    windows = shingles(words, REPEAT_WINDOW)
    if not len(windows):
        return np.zeros(len(n_words), np.int64)
    owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    whole = owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :]
    key = windows ^ (owner[: len(windows)] * np.uint64(0xD6E8FEB86659FD93))
    ordered = np.sort(key[whole])
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words) + 1, np.int32)
    if len(repeated):
        near = np.zeros(1 << 16, bool)
        near[repeated & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(whole & near[key & np.uint64(0xFFFF)])
        at = maybe[repeated[np.minimum(np.searchsorted(repeated, key[maybe]), len(repeated) - 1)] == key[maybe]]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + REPEAT_WINDOW, -1)
    return np.diff(running(np.cumsum(covered[:-1]) > 0)[first_word])


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """The fixed rules: too few words, or too many of them repeated."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Rates that do not depend on a text's length, one row per text."""
    words, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    return np.column_stack([
        stats["word_chars"] / words,
        stats["n_symbols"] / chars,
        stats["n_capitals"] / chars,
        stats["n_marks"] / chars,
        stats["n_lone_marks"] / words,
        stats["n_capital_words"] / words,
        stats["n_stutters"] / words,
        stats["n_repeat_words"] / words,
        stats["n_dup_lines"] / np.maximum(stats["n_lines"], 1),
    ])


@dataclass
class Forest:
    """Isolation trees as complete binary trees: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    threshold: float = 0.0

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean over the trees of the steps that isolate each row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(TREE_DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] >= split[node])
            total += length[node]
        return total / len(self.feature)


def _expected_path(n: int) -> float:
    """Mean path of a failed search in a random binary tree of ``n`` rows: what a leaf of n rows still needs."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(x: np.ndarray, seed: int = 7) -> Forest:
    """Grow ``TREES`` trees, each on ``TREE_ROWS`` random rows, by random splits of random columns.

    A split is drawn from the range of the subsample widened by half on both
    sides, so that values beyond anything seen when growing are cut off too.
    """
    rng, size = np.random.default_rng(seed), 2 ** (TREE_DEPTH + 1) - 1
    forest = Forest(np.zeros((TREES, size), np.int64), np.zeros((TREES, size)), np.zeros((TREES, size)))
    low, high = x.min(axis=0), x.max(axis=0)
    margin = (high - low) / 2 + 1e-3
    for t in range(TREES):
        sample = x[rng.choice(len(x), min(TREE_ROWS, len(x)), replace=False)]
        todo = [(0, 0, sample, low - margin, high + margin)]
        while todo:
            node, depth, rows, lo, hi = todo.pop()
            if depth == TREE_DEPTH or len(rows) < 2:
                _fill_leaf(forest.length[t], node, depth + _expected_path(len(rows)))
                continue
            f = rng.integers(x.shape[1])
            at = rng.uniform(lo[f], hi[f])
            forest.feature[t, node], forest.split[t, node] = f, at
            right = rows[:, f] >= at
            lower, upper = hi.copy(), lo.copy()
            lower[f] = upper[f] = at
            todo += [(2 * node + 1, depth + 1, rows[~right], lo, lower), (2 * node + 2, depth + 1, rows[right], upper, hi)]
    return forest


def _fill_leaf(length: np.ndarray, node: int, value: float) -> None:
    """Give every node below a leaf at full depth the leaf's path length."""
    first = last = node
    while first < len(length):
        length[first : last + 1] = value
        first, last = 2 * first + 1, 2 * last + 2


def fit_forest(stats: dict[str, np.ndarray], good: np.ndarray) -> Forest | None:
    """Grow a forest on half of the good rows and set its threshold on all the others.

    The threshold is the longest path that rejects at most ``GOOD_LOSS`` of
    the good rows it is set on. Rows that the fixed rules reject take no part.
    Without at least 20 good rows there is no forest.
    """
    judged = ~base_failed(stats["n_words"], stats["n_repeat_words"])
    x, good = features(stats)[judged], good[judged]
    if good.sum() < 20:
        return None
    forest = grow_forest(x[good][::2])
    clean, bad = np.sort(forest.path_lengths(x[good][1::2])), forest.path_lengths(x[~good])
    limit = clean[int(GOOD_LOSS * len(clean))]
    below = bad[bad < limit]
    forest.threshold = float((below.max() + limit) / 2) if len(below) else 0.0
    return forest


def _statistics(column: pa.Array) -> dict[str, np.ndarray]:
    parts = [count_statistics(texts) for texts in slices(column)]
    return {k: np.concatenate([p[k] for p in parts] or [np.zeros(0, np.int64)]) for k in COUNTS + EXTRA_COUNTS}


def _verdicts(forest: Forest | None) -> Column:
    @F.arrow_udf(VERDICT_TYPE)
    def verdict(text: pa.Array) -> pa.Array:
        stats = _statistics(text)
        failed = base_failed(stats["n_words"], stats["n_repeat_words"])
        length = forest.path_lengths(features(stats)) if forest else np.full(len(failed), np.nan)
        kept = ~failed & ~(length < forest.threshold) if forest else ~failed
        columns = [*(stats[c].astype(np.int64) for c in COUNTS), failed, length, kept]
        return pa.StructArray.from_arrays(
            [pa.array(c, from_pandas=True) for c in columns], [*COUNTS, "base_failed", "path_length", "kept"]
        )

    return verdict.asNondeterministic()  # else a filter on the verdict computes it a second time


def quality_verdicts(docs: DataFrame, labels: DataFrame, name: str = "quality") -> DataFrame:
    """``docs`` with one more column: the rule statistics and verdict of ``text``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    ignored). The verdict is a struct of the counts, ``base_failed``,
    ``path_length`` (null without a forest) and ``kept``. A null text has no
    words and so fails the fixed rules. Repeated rows get equal verdicts. With
    no labels, or an empty table, only the fixed rules reject.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(FIT_ROWS)
    )

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS + EXTRA_COUNTS))
    def statistics(text: pa.Array) -> pa.Array:
        stats = _statistics(text)
        return pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in stats.values()], list(stats))

    fitted = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = fitted.select("doc_id", "quality", statistics("text").alias("s")).select("doc_id", "quality", "s.*")
    known = rows.toPandas().sort_values(["doc_id", "quality"])
    stats = {c: known[c].to_numpy(np.int64) for c in COUNTS + EXTRA_COUNTS}
    forest = fit_forest(stats, known["quality"].to_numpy() == 1)
    return docs.withColumn(name, _verdicts(forest)("text"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    name = free_name(docs, "quality")
    return quality_verdicts(docs, labels, name).where(f"{name}.kept").select(*quoted(docs))


def quality_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its rule statistics, whether a fixed rule rejects it, and whether it is kept."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables, "labels"))
    columns = [f"quality.{c}" for c in (*COUNTS, "base_failed", "kept", "path_length")]
    return quality_verdicts(docs, labels).select("doc_id", *columns)
