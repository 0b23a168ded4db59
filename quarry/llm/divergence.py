"""How far the sources of each language differ in the words they use.

Term counts of every source are held in segment trees: a leaf is a term's
count, an inner node the two halves below it. Subtrees with equal counts are
one shared node, and since terms are put in order of how common they are, the
long tail of rare terms is mostly a few such nodes. Two sources are compared
by walking both trees at once. What a pair of nodes adds to the difference is
worked out once, however often the two stand side by side.

The terms of a language are dealt into blocks, each with a tree of its own for
every source, so a task holds a bounded number of terms. All arithmetic is on
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.textarrays import Texts, byte_set, slices
from quarry.operators.ranking import top_k_per_group
from quarry.session import stored, table_path

# Documents of a language that must use a term.
LEAST_DOCS = 10
# Terms listed for each source.
TOP_TERMS = 10
# Probabilities are whole multiples of one in SCALE, and every term counts PRIOR times more than it was seen.
SCALE, PRIOR = 1_000_000_000, 2
# Terms in a block, about.
BLOCK_TERMS = 4096

# Small letters (capitals are lower-cased first) and everything beyond ASCII make terms.
_OUTSIDE = ~byte_set("abcdefghijklmnopqrstuvwxyz")
_OUTSIDE[0x80:] = False


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of each piece of a batch: the term's uses and the texts that have it."""
    for batch in batches:
        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        done = 0
        for texts in slices(batch.column(2)):
            capital = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
            small = Texts(np.where(capital, texts.data | 0x20, texts.data), texts.offsets)
            start, end = small.spans(_OUTSIDE)
            terms, first, which = np.unique(small.hashes(start, end), return_index=True, return_inverse=True)
            row = np.searchsorted(small.offsets, start, "right") - 1
            used, n = np.unique(row * len(terms) + which, return_counts=True)
            row, which = np.divmod(used, max(len(terms), 1))
            found, into = np.unique(group[done + row] * len(terms) + which, return_inverse=True)
            where, term = np.divmod(found, max(len(terms), 1))
            raw = small.data.tobytes()
            spelled = pa.array([raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(where // len(source.dictionary))), source.dictionary.take(pa.array(where % len(source.dictionary))),
                spelled.take(pa.array(term)), pa.array(np.bincount(into, n, len(found)).astype(np.int64)), pa.array(np.bincount(into, minlength=len(found)))],
                ["lang", "source", "term", "n", "docs"])
            done += len(texts)


def scaled(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + SCALE * (count + PRIOR) / (total + PRIOR * terms), rounded down; exact while the divisor is below 9e15."""
    divisor, rest, quotient = np.maximum(total + PRIOR * terms, 1), count + PRIOR, 0
    for _ in range(3):  # long division, three decimal digits of SCALE at a time
        digit, rest = np.divmod(rest * 1000, divisor)
        quotient = quotient * 1000 + digit
    return 1 + quotient


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What one term adds to the difference of two sources."""
    return (p - q) ** 2 // (p + q)


@dataclass
class Forest:
    """One segment tree for each row of a table of counts; equal subtrees are the same node.

    ``counts`` has the count of each leaf node, -1 for places without a term.
    ``halves`` has for each level the left and right node below each node,
    leaves first, and ``roots`` the top node of each row.
    """

    counts: np.ndarray
    halves: list[tuple[np.ndarray, np.ndarray]]
    roots: np.ndarray

    @classmethod
    def grow(cls, table: np.ndarray) -> Forest:
        width = 1 << max(0, table.shape[1] - 1).bit_length()
        padded = np.full((len(table), width), -1, np.int64)
        padded[:, : table.shape[1]] = table
        counts, nodes = np.unique(padded, return_inverse=True)
        nodes, size, halves = nodes.reshape(padded.shape), len(counts), []
        while nodes.shape[1] > 1:
            both, upper = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            halves.append((both // size, both % size))
            nodes, size = upper.reshape(len(table), -1), len(both)
        return cls(counts, halves, nodes[:, 0])

    def meet(self, one: int, others: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray, np.ndarray]:
        """Walk the tree of row ``one`` beside each of ``others``, every distinct pair of nodes once.

        The result is a list of levels from the top, each with the places of
        both halves in the level below, and for the pairs of leaves which of
        ``others`` they belong to and both counts.
        """
        tree, x, y = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        levels = []
        for left, right in reversed(self.halves):
            size = max(int(left.max()), int(right.max())) + 1
            below = (np.concatenate([tree, tree]) * size + np.concatenate([left[x], right[x]])) * size + np.concatenate([left[y], right[y]])
            pairs, place = np.unique(below, return_inverse=True)
            levels.append((place[: len(x)], place[len(x) :]))
            tree, x, y = pairs // size // size, pairs // size % size, pairs % size
        return levels, tree, self.counts[x], self.counts[y]


def compare_sources(terms: list[str], table: np.ndarray, totals: np.ndarray, vocabulary: int) -> tuple[list[tuple], list[tuple]]:
    """(row, row, value) for all pairs of rows but the last, and (row, term, value) for each row's ``TOP_TERMS``.

    ``table`` has the count of each term (columns) in each source (rows), and
    in all of the language in its last row. A row's terms are those that it
    uses more than the language does.
    """
    order = np.lexsort((np.arange(len(terms)), -table[-1]))
    alphabet = np.empty(len(terms), np.int64)
    alphabet[sorted(range(len(terms)), key=lambda i: terms[i].encode())] = np.arange(len(terms))
    forest, last = Forest.grow(table[:, order]), len(table) - 1
    pairs, listed = [], []
    for one in range(last):
        others = np.arange(one + 1, last)
        levels, tree, a, b = forest.meet(one, others)
        value = np.where(a < 0, 0, difference(scaled(a, totals[one], vocabulary), scaled(b, totals[others[tree]], vocabulary)))
        for left, right in reversed(levels):
            value = value[left] + value[right]
        pairs += zip([one] * len(others), others.tolist(), value.tolist(), strict=True)

        levels, _, a, b = forest.meet(one, np.array([last]))
        p, q = scaled(a, totals[one], vocabulary), scaled(b, totals[last], vocabulary)
        value = np.where((a > 0) & (p > q), difference(p, q), -1)
        best = [value]
        for left, right in reversed(levels):
            best.append(np.maximum(best[-1][left], best[-1][right]))
        node, place = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for (left, right), value in zip(levels, best[-2::-1], strict=True):
            node, place = np.concatenate([left[node], right[node]]), np.concatenate([2 * place, 2 * place + 1])
            open_ = value[node] >= 0
            node, place = node[open_], place[open_]
        found, value = order[place[place < len(terms)]], best[0][node[place < len(terms)]]
        top = np.lexsort((alphabet[found], -value))[:TOP_TERMS]
        listed += [(one, terms[found[i]], int(value[i])) for i in top if value[i] >= 0]
    return pairs, listed


def _compare_block(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Differences of all sources over one block of terms."""
    sources, totals = groups.column("source").to_pylist(), groups.column("total").to_numpy()
    row_of = {s: i for i, s in enumerate(sources)}
    table = np.zeros((len(sources) + 1, terms.num_rows), np.int64)
    for i, uses in enumerate(terms.column("uses").to_pylist()):
        for use in uses:
            table[row_of[use["source"]], i] = use["n"]
    table[-1] = table.sum(axis=0)
    vocabulary = groups.column("terms")[0].as_py()
    pairs, listed = compare_sources(terms.column("term").to_pylist(), table, np.append(totals, totals.sum()), vocabulary) if terms.num_rows else (
        [(i, j, 0) for i in range(len(sources)) for j in range(i + 1, len(sources))], [])
    rows = [(sources[a], "pair", sources[b], v) for i, j, v in pairs for a, b in ((i, j), (j, i))]
    rows += [(sources[i], "term", term, v) for i, term, v in listed]
    source, part, item, value = zip(*rows, strict=True) if rows else ((), (), (), ())
    lang = pa.array([key[0].as_py()] * len(rows), pa.string())
    return pa.table({"lang": lang, "source": pa.array(source, pa.string()), "part": pa.array(part, pa.string()),
                     "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` has the difference from each other source of the language,
    part ``term`` the ``TOP_TERMS`` terms that stand out most. Ties are ranked
    by item in UTF-8 order. Null texts, languages and sources read as empty.
    Only terms in ``LEAST_DOCS`` documents of the language count; a repeated
    row is a document of its own. A source without such terms is compared like
    any other and lists none. An empty table gives no rows. Other columns do
    not matter.
    """
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A term's list has at most one entry for each source, and the result has a row for each pair of those.
    kept = counted.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("docs").alias("docs"))
    kept = stored(kept.where(F.col("docs") >= LEAST_DOCS).drop("docs"), "kept_terms")
    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms"]), "source_totals")
    blocks = 1 + (groups.agg(F.max("terms")).first()[0] or 0) // BLOCK_TERMS
    dealt = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    found = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(
        _compare_block, "lang string, source string, part string, item string, value long")
    found = stored(found, "source_differences")
    group, order = ["lang", "source", "part"], [F.col("value").desc(), F.col("item")]
    pairs = found.where("part = 'pair'").groupBy(*group, "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return pairs.unionByName(top_k_per_group(found.where("part = 'term'"), group, order, TOP_TERMS))


def source_divergence_job(spark: SparkSession, tables: str) -> DataFrame:
    """Differences between all sources of each language, and the terms that set each source apart."""
    return source_divergence(spark.read.parquet(table_path(tables, "documents")))
