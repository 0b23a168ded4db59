"""Differences between sources against a plain count of every term."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import divergence


def expected(rows, least=10):
    """All result rows by the plain rules, from (lang, source, text)."""
    uses, texts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", small)
        uses[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    out = set()
    for lang in {k for k, _ in uses}:
        kept = sorted(t for t, n in texts[lang].items() if n >= least)
        groups = {s: c for (k, s), c in uses.items() if k == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode(), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item, -v, rank) for rank, (v, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block", [divergence.BLOCK_TERMS, 50])
def test_documents_equal_the_plain_rules(spark, sf0001, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    got = divergence.source_divergence_job(spark, sf0001)
    assert [t for _, t in got.dtypes] == ["string", "string", "string", "string", "bigint", "int"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "source", "text").collect()
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(docs)


def test_odd_rows(spark):
    # Texts made up for the test: nulls, repeats, a source without terms, ties and letters beyond ASCII.
    texts = [(None, "a", "Ünï cödé same"), ("", None, "same ünï x1y"), ("en", "b", None), ("en", "c", "Only Here, only"), ("fr", "z", "")]
    rows = [*texts * 12, *[("en", s, f"word and {s} again again") for s in "bcdé"] * 5]
    docs = spark.createDataFrame([(*r, "own", 5) for r in rows], "lang string, source string, text string, term string, n int").repartition(4)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == expected(rows)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_equal_subtrees_are_shared():
    table = np.tile([3, 0, 0, 0], (5, 64))
    forest = divergence.Forest.grow(table)
    assert [len(left) for left, _ in forest.halves] == [2] + [1] * 7
    levels, tree, a, b = forest.meet(0, np.array([1, 2]))
    assert all(len(left) <= 4 for left, _ in levels) and sorted(zip(tree, a, b)) == [(0, 0, 0), (0, 3, 3), (1, 0, 0), (1, 3, 3)]


def test_shares_are_exact_for_large_counts():
    count, total = 8_999_999_999_999, 8_999_999_999_999_000
    assert divergence.scaled(np.array([count]), np.array([total]), 7)[0] == 1 + 10**9 * (count + 2) // (total + 14)
