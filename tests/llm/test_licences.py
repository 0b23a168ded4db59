"""Licence notices inside paragraphs of any length, and paragraphs without one."""

import numpy as np

from quarry.llm import licences


def test_notices_among_other_words(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    plain = [line for t, in docs.select("text").collect() if t for line in t.split("\n") if not licences._mentions(line)]
    # Paragraphs put together for the test from the documents' words, most with a notice somewhere inside.
    rng, words = np.random.default_rng(9), [w for line in plain for w in line.split()]
    rows, family = [], {}
    notices = [(f, t) for f, templates in licences.TEMPLATES.items() for t in templates]
    for n, around in enumerate(np.repeat([0, 10, 20, 40, 60, 100, 250, 500], 2 * len(notices))):
        other = [words[i] for i in rng.integers(len(words), size=around)]
        cut = rng.integers(around + 1)
        family[10_000_000 + n] = notices[n % len(notices)][0]
        rows.append((10_000_000 + n, " ".join([*other[:cut], notices[n % len(notices)][1], *other[cut:]])))
    clean = [(20_000_000 + n, " ".join(words[i] for i in rng.integers(len(words), size=300))) for n in range(300)]
    every = docs.unionAll(spark.createDataFrame(rows + clean, docs.schema))
    found = {r.doc_id: r.family for r in licences.licence_notices(every).collect()}
    assert sum(i in found for i in family) >= 0.95 * len(family)
    assert sum(found.get(i) == f for i, f in family.items()) >= 0.9 * len(family)
    assert not any(i >= 20_000_000 for i in found)
    texts = dict(map(tuple, docs.collect()))
    assert all(licences._mentions(texts[i]) for i in found if i < 10_000_000)
