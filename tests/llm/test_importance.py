"""Importance resampling and its radix sort against plain Python over the same rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import importance, radix
from quarry.llm.textarrays import slices


def features_of(text, longest=1):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest=1, buckets=10_000):
    """doc_id -> (features, weight, score, rank) by the plain rules."""
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, text in docs for f in features_of(text, longest)[1])
    t = Counter(bucket(f) for text in target for f in features_of(text, longest)[1])
    total, wanted = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (wanted + buckets))))
    out, enough = {}, []
    for doc_id, text in docs:
        words, found = features_of(text, longest)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if len(words) >= 20:
            enough.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(enough)[: len(enough) * 10 // 100], 1):
        out[doc_id][3] = rank
    return out


def test_draw_equals_the_plain_rules(spark, sf0001):
    got = importance.importance_job(spark, sf0001)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {t for _, t in got.dtypes} == {"bigint"}
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(*columns).collect()]
    want = expected(read("documents", "doc_id", "text"), [t for t, in read("benchmark", "text")])
    assert {r[0]: list(r[1:]) for r in got.collect()} == want


def test_odd_rows_and_longer_runs(spark):
    # Texts made up for the test; the last rows repeat one another and clash with the new columns' names.
    texts = [None, "", "!?", "Ä ß 数据 word " * 9, *("one two three four five " * (4 + i % 7) + f"x{i}" for i in range(60))]
    docs = [(i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, "s", 7) for i, t in docs], "doc_id long, text string, score string, n_words int").repartition(5)
    target = spark.createDataFrame([("one two x3",), (None,)], "text string")
    got = importance.resampled(frame, target, features=importance.Features(longest=3)).collect()
    want = expected(docs, ["one two x3", None], longest=3)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == want and {r.n_words for r in got} == {7}
    twice = importance.resampled(frame.unionAll(frame), target, percent=100).collect()
    ranks = sorted(r["rank"] for r in twice if r["rank"])
    assert ranks == list(range(1, len(ranks) + 1)) and len(twice) == 2 * len(docs)
    assert importance.resampled(frame.limit(0), target.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 300])
def test_radix_ranks_follow_the_keys(spark, monkeypatch, rows):
    monkeypatch.setattr(radix, "CHUNK_ROWS", 16)
    monkeypatch.setattr(radix, "DIGIT_BITS", 5)
    values = [((i * 7919) % 83 - 40, None if i % 50 == 3 else (i * 31) % 97, (-1) ** i * (1 << 62) + i % 5) for i in range(rows)]
    frame = spark.createDataFrame([(*v, "p") for v in values], "a int, b long, c long, place string").repartition(4)
    ranked, n = radix.radix_ranked(frame, [("a", True), ("b", False), ("c", True)])
    got = sorted(ranked.collect(), key=lambda r: r["rank"])
    order = lambda v: (-v[0], v[1] is None, v[1] or 0, -v[2])
    assert n == rows and [r["rank"] for r in got] == list(range(1, rows + 1))
    assert [tuple(r)[:3] for r in got] == sorted(values, key=order) if rows else not got


def test_no_feature_crosses_two_texts():
    import pyarrow as pa

    texts = next(slices(pa.array(["a b", "c", None, "d e f"])))
    bucket, owner, words = importance.Features(longest=2).of(texts)
    assert Counter(owner.tolist()) == {0: 3, 1: 1, 3: 5} and words.tolist() == [2, 1, 0, 3] and len(bucket) == 9
