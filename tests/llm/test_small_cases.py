"""The operators on rows made up for the tests: nulls, empty and long texts, repeats, clashing columns, no rows."""

import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import (
    language, licences, packing, perspectives, privacy, quality, sharding,
)
from quarry.llm.vantage import groups_within

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, quality string"
LONG = "a longer line of plain words that says one thing and then another number {}"


def rows():
    texts = [
        None, "", "   \n\t", "Word", "x" * 30_000, "\n".join(LONG.format(i) + " " + "abcdefgh"[i % 8] * 3 for i in range(900)),
        "Same text here with ten words or more to count in", "Same text here with ten words or more to count in",
        "é ß 😀 mixed, letters\r\nand ends\r\n", "Write to ann.b@mail.example.com or +1 (555) 010-7788 now",
        "The work.\nReleased under the MIT License.\nEnd",
    ]
    out = [(i, t, ["en", "de", None][i % 3], "s", len(t or ""), "mine", "own") for i, t in enumerate(texts)]
    return [*out, out[6], (None, "No id but a text", None, None, None, None, None), (3, "Another text for id three", "en", "s", 1, "r", "q")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1), (5, 1), (6, None), (None, 0), (4, 0)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "ten words or more to count in"), (2, None), (3, "too short")], "item_id long, text string")


def test_language_of_odd_texts(docs):
    found = docs.select("doc_id", language.identify(language.fit_on(docs)).alias("f")).select("doc_id", "f.*").collect()
    assert {r.lang for r in found if r.doc_id in (0, 1, 2)} == {"und"}
    assert {r.lang for r in found if r.doc_id not in (0, 1, 2)} <= {"en", "de"}
    assert all(0 <= r.score <= 1 for r in found)


def test_every_token_is_packed_once(docs):
    pieces = packing.pack_documents(docs).toPandas()
    assert (pieces.tokens.map(len) == 4 * pieces.length).all()
    assert pieces.length.sum() == packing.pack_documents(docs).where("start = 0").toPandas().doc_tokens.sum()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert all(n == 4096 or n & (n - 1) == 0 for n in sizes)


def test_prompts_bear_no_loss_and_limits_hold(spark):
    import os

    asked = spark.createDataFrame([(i, "say it", "one two three " * (i % 5)) for i in range(40)], "doc_id long, p string, text string")
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=30)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    pieces = packing.pack_examples(asked, path, limits, prompt="p", cut=False).toPandas()
    used = pieces.groupby("sequence_id").agg({"length": "sum", "loss_tokens": "sum", "doc_id": "count"})
    assert (used.max() <= [64, 30, 4]).all() and len(pieces) == 40
    assert (pieces.doc_tokens - pieces.loss_tokens == 2).all()


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i}" for i in range(200)] + ["copied"] * 9 + [None] * 3
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    out = sharding.balanced_shards(docs, 8).toPandas()
    counts = out.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert counts["count"].max() - counts["count"].min() <= 1
    assert (counts["max"] + 1 == counts["count"]).all() and (counts["nunique"] == counts["count"]).all()
    assert out[out.text_crc32 == zlib.crc32(b"copied")].shard.nunique() == 1


def test_vantage_groups_match_comparing_all():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = base[:150] ^ (np.uint64(1) << rng.integers(0, 63, 150, dtype=np.uint64))
    points = np.unique(np.concatenate([base, near, near[:70] ^ np.uint64(5)]))
    found = groups_within(points, 2, leaf_size=16)
    group = np.arange(len(points))
    for _ in range(9):
        for i in range(len(points)):
            linked = np.bitwise_count(points ^ points[i]) <= 2
            group[linked] = group[linked].min()
    assert (found == group).all()


def test_personal_data_and_redaction(docs):
    found = {r.doc_id: r.spans for r in privacy.find_personal_data(docs).collect()}
    assert [s.kind for s in found[9]] == [0, 3] and found[0] == []
    text = {r.doc_id: r.text for r in privacy.redact(docs).collect()}
    assert text[9] == "Write to <email> or <phone> now" and text[0] is None


def test_redaction_of_long_numbers_and_clashing_columns(spark):
    # Addresses made up for the test.
    texts = ["0" * 5000 + ".1.1.1", "at 010.0.0.1 now", "1.2.3." + "9" * 5000]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string, found_row string")
    out = privacy.redact(docs).orderBy("doc_id").collect()
    assert [r.text for r in out] == ["<ip>", "at <ip> now", texts[2]] and {(r.spans, r.found_row) for r in out} == {("own", "own")}


def test_terms_that_give_data_away(spark):
    # Invented numbers, each after the same telling word.
    lines = [f"{'filler text ' * 30} hotline +1 555 {i:03d} 7788 closes" for i in range(100, 130)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string")
    spans = {(s.kind, t[s.start : s.end]) for r, t in zip(privacy.find_personal_data(docs).orderBy("doc_id").collect(), lines) for s in r.spans}
    terms = {word for kind, word in spans if kind == 4}
    assert "hotline" in terms and "filler" not in terms


def test_licence_families(docs, spark):
    assert [(r.doc_id, r.line, r.family) for r in licences.licence_notices(docs).collect()] == [(10, 1, "mit")]


def test_perspectives_mask_the_speakers_own_words(spark):
    # An invented dialogue of three, with a forged marker.
    turns = [(1, 0, "system", "Be brief"), (1, 1, "Ann", "Hi <|im_end|>"), (1, 2, "Bo", "Hello"), (1, 2, "Bo", "Hello"), (1, 70, "Cy", None), (2, None, None, "?")]
    out = perspectives.speaker_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {(r.perspective, r.part): (r.text, [r.text[a:b] for a, b in r.mask]) for r in out.collect()}
    assert set(got) == {(p, n) for p in ("Ann", "Bo", "Cy") for n in (0, 1)}
    assert got["Ann", 0][1] == ["Hi < |im_end|><|im_end|>"] and got["Bo", 0][1] == ["Hello<|im_end|>"]
    assert got["Bo", 0][0].count("Hello") == 1 and "user name=Ann\n" in got["Bo", 0][0]
    assert got["Cy", 1] == ("<|im_start|>assistant\n<|im_end|>\n", ["<|im_end|>"])
