"""Finding personal data, and the words that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. Words can
disclose them too, in two ways:

* A label. If most uses of a term in the corpus are beside phone numbers, the
  term tells a reader that a phone number was there. How much it tells is
  measured by information content: the share of the surprise at meeting such
  data that is gone once the term is known. Terms above ``DISCLOSURE`` are
  taken out wherever they stand beside some.
* A holder. If most documents with a term also have one particular address or
  number, as with the name of the person it belongs to, a reader who knows the
  term needs no more than ``BITS_LEFT`` to tell the value. Such terms are
  generalised to "holder" wherever they occur in texts with that value.

Everything is counted over all documents, within each batch before it is
shuffled. Copies of a text add no proof. Versions of a text that differ in a
few words do: where a corpus has many, remove near-duplicates first, or the
words that only these versions have count as tied to the numbers in them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, quoted
from quarry.llm.textarrays import BLANK, FOLD, Texts, slices
from quarry.session import stored, table_path

KINDS = ("email", "ip", "card", "phone", "term", "holder")
LABEL, HOLDER = KINDS.index("term"), KINDS.index("holder")
# Words on each side that count as beside personal data, looked for within this many characters.
BESIDE_WORDS = 3
BESIDE_CHARS = 200
# Share of the information content that a term may disclose.
DISCLOSURE = 0.9
# Different protected values that a term must have stood beside to be judged.
SUPPORT = 10
# What a reader who knows a holder may lack to tell the value; 1 bit is an even chance.
BITS_LEFT = 1.0
# Different texts with both a term and a value that tie them.
PROOF = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_DIGIT = re.compile("[0-9]")

FOUND_TYPE = (
    "struct<spans: array<struct<start: int, kind: int, end: int>>, values: array<long>,"
    " beside: array<struct<term: string, kind: int, value: long, start: int, end: int>>>"
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: at each @ the longest local part before it and the domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data that the patterns find, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _merged(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the sorted spans cover."""
    starts, ends = [], []
    for start, _, end in spans:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _beside(text: str, spans: list[tuple[int, int, int]]) -> Iterator[dict]:
    """The terms beside each span that are not personal data themselves."""
    starts, ends = _merged(spans)
    for start, kind, end in spans:
        value = hash_text(text[start:end])
        low, high = max(0, start - BESIDE_CHARS), min(len(text), end + BESIDE_CHARS)
        before = [m for m in _TERM.finditer(text, low, start) if m.start() > low or low == 0]
        after = [m for m in _TERM.finditer(text, end, high) if m.end() < high or high == len(text)]
        for m in before[-BESIDE_WORDS:] + after[:BESIDE_WORDS]:
            at = bisect_right(ends, m.start())
            if at == len(ends) or starts[at] >= m.end():
                yield {"term": folded(m[0]), "kind": kind, "value": value, "start": m.start(), "end": m.end()}


def folded(term: str) -> str:
    return term.encode().translate(FOLD.tobytes()).decode()


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return int(Texts(data, np.array([0, len(data)])).hashes(np.array([0]), np.array([len(data)])).view(np.int64)[0])


def _find(column: pa.Array) -> pa.Array:
    rows = []
    for text in column.to_pylist():
        spans = personal_spans(text) if text else []
        values = {hash_text(text[a:b]) for a, _, b in spans}
        rows.append({"spans": [{"start": a, "kind": k, "end": b} for a, k, b in spans], "values": list(values), "beside": list(_beside(text, spans)) if spans else []})
    kind = pa.struct([
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
        ("values", pa.list_(pa.int64())),
        ("beside", pa.list_(pa.struct([("term", pa.string()), ("kind", pa.int32()), ("value", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))),
    ])
    return pa.array(rows, kind)


def _places(column: pa.Array) -> pa.Array:
    """Each term of a text with the places where it stands outside of personal data."""
    rows = []
    for text in column.to_pylist():
        starts, ends = _merged(personal_spans(text))
        places: dict[str, list[dict]] = {}
        for m in _TERM.finditer(text):
            at = bisect_right(ends, m.start())
            if at == len(ends) or starts[at] >= m.end():
                places.setdefault(folded(m[0]), []).append({"start": m.start(), "kind": HOLDER, "end": m.end()})
        rows.append([{"term": term, "places": found} for term, found in places.items()])
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    return pa.array(rows, pa.list_(pa.struct([("term", pa.string()), ("places", pa.list_(span))])))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term of a batch with its uses and the texts that have it; the row without a term counts them all."""
    for batch in batches:
        for texts in slices(batch.column(0)):
            small = Texts(FOLD[texts.data], texts.offsets)
            start, end = small.spans(BLANK)
            _, first, term, n = np.unique(small.hashes(start, end), return_index=True, return_inverse=True, return_counts=True)
            text = np.searchsorted(small.offsets, start, "right") - 1
            having = np.bincount(np.unique(term * len(small) + text) // len(small), minlength=len(n))
            raw = small.data.tobytes()
            terms = [raw[a:b].decode() for a, b in zip(start[first], end[first], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*terms, None], pa.string()), pa.array(np.append(n, n.sum()).astype(np.int64)), pa.array(np.append(having, len(small)).astype(np.int64))],
                ["term", "n", "having"])


def term_uses(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Uses ``n`` of each ``wanted`` term in all documents and the number of documents ``having`` it; a null term counts all."""
    counted = docs.select("text").mapInArrow(_count_words, "term string, n long, having long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("having").alias("having"))
    wanted = wanted.select(F.col("term").alias("wanted")).distinct()
    return stored(counted.join(wanted, F.col("term") == F.col("wanted"), "left").where("wanted is not null or term is null").drop("wanted"), "uses")


def disclosing_terms(near: DataFrame, uses: DataFrame) -> DataFrame:
    """(``term``, ``kind``) of the terms that disclose ``DISCLOSURE`` or more of what a kind of data tells.

    ``near`` has for each term and kind the uses beside such data (``near``)
    and the number of different ``values`` there. Only terms met beside
    ``SUPPORT`` values are judged, so copies of one document prove nothing.
    """
    total = uses.where("term is null").agg(F.sum("n")).first()[0]
    kinds = dict(near.groupBy("kind").agg(F.sum("near")).collect())
    if not total or not kinds:
        return near.select("term", "kind").limit(0)
    expected = F.element_at(F.create_map(*(F.lit(x) for k, n in kinds.items() for x in (k, min(n / total, 0.5)))), F.col("kind"))
    hidden = F.log(F.least(F.lit(1.0), F.col("near") / F.col("n"))) / F.log(expected)
    return near.where(F.col("values") >= SUPPORT).join(uses, "term").where(1 - hidden >= DISCLOSURE).select("term", "kind")


def shared_values(found: DataFrame) -> DataFrame:
    """``content``, ``value`` and ``copies`` of the texts with a value that ``PROOF`` different texts have."""
    owned = found.where(F.size("values") > 0).groupBy("content").agg(F.first("values").alias("values"), F.count(F.lit(1)).alias("copies"))
    owned = stored(owned.select("content", "copies", F.explode("values").alias("value")), "values")
    return stored(owned.join(owned.groupBy("value").count().where(F.col("count") >= PROOF).select("value"), "value"), "shared_values")


def holders(places: DataFrame, owners: DataFrame, uses: DataFrame) -> DataFrame:
    """``content`` and ``held``: the places of the terms tied to a value in each text with that value.

    No term is tied to one value more than to all of them together, so common
    words are gone before terms and values are paired.
    """
    share = 2**-BITS_LEFT
    texts = owners.groupBy("content").agg(F.first("copies").alias("copies"))
    rare = places.join(texts, "content").groupBy("term").agg(F.sum("copies").alias("near")).join(uses, "term").where(F.col("near") >= share * F.col("having"))
    pairs = places.select("content", "term").join(rare.select("term", "having"), "term").join(owners, "content")
    tied = pairs.groupBy("term", "value").agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("both"), F.first("having").alias("having"))
    tied = tied.where((F.col("texts") >= PROOF) & (F.col("both") >= share * F.col("having"))).select("term", "value")
    where = pairs.join(tied, ["term", "value"]).select("content", "term").distinct()
    return places.join(where, ["content", "term"]).groupBy("content").agg(F.flatten(F.collect_list("places")).alias("held"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` and ``spans`` (``start``, ``kind``, ``end``, in code points) for every row of ``docs``.

    ``kind`` is a place in ``KINDS``; the last two mark words that give data
    away. A null or empty text has no spans, an empty table no rows. Repeated
    rows have the same spans. Texts are searched whole, however long.
    """
    clue = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    content = F.xxhash64("text").alias("content")
    found = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), content, F.arrow_udf(_find, FOUND_TYPE)(clue).alias("f")).select(
        "doc_id", "row", "content", "f.*"), "personal_data")
    beside = found.select("row", F.inline("beside"))
    near = stored(beside.groupBy("term", "kind", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("term", "kind").agg(
        F.sum("n").alias("near"), F.count(F.lit(1)).alias("values")), "beside")
    owners = shared_values(found)
    texts = docs.select("text", content).join(owners.select("content").distinct(), "content", "left_semi")
    kind = "array<struct<term: string, places: array<struct<start: int, kind: int, end: int>>>>"
    places = stored(texts.select("content", F.inline(F.arrow_udf(_places, kind)("text"))).dropDuplicates(["content", "term"]), "places")
    repeated = places.groupBy("term").count().where(F.col("count") >= PROOF)
    uses = term_uses(docs, near.where(F.col("values") >= SUPPORT).select("term").unionByName(repeated.select("term")))
    labels = stored(disclosing_terms(near, uses), "disclosing_terms")
    extra = beside.join(labels, ["term", "kind"]).select("row", F.struct("start", F.lit(LABEL).alias("kind"), "end").alias("span")).groupBy("row").agg(
        F.collect_set("span").alias("extra"))
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    everything = F.array_sort(F.concat("spans", F.coalesce("extra", none), F.coalesce("held", none)))
    return found.join(extra, "row", "left").join(stored(holders(places, owners, uses), "holders"), "content", "left").select("doc_id", "row", everything.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets and labels taken out.

    All rows and columns stay, whatever the columns are called. A null text
    stays null, an empty one empty, and repeated rows are redacted alike.
    Where spans overlap the first one counts. Texts are redacted whole.
    """
    row, spans = free_name(docs, "found_row"), free_name(docs, "spans")
    found = find_personal_data(docs).select(F.col("row").alias(row), F.col("spans").alias(spans)).dropDuplicates([row])

    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            done, parts = 0, []
            for s in found if text else ():
                if s["end"] > done:
                    parts += [text[done : max(done, s["start"])], "" if s["kind"] == LABEL else f"<{KINDS[s['kind']]}>"]
                    done = s["end"]
            out.append(text and "".join(parts) + text[done:])
        return pa.array(out, pa.string())

    joined = docs.join(found, F.xxhash64("doc_id", "text") == F.col(row))
    text = F.arrow_udf(replace, "string")("text", spans).alias("text")
    return joined.select(*(text if c == "text" else q for c, q in zip(docs.columns, quoted(docs), strict=True)))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how much personal data of each kind it has, a digest of the pattern matches, and all spans."""
    found = find_personal_data(spark.read.parquet(table_path(tables, "documents")))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of(i)).cast("long").alias(f"n_{name}") for i, name in enumerate(KINDS[:LABEL])]
    matched = _listed(F.filter("spans", lambda s: s["kind"] < LABEL))
    return found.select("doc_id", *counts, F.sha2(matched, 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
