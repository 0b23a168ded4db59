"""Jobs against plain-Python versions of their rules, over the whole small tables.

Each check re-derives the result line by line in Python (Java-style split and
trim, UTF-16 length, pane arithmetic) and compares it with the Spark job.
"""

import collections
import datetime as dt
import re

import pandas as pd
import pytest

from quarry.plans import flights, loads, menu, people, text, trends
from quarry.streaming import posts as post_streams

NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def java_split(s, sep):
    """``String.split`` with a one-character literal separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def same(got, want):
    return sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_contacts(spark, folder):
    want = []
    for f, n, v in table(folder, "contact_lines")[["file", "line_no", "value"]].itertuples(index=False):
        fields = java_split(v, ",")
        if len(fields) >= 11:
            want.append((f, n, *[java_trim(x) for x in fields[:11]]))
    assert same([tuple(r) for r in loads.load_contacts_job(spark, folder).collect()], want)


def test_word_count_and_line_stats(spark, folder):
    values = list(table(folder, "text_lines")["value"])
    counts = collections.Counter(t for v in values for t in java_split(v, " "))
    assert same([tuple(r) for r in text.word_count(text._lines(spark, folder)).collect()], counts.items())
    sizes = [len(java_split(v, " ")) for v in values]
    chars = sum(len(v.encode("utf-16-le")) // 2 for v in values)
    assert tuple(text.line_stats_job(spark, folder).first()) == (len(values), chars, max(sizes), min(sizes))


def test_menu_leaders(spark, folder):
    rows = []
    for n, v in table(folder, "menu_lines")[["line_no", "value"]].itertuples(index=False):
        fields = v.replace(", ", "- ").split(",")
        if n != 1 and v != "" and len(fields) == 24 and all(NUM.match(x) for x in fields[3:]):
            rows.append((fields[0], fields[1], float(fields[3])))
    per = collections.defaultdict(list)
    for c, _, m in rows:
        per[c].append(m)
    want = [(c, i, max(per[c]), round(sum(per[c]) / len(per[c]), 9)) for c, i, m in rows if m == max(per[c])]
    got = [(c, i, m, round(a, 9)) for c, i, m, a in menu.menu_category_leaders_job(spark, folder).collect()]
    assert same(got, want)


def test_delay_rate_by_origin(spark, folder):
    groups = collections.defaultdict(lambda: [0, 0])
    for o, d, c in table(folder, "flights")[["Origin", "DepDelay", "Cancelled"]].itertuples(index=False):
        if c is None or d is None or c == "1" or d == "NA" or not NUM.match(d):
            continue
        groups[o][0] += float(d) > 0
        groups[o][1] += 1
    want = [(o, round(late / n * 100, 9)) for o, (late, n) in groups.items() if late / n * 100 > 50]
    got = [(o, round(p, 9)) for o, p in flights.delay_rate_by_origin_job(spark, folder).collect()]
    assert same(got, want)


def test_name_totals(spark, folder):
    totals = collections.defaultdict(lambda: [None, 0])
    for name, count in table(folder, "baby_names")[["Name", "Count"]].itertuples(index=False):
        entry = totals[name.strip().upper()]
        if not pd.isna(count):
            entry[0] = (entry[0] or 0) + int(count)
        entry[1] += 1
    want = [(k, b, n) for k, (b, n) in totals.items()]
    assert same([tuple(r) for r in people.baby_name_totals_job(spark, folder).collect()], want)


def test_hashtags_and_ten_second_trends(spark, folder):
    posts = table(folder, "posts")
    occurrences = [(p, t) for p, s in posts[["post_id", "text"]].itertuples(index=False)
                   for t in s.split(" ") if t.startswith("#")]
    got = [(r["post_id"], r["tag"]) for r in trends.hashtag_occurrences_job(spark, folder).collect()]
    assert same(got, occurrences)

    counts = collections.Counter()
    for ts, s in posts[["created_at", "text"]].itertuples(index=False):
        pane = (pd.Timestamp(ts).value // 1000 // 2_000_000) * 2
        for t in s.split(" "):
            if t.startswith("#"):
                for start in range(pane - 8, pane + 1, 2):
                    counts[(start, t)] += 1
    windows = collections.defaultdict(list)
    for (start, t), c in counts.items():
        windows[start].append((t, c))
    want = []
    for start, tags in windows.items():
        tags.sort(key=lambda x: (-x[1], x[0].encode("utf-8")))
        want += [(start, rank, t, c) for rank, (t, c) in enumerate(tags[:10], 1)]
    got = [
        (int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()), r["rank"], r["tag"], r["count"])
        for r in post_streams.trending_tags_10s_job(spark, folder).collect()
    ]
    assert same(got, want)


def test_contact_name_joins(spark, folder):
    contacts = collections.Counter()
    for v in table(folder, "contact_lines")["value"]:
        fields = java_split(v, ",")
        if len(fields) >= 11:
            name = java_trim(fields[0]).strip().upper()
            if name:
                contacts[name] += 1
    births = {}
    for name, count in table(folder, "baby_names")[["Name", "Count"]].itertuples(index=False):
        key = name.strip().upper()
        if key:
            births.setdefault(key, None)
            if not pd.isna(count):
                births[key] = (births[key] or 0) + int(count)
    want = {
        "inner": [(n, c, births[n]) for n, c in contacts.items() if n in births],
        "left": [(n, c, births.get(n)) for n, c in contacts.items()],
        "right": [(n, contacts.get(n), b) for n, b in births.items()],
    }
    for how, expected in want.items():
        got = [tuple(r) for r in people._names_join(spark, folder, how).collect()]
        assert same(got, expected), how


def test_worst_origin_per_weekday(spark, folder):
    groups = collections.defaultdict(lambda: [0, 0])
    rows = table(folder, "flights")[["Origin", "DayOfWeek", "DepDelay", "Cancelled"]]
    for o, day, d, c in rows.itertuples(index=False):
        if c is None or d is None or c == "1" or d == "NA" or not NUM.match(d):
            continue
        groups[(o, day)][0] += float(d) > 0
        groups[(o, day)][1] += 1
    rates = {k: late / n * 100 for k, (late, n) in groups.items() if k[1] is not None}
    best = collections.defaultdict(float)
    for (o, day), r in rates.items():
        best[day] = max(best[day], r)
    want = [(day, o, round(r, 9)) for (o, day), r in rates.items() if r == best[day]]
    got = [(d, o, round(m, 9)) for d, o, m in flights.worst_origin_per_weekday_job(spark, folder).collect()]
    assert same(got, want)
