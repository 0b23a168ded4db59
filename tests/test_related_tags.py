"""Hashtags that go together, against the job's SQL and by hand."""

import math

import pytest

from quarry.plans import trends as tr
from tests.helpers import duck, duck_rows, spark_rows


def test_related_tags_equal_the_sql(spark, sf0001):
    assert spark_rows(tr.related_hashtags_job(spark, sf0001)) == duck_rows(duck(sf0001), tr.RELATED_HASHTAGS_SQL)


def test_copies_count_once_and_chance_pairs_are_left_out(spark):
    # Posts made up for the test; the first is delivered twice.
    texts = [(1, "#a #b #a"), (1, "#a #b #a"), (2, "#a #b"), (3, "#a"), (4, "none"), (5, "#c"), (6, "#c #a"), (7, "#c"), (8, "#c")]
    got = {(r.tag, r.related_tag): (r["rank"], r.posts, r.score) for r in tr.related_hashtags(spark.createDataFrame(texts, "post_id long, text string")).collect()}
    # Of 8 posts 4 have #a and 2 have #b, always together; #a and #c meet less often than by chance.
    want = 2 * (2 * math.log(2 * 8 / (4 * 2)) + 2 * math.log(2 * 8 / (4 * 6)) + 4 * math.log(4 * 8 / (4 * 6)))
    assert got == {("#a", "#b"): (1, 2, pytest.approx(want)), ("#b", "#a"): (1, 2, pytest.approx(want))}
