"""Contact groups, yearly name ranks, the delay-cause report, drinks lines and keyword trends."""

from collections import defaultdict

from quarry.plans import flights, loads, people
from quarry.sources.tables import read_table
from quarry.streaming import posts
from tests.helpers import duck, duck_rows, spark_rows

YEARLY_RANKS_SQL = r"""
with b as (select "Year", "Sex", upper(regexp_replace("Name", '^\s+|\s+$', '', 'g')) as name, sum("Count")::bigint as births
           from baby_names where "Count" is not null group by all),
r as (select *, rank() over (partition by "Year", "Sex" order by births desc)::int as rank from b)
select r.*, p.rank as previous_rank from r left join r p on p."Sex" = r."Sex" and p.name = r.name and p."Year" = r."Year" - 1
"""


def test_yearly_ranks_match_sql(spark, sf0001):
    assert spark_rows(people.baby_name_yearly_ranks_job(spark, sf0001)) == duck_rows(duck(sf0001), YEARLY_RANKS_SQL)


def test_contact_groups_match_a_search(spark, sf0001):
    lines = [(r.file, r.line_no, r.value.split(",")) for r in read_table(spark, sf0001, "contact_lines").collect()]
    contacts = {(f, n): v for f, n, v in lines if len(v) == 11}
    trim = "".join(map(chr, range(33)))
    having = defaultdict(list)
    for place, v in contacts.items():
        for way in {("p", v[7].strip(trim)), ("p", v[8].strip(trim)), ("e", v[9].strip(trim).lower())}:
            if way[1]:
                having[way].append(place)
    head = {p: p for p in contacts}
    changed = True
    while changed:
        changed = False
        for places in having.values():
            first = min(head[p] for p in places)
            for p in places:
                changed |= head[p] != first
                head[p] = first
    want = sorted((*p, *head[p], list(head.values()).count(head[p])) for p in contacts)
    assert sorted(tuple(r) for r in people.contact_groups_job(spark, sf0001).collect()) == want


def test_delay_causes_add_up(spark, sf0001):
    rows = flights.delay_cause_report_job(spark, sf0001).collect()
    grand = [r for r in rows if r.UniqueCarrier is None]
    carriers = [r for r in rows if r.UniqueCarrier and r.Month is None]
    months = [r for r in rows if r.Month]
    assert len(grand) == 1 and months
    for part in (carriers, months):
        assert sum(r.delayed_flights for r in part) == grand[0].delayed_flights > 0
        assert abs(sum(r.weather_minutes for r in part) - grand[0].weather_minutes) < 1e-6
    assert flights.delay_cause_report(read_table(spark, sf0001, "flights").limit(0)).count() == 0


def test_drinks_lines_of_five_fields(spark, sf0001):
    want = []
    for r in read_table(spark, sf0001, "drinks_lines").collect():
        fields = r.value.removesuffix("\r").split(",")
        if r.line_no != 1 and len(fields) == 5:
            want.append((r.file, r.line_no, *fields))
    assert sorted(tuple(r) for r in loads.load_drinks_lines_job(spark, sf0001).collect()) == sorted(want)


def test_trends_resume_from_their_work_folder(spark, sf0001, scratch):
    first = posts.trending_tags_60s_job(spark, sf0001, work=scratch + "/w")
    again = posts.trending_tags_60s_job(spark, sf0001, work=scratch + "/w")
    assert first.count() > 0 and spark_rows(first) == spark_rows(again)
    assert 0 < posts.trending_tags_keywords_job(spark, sf0001).count()
