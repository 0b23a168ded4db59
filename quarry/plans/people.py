"""People, contacts and baby names: means, unions, name joins, frequencies, samples, export.

Names are joined on a normalised key (outer white space removed, letters
upper-cased). Both sides are aggregated to one row per key before the join, so
the join moves one row per distinct name and a very common name costs no more
than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import jvm_trim, normalize_name
from quarry.operators.components import connected_components
from quarry.operators.sampling import sample_exact
from quarry.session import fresh_folder
from quarry.sources.lines import load_contacts
from quarry.sources.tables import PEOPLE_SCHEMA, conform, read_table
from quarry.sources.sinks import write_json_lines

BABY_NAME_COLUMNS = ["Year", "Name", "County", "Sex", "Count"]


# ---------------------------------------------------------------- people


def average_age(people: DataFrame) -> DataFrame:
    """Mean non-null age, as a double and as text with two decimals rounded half up."""
    mean = F.avg("age")
    return people.agg(mean.alias("average_age")).select(
        "average_age",
        F.when(
            F.col("average_age").isNotNull(), F.format_string("%.2f", F.col("average_age"))
        ).alias("average_age_text"),
    )


def read_people_csv(spark: SparkSession, path: str) -> DataFrame:
    """People from a header CSV, bound by name to firstName, lastName, country, age."""
    from quarry.sources.csv import read_csv

    return conform(read_csv(spark, path), PEOPLE_SCHEMA)


# ---------------------------------------------------------------- contacts


def contacts_from_lines(lines: DataFrame) -> DataFrame:
    return load_contacts(lines).rows()


def contact_first_names(spark: SparkSession, contacts: DataFrame) -> DataFrame:
    """Every contact's first name selected by SQL and prefixed with ``Name: ``."""
    return spark.sql("SELECT concat('Name: ', firstName) AS name FROM {contacts}", contacts=contacts)


def first_names_union_all(people: DataFrame, contacts: DataFrame) -> DataFrame:
    """First names of people and contacts together, duplicates kept."""
    return people.select(F.col("firstName").alias("first_name")).unionByName(
        contacts.select(F.col("firstName").alias("first_name"))
    )


def first_names_union_distinct(people: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct first names across people and contacts, compared as exact text."""
    return first_names_union_all(people, contacts).distinct()


def contacts_per_name(contacts: DataFrame) -> DataFrame:
    """Contacts per normalised first name; empty names left out."""
    return (
        contacts.select(normalize_name("firstName").alias("name"))
        .where(F.col("name") != "")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("contacts"))
    )


def births_per_name(baby_names: DataFrame) -> DataFrame:
    """Recorded births per normalised baby name; empty names left out."""
    return (
        baby_names.select(normalize_name("Name").alias("name"), "Count")
        .where(F.col("name") != "")
        .groupBy("name")
        .agg(F.sum("Count").cast("bigint").alias("births"))
    )


def contact_names_join(contacts: DataFrame, baby_names: DataFrame, how: str) -> DataFrame:
    """Contact counts and births per normalised name, joined ``inner``, ``left`` or ``right``."""
    joined = contacts_per_name(contacts).join(births_per_name(baby_names), "name", how)
    return joined.select("name", "contacts", "births")


# ---------------------------------------------------------------- baby names


def baby_name_frequencies(baby_names: DataFrame) -> DataFrame:
    """Records per exact name (the Count column is not summed)."""
    return baby_names.groupBy(F.col("Name").alias("name")).agg(F.count(F.lit(1)).alias("records"))


def most_common_baby_name(baby_names: DataFrame) -> DataFrame:
    """The name with most records; ties go to the name first in code-point order.

    Sorting and taking one row plans as a top-k (``TakeOrderedAndProject``):
    each task keeps its best row and no full sort happens.
    """
    return (
        baby_name_frequencies(baby_names)
        .orderBy(F.col("records").desc(), F.col("name").asc())
        .limit(1)
    )


def baby_name_totals(baby_names: DataFrame) -> DataFrame:
    """Births and records per name with case and outer white space merged."""
    return (
        baby_names.groupBy(normalize_name("Name").alias("name"))
        .agg(F.sum("Count").cast("bigint").alias("births"), F.count(F.lit(1)).alias("records"))
    )


def baby_name_yearly_ranks(baby_names: DataFrame) -> DataFrame:
    """Rank of each name by births per year and sex, equal births sharing one, and its rank the year before."""
    births = baby_names.where("Count is not null").groupBy("Year", "Sex", normalize_name("Name").alias("name")).agg(
        F.sum("Count").cast("bigint").alias("births"))
    ranked = births.withColumn("rank", F.rank().over(Window.partitionBy("Year", "Sex").orderBy(F.desc("births"))))
    years = Window.partitionBy("Sex", "name").orderBy("Year")
    before = F.when(F.lag("Year").over(years) == F.col("Year") - 1, F.lag("rank").over(years))
    return ranked.select("Year", "Sex", "name", "births", "rank", before.alias("previous_rank"))


def contact_groups(lines: DataFrame) -> DataFrame:
    """Contacts that share an e-mail address or a phone number, directly or through others, as one group.

    ``lines`` are contact lines of exactly 11 fields; others are no contacts.
    Each value is linked to the first contact that has it, so a value shared
    by many contacts costs one link for each of them, not one for each pair.
    """
    fields = F.split("value", ",", -1)
    contacts = lines.select(F.struct("file", "line_no").alias("contact"), F.explode(F.array(fields)).alias("f")).where(F.size("f") == 11)
    phone = lambda i: F.concat(F.lit("phone "), jvm_trim(F.col("f")[i]))
    email = F.concat(F.lit("email "), F.lower(jvm_trim(F.col("f")[9])))
    ways = contacts.select("contact", F.explode(F.array(phone(7), phone(8), email)).alias("way")).where(
        ~F.col("way").isin("phone ", "email "))
    first = ways.groupBy("way").agg(F.min("contact").alias("first"))
    groups = connected_components(ways.join(first, "way").where("contact != first"), "contact", "first")
    named = contacts.join(groups, F.col("contact") == F.col("node"), "left").select(
        "contact", F.coalesce("component", "contact").alias("head"))
    sizes = named.groupBy("head").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "head").select(
        "contact.file", "contact.line_no", F.col("head.file").alias("group_file"), F.col("head.line_no").alias("group_line_no"), "group_size")


def baby_names_json(baby_names: DataFrame) -> DataFrame:
    """One JSON object per record, keys in column order, null fields left out."""
    return baby_names.select(F.to_json(F.struct(*BABY_NAME_COLUMNS)).alias("json"))


# ---------------------------------------------------------------- jobs


def people_average_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return average_age(conform(read_table(spark, folder, "people"), PEOPLE_SCHEMA))


def contact_first_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_first_names(spark, contacts_from_lines(read_table(spark, folder, "contact_lines")))


def first_names_union_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_names_union_all(
        read_table(spark, folder, "people"), contacts_from_lines(read_table(spark, folder, "contact_lines"))
    )


def first_names_union_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_names_union_distinct(
        read_table(spark, folder, "people"), contacts_from_lines(read_table(spark, folder, "contact_lines"))
    )


def _names_join(spark: SparkSession, folder: str, how: str) -> DataFrame:
    return contact_names_join(
        contacts_from_lines(read_table(spark, folder, "contact_lines")),
        read_table(spark, folder, "baby_names"),
        how,
    )


def contact_names_inner_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return _names_join(spark, folder, "inner")


def contact_names_left_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return _names_join(spark, folder, "left")


def contact_names_right_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return _names_join(spark, folder, "right")


def baby_name_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return baby_name_frequencies(read_table(spark, folder, "baby_names"))


def most_common_baby_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_common_baby_name(read_table(spark, folder, "baby_names"))


def baby_name_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return baby_name_totals(read_table(spark, folder, "baby_names"))


def baby_name_yearly_ranks_job(spark: SparkSession, folder: str) -> DataFrame:
    return baby_name_yearly_ranks(read_table(spark, folder, "baby_names"))


def contact_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_groups(read_table(spark, folder, "contact_lines"))


def baby_name_sample_exact_job(spark: SparkSession, folder: str, n: int = 3, seed: int = 42) -> DataFrame:
    return sample_exact(read_table(spark, folder, "baby_names"), n, seed)


def export_baby_names_json_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the records as JSON Lines to a folder that must not exist, and read the lines back."""
    out = out or fresh_folder(spark, "baby_names_json")
    write_json_lines(read_table(spark, folder, "baby_names"), out)
    return spark.read.text(out).select(F.col("value").alias("json"))


# ---------------------------------------------------------------- result SQL

CONTACT_NAMES_BASE_SQL = f"""
WITH lines AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM contact_lines),
contacts AS (
  SELECT regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS firstName
  FROM lines WHERE len(f) >= 11),
l AS (
  SELECT upper(regexp_replace(firstName, '^\\s+|\\s+$', '', 'g')) AS name, count(*) AS contacts
  FROM contacts GROUP BY 1 HAVING name <> ''),
r AS (
  SELECT upper(regexp_replace(Name, '^\\s+|\\s+$', '', 'g')) AS name, CAST(sum(Count) AS BIGINT) AS births
  FROM baby_names GROUP BY 1 HAVING name <> '')
"""

CONTACT_NAMES_INNER_JOIN_SQL = CONTACT_NAMES_BASE_SQL + """
SELECT l.name, l.contacts, r.births FROM l JOIN r ON l.name = r.name
"""

CONTACT_NAMES_LEFT_JOIN_SQL = CONTACT_NAMES_BASE_SQL + """
SELECT l.name, l.contacts, r.births FROM l LEFT JOIN r ON l.name = r.name
"""

CONTACT_NAMES_RIGHT_JOIN_SQL = CONTACT_NAMES_BASE_SQL + """
SELECT r.name, l.contacts, r.births FROM l RIGHT JOIN r ON l.name = r.name
"""

CONTACT_FIRST_NAMES_SQL = CONTACT_NAMES_BASE_SQL + """
SELECT 'Name: ' || firstName AS name FROM contacts
"""

FIRST_NAMES_UNION_ALL_SQL = CONTACT_NAMES_BASE_SQL + """
SELECT firstName AS first_name FROM people UNION ALL SELECT firstName FROM contacts
"""

FIRST_NAMES_UNION_DISTINCT_SQL = CONTACT_NAMES_BASE_SQL + """
SELECT firstName AS first_name FROM people UNION SELECT firstName FROM contacts
"""

PEOPLE_AVERAGE_AGE_SQL = """
SELECT avg(age) AS average_age, printf('%.2f', avg(age)) AS average_age_text FROM people
"""

BABY_NAME_FREQUENCIES_SQL = """
SELECT Name AS name, count(*) AS records FROM baby_names GROUP BY Name
"""

MOST_COMMON_BABY_NAME_SQL = """
SELECT Name AS name, count(*) AS records FROM baby_names GROUP BY Name
ORDER BY records DESC, name LIMIT 1
"""

BABY_NAME_TOTALS_SQL = """
SELECT upper(regexp_replace(Name, '^\\s+|\\s+$', '', 'g')) AS name,
       CAST(sum(Count) AS BIGINT) AS births, count(*) AS records
FROM baby_names GROUP BY 1
"""
