"""Typed people-table jobs: projections, a filter, a group count and a SQL average.

These are single Spark calls over ``people(person_id, name, age, is_man)``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_dir
from tessera.sources.tables import read_table
from tessera.sources.text import read_json, write_json

PEOPLE_SCHEMA = "person_id bigint, name string, age int, is_man boolean"

PEOPLE_AVG_SQL = "SELECT avg(age) AS avg_age FROM people"
PEOPLE_ADULTS_SQL = "SELECT person_id, name, age, is_man FROM people WHERE age > 20"
PEOPLE_AGE_NEXT_SQL = "SELECT person_id, name, age, CAST(age + 1 AS INT) AS age_next FROM people"
PEOPLE_GENDER_SQL = "SELECT is_man, count(*) AS n FROM people GROUP BY is_man"


def _people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people").select(*[c.split()[0] for c in PEOPLE_SCHEMA.split(", ")])


def people_report_job(spark: SparkSession, root: str, out: str | None = None,
                      show: bool = True) -> DataFrame:
    """Report over the cached people table; the SQL average is written as JSON lines.

    Shows names and ages, ages plus one, people older than 20 and counts per
    ``is_man``, then answers ``avg(age)`` through a temporary view and SQL.
    Returns the average read back from the JSON output.
    """
    out = out or job_dir(spark, "people_report")
    people = read_table(spark, root, "people").to(
        spark.createDataFrame([], PEOPLE_SCHEMA).schema).persist(StorageLevel.MEMORY_AND_DISK)
    if show:
        people.select("name", "age").show()
        people.select("name", (F.col("age") + 1).alias("age_next")).show()
        people.where(F.col("age") > 20).show()
        people.groupBy("is_man").count().show()
    people.createOrReplaceTempView("people_report")
    avg = spark.sql("SELECT avg(age) AS avg_age FROM people_report")
    write_json(avg.coalesce(1), f"{out}/avg_age")
    people.unpersist()
    return read_json(spark, f"{out}/avg_age", "avg_age double")


def people_adults(spark: SparkSession, root: str) -> DataFrame:
    """People strictly older than twenty; null ages drop out."""
    return _people(spark, root).where(F.col("age") > 20)


def people_age_next_year(spark: SparkSession, root: str) -> DataFrame:
    """Name and age with age plus one (null stays null)."""
    return _people(spark, root).select("person_id", "name", "age",
                                       (F.col("age") + 1).cast("int").alias("age_next"))


def people_gender_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per ``is_man`` value, null being its own group."""
    return _people(spark, root).groupBy("is_man").agg(F.count(F.lit(1)).alias("n"))
