"""Document-collection jobs over JSON submissions (``doc_bodies``)."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import documents as D
from tessera.session import checkpoint_root, job_dir
from tessera.sources.tables import folder_key, read_table

# Declared mapping of every collection table.
MAPPING_DDL = "doc_id STRING, seq BIGINT, name STRING, age BIGINT, is_man BOOLEAN, birthday DATE, load BIGINT"
SHARDS = 3
CODEC = "zstd"

PARSED_SQL = """
WITH s AS (SELECT *, coalesce(json_valid(body), false) AS valid FROM doc_bodies),
o AS (SELECT *, valid AND json_type(CASE WHEN valid THEN body END) = 'OBJECT' AS okj FROM s),
f AS (SELECT *, json_type(jb, '$.name') AS name_t, json_type(jb, '$.age') AS age_t,
             json_type(jb, '$.isMan') AS man_t, json_type(jb, '$.birthday') AS bday_t,
             json_extract_string(jb, '$.age') AS age_s, json_extract_string(jb, '$.birthday') AS bday_s
      FROM (SELECT *, CASE WHEN okj THEN body END AS jb FROM o)),
g AS (SELECT *,
        CASE WHEN age_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(age_s AS BIGINT)
             WHEN age_t = 'DOUBLE' AND TRY_CAST(age_s AS DOUBLE) = floor(TRY_CAST(age_s AS DOUBLE))
               THEN TRY_CAST(TRY_CAST(age_s AS DOUBLE) AS BIGINT)
             WHEN age_t = 'VARCHAR' AND regexp_full_match(age_s, '[+-]?[0-9]+') THEN TRY_CAST(age_s AS BIGINT)
        END AS age
      FROM f),
parsed AS (
  SELECT seq, index_name, doc_id,
         CASE WHEN NOT okj THEN 'malformed'
              WHEN name_t IS NOT NULL AND name_t <> 'NULL' AND name_t <> 'VARCHAR' THEN 'bad_name'
              WHEN age_t IS NOT NULL AND age_t <> 'NULL' AND age IS NULL THEN 'bad_age'
              WHEN man_t IS NOT NULL AND man_t <> 'NULL' AND man_t <> 'BOOLEAN' THEN 'bad_is_man'
              WHEN bday_t IS NOT NULL AND bday_t <> 'NULL'
                   AND NOT coalesce(bday_t = 'VARCHAR' AND regexp_full_match(bday_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                    AND try_strptime(bday_s, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_birthday'
         END AS reason,
         CASE WHEN name_t = 'VARCHAR' THEN json_extract_string(jb, '$.name') END AS name, age,
         CASE WHEN man_t = 'BOOLEAN' THEN json_extract_string(jb, '$.isMan') = 'true' END AS is_man,
         CASE WHEN bday_t = 'VARCHAR' THEN CAST(try_strptime(bday_s, '%Y-%m-%d') AS DATE) END AS birthday
  FROM g),
acc AS (SELECT * FROM parsed WHERE reason IS NULL),
stored AS (
  SELECT seq, index_name, doc_id, name, age, is_man, birthday FROM (
    SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY seq DESC) AS rn
    FROM acc WHERE doc_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT seq, index_name, 'auto-1-' || seq, name, age, is_man, birthday FROM acc WHERE doc_id IS NULL)
"""

DOC_REJECTIONS_SQL = PARSED_SQL + "SELECT seq, index_name, doc_id, reason FROM parsed WHERE reason IS NOT NULL"
DOC_INDEX_CONTENTS_SQL = PARSED_SQL + "SELECT * FROM stored"
DOC_INDEX_SUMMARY_SQL = PARSED_SQL + """
SELECT index_name, count(*) AS n_docs, count(*) FILTER (WHERE is_man) AS n_man,
       count(*) FILTER (WHERE NOT is_man) AS n_woman, count(*) FILTER (WHERE is_man IS NULL) AS n_unknown,
       avg(age) AS avg_age
FROM stored GROUP BY index_name
"""
DOCUMENT_INDEX_SQL = PARSED_SQL + """
SELECT p.index_name, count(*) AS submitted, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       coalesce(any_value(st.n), 0) AS stored, count(*) FILTER (WHERE reason IS NOT NULL) = 0 AS ok
FROM parsed p LEFT JOIN (SELECT index_name, count(*) AS n FROM stored GROUP BY index_name) st USING (index_name)
GROUP BY p.index_name
"""
DOC_RELOAD_GROWTH_SQL = PARSED_SQL + """
SELECT index_name, coalesce(any_value(st.n), 0) AS stored_once,
       coalesce(any_value(st.n), 0) + count(*) FILTER (WHERE reason IS NULL AND doc_id IS NULL) AS stored_twice
FROM parsed LEFT JOIN (SELECT index_name, count(*) AS n FROM stored GROUP BY index_name) st USING (index_name)
GROUP BY index_name
"""
DUPLICATE_SUBMISSIONS_SQL = PARSED_SQL + """
SELECT p.index_name, min(p.seq) AS first_seq, count(*) AS copies
FROM parsed p JOIN doc_bodies b USING (seq)
WHERE p.reason IS NULL AND p.doc_id IS NULL GROUP BY p.index_name, b.body HAVING count(*) >= 2
"""

_DUCK_KIND = """CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'long' WHEN {t} = 'DOUBLE' THEN 'double'
  WHEN {t} = 'BOOLEAN' THEN 'boolean'
  WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?)?')
       AND try_strptime(left({s}, 10), '%Y-%m-%d') IS NOT NULL THEN 'date'
  WHEN {t} = 'VARCHAR' THEN 'string' WHEN {t} = 'OBJECT' THEN 'object' END"""

DOC_INFER_MAPPING_SQL = f"""
WITH okb AS (SELECT seq, index_name, body FROM doc_bodies
             WHERE coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
kv AS (SELECT seq, index_name, k AS field, json_extract(body, '$."' || k || '"') AS val
       FROM (SELECT seq, index_name, body, unnest(json_keys(body)) AS k FROM okb)),
el AS (SELECT *, json_type(val) AS t, json_extract_string(val, '$') AS s,
              list_filter(json_extract(val, '$[*]'), lambda x: json_type(x) <> 'NULL')[1] AS e
       FROM kv),
typed AS (SELECT seq, index_name, field,
                 CASE WHEN t = 'ARRAY' THEN {_DUCK_KIND.format(t="json_type(e)", s="json_extract_string(e, '$')")}
                      ELSE {_DUCK_KIND.format(t="t", s="s")} END AS type
          FROM el)
SELECT index_name, field, arg_min(type, seq) AS type, min(seq) AS first_seq
FROM typed WHERE type IS NOT NULL AND field <> 'name' GROUP BY index_name, field
UNION ALL
SELECT DISTINCT index_name, field, 'string', CAST(NULL AS BIGINT) FROM typed WHERE field = 'name'
"""

BULK_APPEND_SQL = PARSED_SQL + """
, numbered AS (SELECT *, (row_number() OVER (PARTITION BY index_name ORDER BY seq) - 1) // 10 AS request_no,
                      reason IS NULL AND (doc_id IS NULL OR count(*) FILTER (reason IS NULL) OVER (
                        PARTITION BY index_name, doc_id ORDER BY seq) = 1) AS created FROM parsed)
SELECT index_name, request_no, count(*) AS n_docs, count(reason) AS n_failed, count(*) FILTER (created) AS n_created,
       count(*) FILTER (reason IS NULL AND NOT created) AS n_replaced, count(reason) = 0 AS ok,
       CAST(sum(count(*) FILTER (created)) OVER (PARTITION BY index_name ORDER BY request_no) AS BIGINT) AS n_stored
FROM numbered GROUP BY index_name, request_no
"""


def _subs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_bodies")


def collection_table(index_name: str, out: str) -> str:
    """Catalog table name of a collection kept under ``out``: readable part plus a hash of folder and exact name.

    The hash keeps names that differ only in case or punctuation apart.
    """
    digest = hashlib.sha1(f"{out}\n{index_name}".encode("utf-8")).hexdigest()
    return "docs_" + re.sub(r"[^0-9A-Za-z_]", "_", index_name).lower()[:60] + "_" + digest


def open_collection(spark: SparkSession, index_name: str, out: str, rebuild: bool = False) -> str:
    """The collection's table, created with the declared mapping if it doesn't exist; ``rebuild`` drops it first.

    The table is bucketed on ``doc_id`` into ``SHARDS`` buckets and stored as
    ``CODEC``-compressed Parquet.
    """
    table = collection_table(index_name, out)
    if rebuild:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({MAPPING_DDL}) USING parquet "
              f"CLUSTERED BY (doc_id) INTO {SHARDS} BUCKETS "
              f"OPTIONS ('compression' = '{CODEC}') LOCATION '{out}/collections/{table}'")
    return table


def put_documents(parsed: DataFrame, out: str, rebuild: bool = False) -> DataFrame:
    """Add the accepted submissions to the tables of their collections; returns the stored documents before that.

    What is in a table stays as it is, unless ``rebuild`` empties it first.
    Documents that share a caller id are resolved when the tables are read.
    """
    spark = parsed.sparkSession
    names = [r["index_name"] for r in parsed.select("index_name").distinct().collect()]
    tables = {name: open_collection(spark, name, out, rebuild) for name in names}
    before = stored_in(spark, tables).checkpoint()
    load_no = (before.agg(F.max("load")).head()[0] or 0) + 1
    new = load(parsed, load_no).withColumn("load", F.lit(load_no).cast("long"))
    for name, table in tables.items():
        rows = new.where(F.col("index_name") == name).select(*[c.split()[0] for c in MAPPING_DDL.split(", ")])
        rows.write.insertInto(table, overwrite=rebuild)
    return before


def stored_in(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The current documents of collections, given as name and table, with the number of the load they came with."""
    rows = spark.createDataFrame([], f"index_name STRING, {MAPPING_DDL}")
    for name, table in tables.items():
        rows = rows.unionByName(spark.table(table).withColumn("index_name", F.lit(name)))
    latest = F.max_by(F.struct(*[c for c in rows.columns if c not in ("index_name", "doc_id")]), F.struct("load", "seq"))
    return rows.groupBy("index_name", "doc_id").agg(latest.alias("d")).select("index_name", "doc_id", "d.*")


def stored_counts(parsed: DataFrame, out: str) -> DataFrame:
    """``index_name, stored`` of the collections that ``parsed`` names."""
    names = [r["index_name"] for r in parsed.select("index_name").distinct().collect()]
    tables = {name: open_collection(parsed.sparkSession, name, out) for name in names}
    return stored_in(parsed.sparkSession, tables).groupBy("index_name").agg(F.count(F.lit(1)).alias("stored"))


def staged(parsed: DataFrame, path: str) -> DataFrame:
    """Parsed submissions written once, split by collection, and read again."""
    parsed.withColumn("collection", folder_key(F.col("index_name"))).write.mode("overwrite").partitionBy("collection").parquet(path)
    return parsed.sparkSession.read.schema(parsed.schema).parquet(path)


def load(parsed: DataFrame, load_no: int = 1) -> DataFrame:
    """Stored documents after loading the accepted submissions once."""
    return D.stored_documents(parsed.where(F.col("reason").isNull()).withColumn("load", F.lit(load_no)))


def document_index_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild every collection table, load accepted documents, report failures.

    Rejected submissions are written aside with their seq and reason; good
    documents load even when others fail.  Returns per collection
    ``submitted, accepted, rejected, stored, ok``.
    """
    checkpoint_root(spark)
    out = out or job_dir(spark, "document_index")
    parsed = staged(D.parse_submissions(_subs(spark, root)), f"{out}/staged")
    parsed.where(F.col("reason").isNotNull()).select("seq", "index_name", "doc_id", "reason") \
        .write.mode("overwrite").parquet(f"{out}/rejected")
    put_documents(parsed, out, rebuild=True)
    report = parsed.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    return report.join(stored_counts(parsed, out), "index_name", "left").select(
        "index_name", "submitted", "accepted", "rejected", F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
        (F.col("rejected") == 0).alias("ok"))


def doc_index_contents(spark: SparkSession, root: str) -> DataFrame:
    """Typed contents of every collection after loading all submissions."""
    return load(D.parse_submissions(_subs(spark, root))).select(*D.DOC_COLUMNS)


def doc_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Rejected submissions with the first failing check."""
    return (D.parse_submissions(_subs(spark, root)).where(F.col("reason").isNotNull())
            .select("seq", "index_name", "doc_id", "reason"))


def doc_infer_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each collection's field types: declared ``name`` wins, others from the first non-null value."""
    checkpoint_root(spark)
    return D.infer_mapping(_subs(spark, root)).select("index_name", "field", "type", "first_seq")


def doc_index_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: stored documents, gender split and average age."""
    docs = load(D.parse_submissions(_subs(spark, root)))
    return docs.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("is_man")).alias("n_man"),
        F.count_if(~F.col("is_man")).alias("n_woman"),
        F.count_if(F.col("is_man").isNull()).alias("n_unknown"),
        F.avg("age").alias("avg_age"))


def doc_reload_growth(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all submissions, append them again, and count stored documents after each load.

    The collections' tables are appended to, never rebuilt: documents with a
    caller id replace their earlier version, id-less ones accumulate.
    """
    checkpoint_root(spark)
    out = out or job_dir(spark, "doc_reload_growth")
    parsed = staged(D.parse_submissions(_subs(spark, root)), f"{out}/staged").where("reason IS NULL")
    put_documents(parsed, out)
    once = stored_counts(parsed, out).withColumnRenamed("stored", "stored_once").checkpoint()
    put_documents(parsed, out)
    return once.join(stored_counts(parsed, out).withColumnRenamed("stored", "stored_twice"), "index_name")


def doc_duplicate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted id-less submissions whose exact body repeats within a collection.

    Without a caller id every repeat becomes another stored document, so each
    row (``index_name, first_seq, copies``) counts documents a retry duplicated.
    """
    parsed = D.parse_submissions(_subs(spark, root))
    anon = parsed.where(F.col("reason").isNull() & F.col("doc_id").isNull())
    return (anon.groupBy("index_name", "body")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("index_name", "first_seq", "copies"))


def document_bulk_append_job(spark: SparkSession, root: str, size: int = 10, out: str | None = None) -> DataFrame:
    """Append submissions to the collections in bulk requests and report on each request.

    They go to the tables that ``document_index_job`` built in the same ``out``, or to
    new ones; what is there stays.  Documents with a caller id replace their earlier
    version when the collections are read, so sending them again duplicates none.
    """
    checkpoint_root(spark)
    out = out or job_dir(spark, "document_bulk_append")
    parsed = staged(D.parse_submissions(_subs(spark, root)), f"{out}/appended")
    return D.bulk_report(parsed, put_documents(parsed, out), size)
