"""Text-corpus jobs over ``text_lines`` (versioned lines of text files)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import line_length, strip_cr
from tessera.operators import corpus as C
from tessera.session import LINES_PER_WRITER, job_dir, writers
from tessera.sources.tables import read_table
from tessera.sources.text import (append_lines, read_counts, read_json, read_routed, write_counts,
                                  write_json, write_lines, write_routed)

# DuckDB building blocks: the current corpus (latest version per file, rows
# once, one trailing CR removed), space tokens, word tokens and UTF-16 length.
CORPUS_SQL = """
WITH latest AS (SELECT file_path, max(file_mtime) AS file_mtime FROM text_lines GROUP BY file_path),
cur AS (SELECT DISTINCT t.file_path, t.file_mtime, t.line_no, t.line
        FROM text_lines t JOIN latest l USING (file_path, file_mtime)),
corpus AS (SELECT file_path, line_no,
                  CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
           FROM cur)
"""
SPACE_TOKENS_SQL = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
                    "ELSE string_split(rtrim(line, ' '), ' ') END")
WORD_TOKENS_SQL = ("list_transform(list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), "
                   "lambda x: x <> ''), lambda x: lower(x))")
UTF16_LEN_SQL = "(length({s}) + length(regexp_replace({s}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"

WORD_COUNT_SQL = CORPUS_SQL + f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({SPACE_TOKENS_SQL}) AS word FROM corpus) GROUP BY word
"""

ROUTED_WORD_COUNT_SQL = WORD_COUNT_SQL.replace(
    "SELECT word, count(*) AS n",
    f"SELECT word, count(*) AS n, CAST(CASE WHEN {UTF16_LEN_SQL.format(s='word')} < 4 THEN 0 ELSE 1 END AS INT) AS bucket",
)

HEADINGS_SQL = CORPUS_SQL + """
SELECT file_path, line_no, t[1] AS pre, t[2] AS value
FROM (SELECT file_path, line_no, string_split(rtrim(line, ' '), ' ') AS t
      FROM corpus WHERE starts_with(line, '#'))
"""

FILE_KEYWORDS_SQL = CORPUS_SQL + f"""
, counts AS (SELECT file_path, word, count(*) AS n
             FROM (SELECT file_path, unnest({WORD_TOKENS_SQL}) AS word FROM corpus) GROUP BY ALL),
scored AS (SELECT *, round(n * ln((SELECT count(DISTINCT file_path) FROM text_lines)
                                  / count(*) OVER (PARTITION BY word)), 6) AS score FROM counts)
SELECT file_path, CAST(rank AS INT) AS rank, word, n, score
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS rank FROM scored) WHERE rank <= 10
"""

LONGEST_LINE_SQL = CORPUS_SQL + f"""
SELECT line, CAST(greatest({UTF16_LEN_SQL.format(s='line')}, 1) AS INT) AS n
FROM corpus ORDER BY n DESC, line DESC LIMIT 1
"""

JAVA_HASH_SQL = """
CAST(list_reduce(
  list_transform(range(1, length(line) + 1), lambda i: unicode(substr(line, i::BIGINT, 1))),
  lambda h, cp: CASE WHEN cp < 65536 THEN (h * 31 + cp) % 4294967296
             ELSE (((h * 31 + 55296 + (cp - 65536) // 1024) % 4294967296) * 31
                   + 56320 + (cp - 65536) % 1024) % 4294967296 END,
  0::BIGINT) AS BIGINT)
"""

LINE_IDS_SQL = CORPUS_SQL + f"""
SELECT file_path, line_no, line, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INT) AS id,
       CAST(CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INT) AS VARCHAR) || chr(9) || line AS record
FROM (SELECT file_path, line_no, line, {JAVA_HASH_SQL} AS h FROM corpus)
"""

APPEND_ROUNDTRIP_SQL = CORPUS_SQL + """
SELECT file_path, line, count(*) AS n FROM corpus GROUP BY file_path, line
"""

WORD_FREQUENCIES_SQL = CORPUS_SQL + f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({WORD_TOKENS_SQL}) AS word FROM corpus) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100
"""

PER_FILE_WORD_COUNT_SQL = CORPUS_SQL + f"""
SELECT file_path, word, count(*) AS n
FROM (SELECT file_path, unnest({SPACE_TOKENS_SQL}) AS word FROM corpus) GROUP BY file_path, word
"""

FILE_LINE_STATS_SQL = CORPUS_SQL + f"""
, versions AS (SELECT file_path, count(DISTINCT file_mtime) AS n_versions FROM text_lines GROUP BY file_path)
SELECT v.file_path, v.n_versions, s.n_lines, s.n_empty, s.n_tokens, s.max_len
FROM versions v JOIN (
  SELECT file_path, count(*) AS n_lines, count(*) FILTER (WHERE line = '') AS n_empty,
         CAST(sum(len({SPACE_TOKENS_SQL})) AS BIGINT) AS n_tokens,
         CAST(max(greatest({UTF16_LEN_SQL.format(s='line')}, 1)) AS INT) AS max_len
  FROM corpus GROUP BY file_path) s USING (file_path)
"""

DUPLICATE_LINES_SQL = CORPUS_SQL + """
SELECT line, count(DISTINCT file_path) AS n_files, count(*) AS n_occurrences
FROM corpus WHERE line <> '' GROUP BY line HAVING count(DISTINCT file_path) >= 2
"""

LINE_WORD_PAIRS_SQL = CORPUS_SQL + f"""
, lw AS (SELECT DISTINCT file_path, line_no, unnest({WORD_TOKENS_SQL}) AS w FROM corpus)
SELECT a.w AS word_a, b.w AS word_b, count(*) AS n_lines
FROM lw a JOIN lw b ON a.file_path = b.file_path AND a.line_no = b.line_no AND a.w < b.w
GROUP BY 1, 2
"""

VERSION_GROWTH_SQL = """
WITH rows AS (SELECT DISTINCT file_path, file_mtime, line_no, line FROM text_lines),
l AS (SELECT file_path, file_mtime, line_no,
             CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM rows),
v AS (SELECT file_path, file_mtime, count(*) AS n_lines FROM l GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_path ORDER BY file_mtime) AS INT) AS version,
             lag(n_lines) OVER (PARTITION BY file_path ORDER BY file_mtime) AS prev_lines,
             lag(file_mtime) OVER (PARTITION BY file_path ORDER BY file_mtime) AS prev_mtime FROM v),
ch AS (SELECT r.file_path, r.file_mtime, count(*) AS changed_lines
       FROM r JOIN l p ON p.file_path = r.file_path AND p.file_mtime = r.prev_mtime
       LEFT JOIN l c ON c.file_path = r.file_path AND c.file_mtime = r.file_mtime AND c.line_no = p.line_no
       WHERE c.line IS NULL OR c.line <> p.line GROUP BY 1, 2)
SELECT r.file_path, r.file_mtime, r.version, r.n_lines, r.n_lines - coalesce(r.prev_lines, 0) AS added_lines,
       coalesce(ch.changed_lines, 0) AS changed_lines
FROM r LEFT JOIN ch USING (file_path, file_mtime)
"""


# Enough to keep the tasks of a large cluster busy
MIRROR_FOLDERS = 500


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return C.current_corpus(read_table(spark, root, "text_lines"))


def word_count_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Space-token word count of the current corpus, written as one ``(word,n)`` text file.

    Returns the counts read back from that file.
    """
    out = out or job_dir(spark, "word_count")
    counts = C.word_count(_corpus(spark, root))
    write_counts(counts, f"{out}/counts", files=1)
    return read_counts(spark, f"{out}/counts")


def routed_word_count_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word count routed into bucket 0 (words under 4 UTF-16 units) and bucket 1.

    Each bucket is its own output folder of ``word<TAB>n`` lines sorted by
    word; the job returns the routed output read back.
    """
    out = out or job_dir(spark, "routed_word_count")
    routed = C.routed_word_count(_corpus(spark, root))
    write_routed(routed, f"{out}/routed")
    return read_routed(spark, f"{out}/routed")


def heading_json_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Markdown heading markers and first title words, written as JSON lines."""
    out = out or job_dir(spark, "heading_json")
    heads = C.headings(_corpus(spark, root)).select("file_path", "line_no", "pre", "value")
    write_json(heads, f"{out}/headings")
    return read_json(spark, f"{out}/headings",
                     "file_path string, line_no bigint, pre string, value string")


def longest_line_job(spark: SparkSession, root: str) -> DataFrame:
    """The line with the most UTF-16 units; the corpus is cached for reuse by callers."""
    lines = _corpus(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    return C.longest_line(lines).select("line", F.col("n").cast("int").alias("n"))


def line_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus line with its Java string hash and an ``id<TAB>line`` record."""
    return C.line_ids(_corpus(spark, root)).select("file_path", "line_no", "line", "id", "record")


def text_append_roundtrip_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mirror growing files as text datasets: create, append extensions, read back.

    Each file's first version creates its dataset (one partition folder per
    file, replaced if present; the folders are spread over ``MIRROR_FOLDERS``
    others, each written by one task, so that they are published and listed
    together instead of one by one); the lines each later version adds beyond the
    previous version's length are appended as new part files in one write.
    Returns ``file_path, line, n`` counted from the read-back mirror.
    """
    out = out or job_dir(spark, "text_append_roundtrip")
    path = f"{out}/mirror"
    versions = C.distinct_versions(read_table(spark, root, "text_lines"))
    sizes = (versions.groupBy("file_path", "file_mtime").agg(F.count(F.lit(1)).alias("n_lines")))
    ranked = sizes.withColumn("version", F.row_number().over(
        Window.partitionBy("file_path").orderBy("file_mtime")))
    prev = ranked.select("file_path", (F.col("version") + 1).alias("version"),
                         F.col("n_lines").alias("prev_lines"))
    ranked = ranked.join(prev, ["file_path", "version"], "left")
    lines = versions.join(ranked, ["file_path", "file_mtime"])
    text = F.col("line")
    chunk = F.floor(F.col("line_no") / LINES_PER_WRITER).alias("_chunk")
    folder = F.pmod(F.xxhash64("file_path"), F.lit(MIRROR_FOLDERS)).cast("int").alias("folder")
    first = lines.where(F.col("version") == 1).select(strip_cr(text).alias("value"), folder, "file_path", chunk)
    later = (lines.where((F.col("version") > 1) & (F.col("line_no") >= F.col("prev_lines")))
             .select(strip_cr(text).alias("value"), folder, "file_path", chunk))
    # each write adds one part file per file and chunk of lines it touches
    n = writers(spark)
    write_lines(first.repartition(n, "folder", "_chunk").drop("_chunk"), path, partition_by=["folder", "file_path"])
    append_lines(later.repartition(n, "folder", "_chunk").drop("_chunk"), path, partition_by=["folder", "file_path"])
    back = spark.read.schema("value string, folder int, file_path string").option("lineSep", "\n").text(path)
    return (back.groupBy("file_path", F.col("value").alias("line"))
            .agg(F.count(F.lit(1)).alias("n")))


def word_frequencies_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Case-insensitive ASCII word frequencies of the current corpus."""
    return C.word_count(_corpus(spark, root), tokenizer="word")


def top_words_job(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent space tokens with their rank."""
    return C.top_words(C.word_count(_corpus(spark, root)), k).select(
        F.col("rank").cast("int"), "word", "n")


def per_file_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Space-token counts per file of the current corpus."""
    return C.per_file_word_count(_corpus(spark, root))


def file_line_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file: versions, lines, empty lines, tokens and longest line of the latest version."""
    return C.file_line_stats(read_table(spark, root, "text_lines"))


def duplicate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty lines that occur in two or more files."""
    return C.duplicate_lines(_corpus(spark, root))


def line_word_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of corpus lines holding both words of each pair."""
    return C.line_word_pairs(_corpus(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct space tokens."""
    toks = C.explode_space_tokens(_corpus(spark, root))
    return toks.agg(F.count(F.lit(1)).alias("n_tokens"),
                    F.approx_count_distinct("word", rsd).alias("distinct_words"))


def approx_top_words(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all tokens.

    Counts are combined map-side, so hot words never reach the shuffle as
    more than one row per task; the total comes from a scalar subquery over
    the same aggregate.
    """
    counts = C.word_count(_corpus(spark, root))
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total)


def approx_line_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Exact line count and longest line; approximate 50/90/99th percentile lengths."""
    lens = _corpus(spark, root).select(line_length("line").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (lens.agg(F.count(F.lit(1)).alias("n_lines"), F.max("n").alias("max_len"), q.alias("q"))
            .select("n_lines", F.col("max_len").cast("int"), F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def file_version_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per file version: lines, lines added and earlier lines changed (growth audit)."""
    return C.version_growth(read_table(spark, root, "text_lines"))


def file_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best characterize each file of the current corpus, by TF-IDF."""
    files = read_table(spark, root, "text_lines").select("file_path").distinct().count()
    return C.keywords(_corpus(spark, root), files, k)
