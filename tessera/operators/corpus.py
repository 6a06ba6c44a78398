"""Text-corpus analytics over versioned file lines.

Input rows are ``file_path, file_mtime, line_no, line``: each rewrite of a
file appears again with a later ``file_mtime`` and all its lines, and some
rows repeat exactly.  The *current corpus* keeps each file's latest version
once, with one trailing carriage return removed from every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import (heading_tokens, java_hash, line_length, space_token_count,
                                    space_tokens, strip_cr, utf16_length, word_tokens)
from tessera.operators.ordered import top_k_per_group
LINE_COLS = ["file_path", "file_mtime", "line_no", "line"]


def distinct_versions(text_lines: DataFrame) -> DataFrame:
    """Each file version's lines once: repeated rows are exact copies.

    Every column is a grouping key, so this plans as a hash aggregate with a
    map-side partial step (no sort-based dedup).
    """
    return text_lines.select(*LINE_COLS).distinct()


def latest_versions(text_lines: DataFrame) -> DataFrame:
    """``file_path, file_mtime`` of each file's latest version (one row per file)."""
    return text_lines.groupBy("file_path").agg(F.max("file_mtime").alias("file_mtime"))


def current_corpus(text_lines: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` of the latest version of every file, each line once.

    The latest-version table has one row per file; adaptive execution
    broadcasts it when its measured size is small and otherwise runs a
    skew-aware sort-merge semi join.
    """
    lines = text_lines.select(*LINE_COLS)
    cur = lines.join(latest_versions(lines), ["file_path", "file_mtime"], "left_semi")
    return (distinct_versions(cur)
            .select("file_path", "line_no", strip_cr("line").alias("line")))


def explode_space_tokens(lines: DataFrame, line_col: str = "line", keep: tuple = ()) -> DataFrame:
    return lines.select(*keep, F.explode(space_tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, tokenizer: str = "space", line_col: str = "line") -> DataFrame:
    """``word, n``: occurrences of each token; partial counts are combined before the shuffle."""
    toks = space_tokens(line_col) if tokenizer == "space" else word_tokens(line_col)
    return (lines.select(F.explode(toks).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def per_file_word_count(lines: DataFrame) -> DataFrame:
    """``file_path, word, n``: space-token counts per file."""
    return (lines.select("file_path", F.explode(space_tokens("line")).alias("word"))
            .groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("n")))


def routed_word_count(lines: DataFrame, threshold: int = 4) -> DataFrame:
    """``word, n, bucket``: bucket 0 for words shorter than ``threshold`` UTF-16 units."""
    counts = word_count(lines)
    return counts.withColumn("bucket", F.when(utf16_length("word") < threshold, 0).otherwise(1))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, n`` of the ``k`` most frequent words, ties by word bytes.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps its own k best and only those reach the final merge.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")


def longest_line(lines: DataFrame) -> DataFrame:
    """``line, n`` of one line of greatest UTF-16 length; ties go to the greatest text.

    Planned as a top-1 per task and a single-row merge, never a full sort.
    Empty input gives no row.
    """
    return (lines.select("line", line_length("line").alias("n"))
            .orderBy(F.desc("n"), F.desc("line")).limit(1))


def line_ids(lines: DataFrame) -> DataFrame:
    """Tag lines with their Java string hash and an ``id<TAB>line`` record."""
    return (lines.withColumn("id", java_hash("line"))
            .withColumn("record", F.concat_ws("\t", F.col("id").cast("string"), F.col("line"))))


def headings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Heading lines (first character ``#``, no trimming) as ``pre`` and first title word.

    ``value`` is the second space token, or null for a one-token heading
    (``strict=True`` fails the job instead).
    """
    h = lines.where(F.col("line").startswith("#")).withColumn("_t", heading_tokens("line"))
    value = F.col("_t")[1] if strict else F.get(F.col("_t"), 1)
    return h.withColumn("pre", F.col("_t")[0]).withColumn("value", value).drop("_t")


def file_line_stats(text_lines: DataFrame) -> DataFrame:
    """Per file: versions seen, and lines, empty lines, tokens, longest line of the latest."""
    versions = (text_lines.select("file_path", "file_mtime").distinct()
                .groupBy("file_path").agg(F.count(F.lit(1)).alias("n_versions")))
    cur = current_corpus(text_lines)
    stats = cur.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line") == "").alias("n_empty"),
        F.sum(space_token_count("line")).alias("n_tokens"),
        F.max(line_length("line")).alias("max_len"),
    )
    return versions.join(stats, "file_path").select(
        "file_path", "n_versions", "n_lines", "n_empty", "n_tokens", "max_len")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines found in two or more files: ``line, n_files, n_occurrences``.

    Counts per (line, file) are combined first, so a line repeated many times
    in one file reaches the second aggregation as a single row.
    """
    per_file = (lines.where(F.col("line") != "")
                .groupBy("line", "file_path").agg(F.count(F.lit(1)).alias("k")))
    return (per_file.groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("k").alias("n_occurrences"))
            .where(F.col("n_files") >= 2))


def line_word_pairs(lines: DataFrame, blocks: int = 96) -> DataFrame:
    """``word_a < word_b, n_lines``: lines whose distinct word tokens hold both words.

    Words are divided into ``blocks`` by a hash.  A line's sorted distinct words go, as
    one text, to every block that one of them belongs to, beginning with the first word
    of that block.  There each word of the block is paired with the words after it, so
    all lines with a pair meet in one task and the pairs, far more than words, are
    counted where they arise and never shuffled.
    """
    block = lambda word: F.pmod(F.xxhash64(word), F.lit(blocks)).cast("int")
    per_line = lines.select(F.array_sort(F.array_distinct(word_tokens("line"))).alias("w")).where(F.size("w") >= 2)
    # the last word has none after it
    placed = per_line.select("w", F.transform(F.slice("w", 1, F.size("w") - 1), block).alias("b"))
    sent = (placed.select("w", "b", F.explode(F.array_distinct("b")).alias("block"))
            .select("block", F.array_join(F.slice("w", F.array_position("b", F.col("block")).cast("int"), F.size("w")), " ").alias("words"))
            .repartitionById(blocks, F.col("block")))
    firsts = (sent.select("block", F.split("words", " ").alias("w")).select("block", "w", F.posexplode("w").alias("i", "word_a"))
              .where(block(F.col("word_a")) == F.col("block")))
    later = F.slice("w", F.col("i") + 2, F.size("w"))
    pairs = firsts.select("block", "word_a", F.explode(later).alias("word_b"))
    return pairs.groupBy("block", "word_a", "word_b").agg(F.count(F.lit(1)).alias("n_lines")).drop("block")


def version_growth(text_lines: DataFrame) -> DataFrame:
    """Per file version: its number, lines, lines added and earlier lines it changed.

    A rewrite is expected to extend the previous version; ``changed_lines``
    counts positions below the previous version's length whose text differs
    (or is gone).  Lines are compared position by position with a join on
    ``(file_path, line_no)``, so a very large file is spread over many tasks.
    """
    lines = distinct_versions(text_lines).withColumn("line", strip_cr("line"))
    sizes = lines.groupBy("file_path", "file_mtime").agg(F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("file_path").orderBy("file_mtime")
    ranked = (sizes.withColumn("version", F.row_number().over(w).cast("int"))
              .withColumn("prev_lines", F.lag("n_lines").over(w))
              .withColumn("prev_mtime", F.lag("file_mtime").over(w)))
    cur = lines.join(ranked.where(F.col("prev_mtime").isNotNull())
                     .select("file_path", "file_mtime", "prev_mtime", "prev_lines"), ["file_path", "file_mtime"])
    prev = lines.select("file_path", F.col("file_mtime").alias("prev_mtime"), "line_no",
                        F.col("line").alias("prev_line"))
    # positions of the previous version, looked up in the new one
    old = prev.join(ranked.where(F.col("prev_mtime").isNotNull())
                    .select("file_path", "file_mtime", "prev_mtime"), ["file_path", "prev_mtime"])
    compared = old.join(cur.select("file_path", "file_mtime", "line_no", "line"),
                        ["file_path", "file_mtime", "line_no"], "left")
    changed = (compared.where(F.col("line").isNull() | (F.col("line") != F.col("prev_line")))
               .groupBy("file_path", "file_mtime").agg(F.count(F.lit(1)).alias("changed_lines")))
    return (ranked.join(changed, ["file_path", "file_mtime"], "left")
            .select("file_path", "file_mtime", "version", "n_lines",
                    (F.col("n_lines") - F.coalesce("prev_lines", F.lit(0))).alias("added_lines"),
                    F.coalesce("changed_lines", F.lit(0)).cast("long").alias("changed_lines")))


def keywords(lines: DataFrame, n_files: int, k: int = 10) -> DataFrame:
    """``file_path, rank, word, n, score``: the ``k`` words of each file with the greatest TF-IDF.

    ``lines`` is the current corpus and ``n_files`` the number of all files.
    A word scores its count in the file times ``ln(n_files / files with the word)``.
    """
    counts = (lines.select("file_path", F.explode(word_tokens("line")).alias("word"))
              .groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("n") * F.log(F.lit(float(n_files)) / F.col("df")), 6))
    top = top_k_per_group(scored, "file_path", [F.desc("score"), F.asc("word")], k, salt_col="word")
    return top.select("file_path", "rank", "word", "n", "score")
