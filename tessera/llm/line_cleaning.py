"""Clean texts line by line, then reject those that lose too much.

Every line is judged on its own: by its punctuation, as navigation and as boilerplate.
Failing lines are removed.  A document is rejected when it is very short, repeats
itself, or loses more than a share of its text with those lines.  All of it is column
expressions, so texts stay in the JVM and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WORD = f"[^{SPACE}]+"
SYMBOLS = "#*$%&|<>"

#: Phrases of page furniture: notices, prompts and links that surround the text of a web page.
BOILERPLATE = [
    "accept all cookies", "accept cookies", "add to cart", "all rights reserved", "back to top", "click here",
    "cookie policy", "cookie settings", "create an account", "enable javascript", "follow us on", "forgot your password",
    "javascript is disabled", "log in to", "lorem ipsum", "privacy policy", "read more", "share on facebook", "share this",
    "sign in to", "sign up for", "skip to content", "subscribe to our newsletter", "terms of service", "terms of use",
    "this site uses cookies", "we use cookies",
]


def count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def bad_punctuation(line: Column, symbols: float = 0.1, shouts: float = 0.25) -> Column:
    """Symbols make up over a tenth of the line, or over a quarter of its words end in ``!!`` or ``??``."""
    return ((F.length(F.regexp_replace(line, f"[^{SYMBOLS}]+", "")) > symbols * F.length(line))
            | ((line.contains("!!") | line.contains("??")) & (count(line, r"[!?]{2}(?![!?])") > shouts * count(line, WORD))))


def is_navigation(line: Column, least: int = 3, words_each: int = 4) -> Column:
    """At least ``least`` separators stand between entries of ``words_each`` words or fewer on average."""
    separators = count(line, r"[|>/\x{BB}\x{B7}\x{2022}](?<!\S.)(?!\S)")
    return (separators >= least) & (separators * (words_each + 1) >= count(line, WORD))


def is_boilerplate(line: Column, longest: int = 200) -> Column:
    """A line of at most ``longest`` characters that holds a phrase of page furniture."""
    return (F.length(line) <= longest) & line.rlike(r"(?i)\b(?:" + "|".join(BOILERPLATE) + r")\b")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def run_hashes(words: Column, n: int = 8) -> Column:
    """Hash of every run of ``n`` words (a power of two) from the hashes of single words, by doubling."""
    def doubled(runs: Column, step: int) -> Column:
        return bound(runs, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    runs, have = words, 1
    while have < n:
        runs, have = doubled(runs, have), 2 * have
    return F.slice(runs, 1, F.greatest(F.size(words) - n + 1, F.lit(0)))


def repeated_run_words(runs: Column, n: int) -> Column:
    """Words covered by runs that occur more than once; ``runs`` has the hash of each run of ``n`` words.

    Equal runs are neighbours once sorted; the positions of those are sorted
    again, and each covers the words up to the next one, ``n`` at most.
    """
    pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, y: x["h"].eqNullSafe(y["h"])
    repeated = bound(pairs, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))), lambda x: x["i"])))
    return F.aggregate(repeated, F.struct(F.lit(0).alias("covered"), F.lit(0).alias("until")),
                       lambda a, i: F.struct((a["covered"] + i + n - F.greatest(a["until"], i)).alias("covered"), (i + n).alias("until")),
                       lambda a: a["covered"])


def clean_lines(docs: DataFrame, least_words: int = 20, run: int = 8, most_repeated: int = 30, most_lost: float = 0.3,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of every text, the text without failing lines, and whether the document is kept.

    Returns ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, cleaned, kept``.  Words are runs of characters other than ASCII
    white space; ``n_dup_lines`` counts lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in runs of ``run`` words that occur more
    than once (runs are compared by 64-bit hashes).  ``base_failed`` holds for
    fewer than ``least_words`` words or more than ``most_repeated`` percent
    repeated words.  Such documents are not kept, nor are those that lose more
    than ``most_lost`` of their characters with the failing lines.

    A null text counts as an empty one, which is not kept.  Each row is judged by
    itself, so repeated rows get equal results and an empty table gives none.  The
    memory a text needs is about ten times its length.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    has_word = lambda line: line.rlike(WORD)
    fails = lambda line: bad_punctuation(line) | is_navigation(line) | is_boilerplate(line)
    rows = rows.select("id", "text", F.transform(F.split(F.btrim("text", F.lit(SPACE)), f"[{SPACE}]+"), lambda w: F.xxhash64(w)).alias("words"),
                       F.split("text", "\n").alias("lines"))
    rows = rows.select("id", "text", F.when(text.rlike(WORD), F.size("words")).otherwise(0).cast("long").alias("n_words"),
                       run_hashes(F.col("words"), run).alias("runs"),
                       F.filter("lines", has_word).alias("full"), F.filter("lines", lambda x: ~fails(x)).alias("good"))
    repeats = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), repeated_run_words(F.col("runs"), run)).otherwise(0)
    rows = rows.select(
        "id", "n_words", F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"), F.length(text).alias("length"), F.array_join("good", "\n").alias("cleaned"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    lost = F.col("length") - F.length("cleaned")
    return rows.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                       "cleaned", (~failed & (lost <= most_lost * F.col("length"))).alias("kept"))
