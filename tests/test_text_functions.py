"""Tokenizers, UTF-16 lengths, Java string hashes and byte escapes on edge cases."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import (escape_bytes, java_hash, line_length, space_token_count, space_tokens,
                                    strip_cr, word_tokens)

CASES = [
    # line, space tokens, word tokens, length, Java hash
    ("", [""], [], 1, 0),
    (" ", [], [], 1, 32),
    (" a", ["", "a"], ["a"], 2, 1089),
    ("a  b ", ["a", "", "b"], ["a", "b"], 5, 90568671),
    ("a\tb", ["a\tb"], ["a", "b"], 3, 93594),
    ("#", ["#"], [], 1, 35),
    ("中文", ["中文"], [], 2, 646394),
    ("a😀", ["a😀"], ["a"], 3, 1866116),
    ("Café_1 x-Y", ["Café_1", "x-Y"], ["caf", "_1", "x", "y"], 10, 1263120471),
    ("Aa", ["Aa"], ["aa"], 2, 2112),
    ("BB", ["BB"], ["bb"], 2, 2112),
    ("polygenelubricants", ["polygenelubricants"], ["polygenelubricants"], 18, -2147483648),
]


@pytest.fixture(scope="module")
def evaluated(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    rows = df.select("s", space_tokens("s").alias("sp"), space_token_count("s").alias("nsp"),
                     word_tokens("s").alias("w"), line_length("s").alias("len"),
                     java_hash("s").alias("h")).collect()
    return {r.s: r for r in rows}


@pytest.mark.parametrize("line,sp,words,length,h", CASES)
def test_line_functions(evaluated, line, sp, words, length, h):
    r = evaluated[line]
    assert r.sp == sp
    assert r.nsp == len(sp)
    assert r.w == words
    assert r.len == length
    assert r.h == h


def test_strip_cr_removes_one(spark):
    rows = spark.createDataFrame([("a\r",), ("a\r\r",), ("\r",), ("a",)], "s string")
    got = [r[0] for r in rows.select(strip_cr("s")).collect()]
    assert got == ["a", "a\r", "", "a"]


def test_escape_bytes(spark):
    rows = [("中文",), ("但d地",), ("de123",), ("a\\b",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(escape_bytes("s")).collect()]
    assert got == ["\\xE4\\xB8\\xAD\\xE6\\x96\\x87", "\\xE4\\xBD\\x86d\\xE5\\x9C\\xB0", "de123",
                   "a\\x5Cb", "", "null"]


def test_words_are_matched_without_splitting_lines(spark):
    # splitting a line at everything between its words takes three times as long
    words = spark.range(1).select(word_tokens(F.col("id").cast("string")))
    assert "split(" not in words._jdf.queryExecution().optimizedPlan().toString()
