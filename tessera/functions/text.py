"""Text column expressions.

Tokenizers, lengths and hashes follow Java ``String`` semantics, because the
jobs reproduce counts, lengths and ids computed by JVM programs:

* space tokens split at every single U+0020 like ``String.split(" ")``: inner
  and leading empty tokens stay, trailing ones go, an empty line is one empty
  token, and a line of spaces has none;
* word tokens keep runs of ASCII letters, digits and underscore, lower-cased,
  like ``toLowerCase().split("\\W+")`` without empty tokens;
* lengths and hashes count UTF-16 code units, so a character above U+FFFF
  counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c) -> Column:
    """Remove one trailing carriage return (a line of a CRLF file)."""
    s = _col(c)
    return F.when(s.endswith("\r"), F.left(s, F.char_length(s) - 1)).otherwise(s)


def space_tokens(c) -> Column:
    """Array of space tokens, as Java's ``split(" ")`` gives them."""
    s = _col(c)
    trimmed = F.rtrim(s)
    return (F.when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def space_token_count(c) -> Column:
    """Number of space tokens, without building the token array."""
    s = _col(c)
    trimmed = F.rtrim(s)
    spaces = F.char_length(trimmed) - F.char_length(F.regexp_replace(trimmed, " ", ""))
    return (F.when(s == "", F.lit(1))
            .when(trimmed == "", F.lit(0))
            .otherwise(spaces + 1)).cast("long")


def heading_tokens(c) -> Column:
    """Space tokens of a heading line: split at each space, trailing empties dropped."""
    return F.split(F.rtrim(_col(c)), " ", -1)


def word_tokens(c) -> Column:
    """Array of lower-cased ASCII word tokens; everything else separates."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit("[A-Za-z0-9_]+"), F.lit(0)), lambda x: F.lower(x))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units (Java ``String.length()``)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def line_length(c) -> Column:
    """UTF-16 length where an empty line still counts 1 (a split of "" has one part)."""
    return F.greatest(utf16_length(c), F.lit(1))


def java_hash(c) -> Column:
    """Java ``String.hashCode()``: h = 31*h + unit over UTF-16 units, as signed 32 bits."""
    s = _col(c)
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit(".{4}"), 0)
    modulus = F.lit(4294967296)
    return F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("long")) % modulus,
        lambda h: F.when(h >= 2147483648, h - modulus).otherwise(h).cast("int"),
    )


def escape_bytes(c) -> Column:
    """Printable-ASCII rendering of the UTF-8 bytes of a value.

    Bytes 0x20 to 0x7E other than the backslash stay; every other byte becomes
    ``\\xHH`` with upper-case hex.  A null value renders as the text ``null``.
    """
    pairs = F.regexp_extract_all(F.hex(_col(c)), F.lit(".."), 0)
    rendered = F.transform(
        pairs,
        lambda x: F.when((x >= "20") & (x <= "7E") & (x != "5C"), F.unhex(x).cast("string"))
        .otherwise(F.concat(F.lit("\\x"), x)),
    )
    return F.coalesce(F.array_join(rendered, ""), F.lit("null"))
