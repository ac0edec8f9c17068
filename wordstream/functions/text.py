"""Column expressions for turning raw message bytes and lines into words.

Everything here is a native Spark expression, so it runs inside whole-stage
codegen on the executors; no Python runs per row.

Splitting follows Java's ``String.split`` as the original streaming jobs used
it: trailing empty words are dropped, leading and inner empty words are kept,
an empty line is one empty word, and a line of nothing but separators has no
words at all.  Spark's ``split`` keeps trailing empty strings, so the text is
right-trimmed first and the all-separator case is handled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as Java's \s understands it: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]+"

SPACE = "space"
WHITESPACE = "whitespace"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_lenient(value: Column | str) -> Column:
    """Decode UTF-8 bytes to text, turning each ill-formed subpart into U+FFFD.

    A null value stays null and an empty value becomes the empty string.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null and empty count as valid)."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(True)).otherwise(F.is_valid_utf8(v.cast("string")))


def count_replacements(value: Column | str) -> Column:
    """How many U+FFFD characters the lenient decode introduces into ``value``.

    Genuine U+FFFD characters, which are well-formed in the raw bytes, do not count.
    """
    raw = _col(value).cast("string")
    mark = F.lit("\ufffd")
    decoded = decode_lenient(value)
    introduced = F.octet_length(decoded) - F.octet_length(F.replace(decoded, mark, F.lit("")))
    genuine = F.octet_length(raw) - F.octet_length(F.replace(raw, mark, F.lit("")))
    return ((introduced - genuine) / 3).cast("long")


def split_space(line: Column | str) -> Column:
    """Words of ``line`` split on single spaces, Java ``String.split(" ")`` style.

    Returns ``array<string>``; null for a null line.
    """
    s = _col(line)
    trimmed = F.rtrim(s, F.lit(" "))
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when((s != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_whitespace(line: Column | str) -> Column:
    """Words of ``line`` split on runs of ASCII whitespace (Java ``split("\\\\s+")``).

    No-break space and other Unicode spaces are not separators.
    """
    s = _col(line)
    return split_space(F.regexp_replace(s, ASCII_WHITESPACE_CLASS, " "))


def split_words(line: Column | str, mode: str = SPACE) -> Column:
    if mode == SPACE:
        return split_space(line)
    if mode == WHITESPACE:
        return split_whitespace(line)
    raise ValueError(f"unknown split mode {mode!r}; use 'space' or 'whitespace'")


def word_count(line: Column | str, mode: str = SPACE) -> Column:
    """Number of words of ``line`` under ``mode``; 0 for a null line."""
    return F.coalesce(F.size(split_words(line, mode)), F.lit(0)).cast("long")


# Line separator for saved pairs whose words may hold LF (Kafka text): ASCII record separator.
RECORD_SEPARATOR = "\x1e"


def format_pair(word: Column | str, cnt: Column | str) -> Column:
    """Render a count as the text ``(word,cnt)``; the word is not escaped."""
    return F.format_string("(%s,%d)", _col(word), _col(cnt))


def pair_word(value: Column | str) -> Column:
    """Word part of a ``(word,cnt)`` text: everything up to the last comma."""
    return F.regexp_extract(_col(value), "(?s)^\\((.*),-?[0-9]+\\)$", 1)


def pair_count(value: Column | str) -> Column:
    """Count part of a ``(word,cnt)`` text."""
    return F.regexp_extract(_col(value), ",(-?[0-9]+)\\)$", 1).try_cast("long")
