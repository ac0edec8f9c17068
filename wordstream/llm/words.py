"""Words of a text: maximal runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: UTF-8 continuation bytes; without them a text has one byte per character
CONTINUATION = bytes(range(0x80, 0xC0))


def word_count(text: Column) -> Column:
    """Number of words (``BIGINT``); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def fold(id_col: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id written as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds
