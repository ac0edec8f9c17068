"""Native column expressions shared by every job: decoding, splitting, time."""

from wordstream.functions.text import (
    SPACE,
    WHITESPACE,
    count_replacements,
    decode_lenient,
    format_pair,
    is_valid_utf8,
    pair_count,
    pair_word,
    split_space,
    split_whitespace,
    split_words,
    word_count,
)
from wordstream.functions.timing import batch_end_ms, floor_to, seconds_to_ms, to_ms

__all__ = [
    "SPACE",
    "WHITESPACE",
    "batch_end_ms",
    "count_replacements",
    "decode_lenient",
    "floor_to",
    "format_pair",
    "is_valid_utf8",
    "pair_count",
    "pair_word",
    "seconds_to_ms",
    "split_space",
    "split_whitespace",
    "split_words",
    "to_ms",
    "word_count",
]
