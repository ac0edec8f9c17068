"""DuckDB fragments shared by the DuckDB statements of the queries.

A DuckDB statement states independently, in another engine, what each query
returns; the tests compare the Spark result with it.  Two fragments need care:

* Splitting as Java does (see ``wordstream.functions.text``).
* Decoding UTF-8 leniently.  DuckDB rejects ill-formed bytes, so the value is
  written as spaced hex, cut into tokens that are either a well-formed
  sequence or one maximal ill-formed subpart, and every ill-formed token is
  replaced by the bytes of U+FFFD.
"""

from __future__ import annotations

_C = "[89AB][0-9A-F] "
_VALID = (
    "[0-7][0-9A-F] "
    f"|(?:C[2-9A-F]|D[0-9A-F]) {_C}"
    f"|E0 [AB][0-9A-F] {_C}"
    f"|(?:E[1-9A-C]|E[EF]) {_C}{_C}"
    f"|ED [89][0-9A-F] {_C}"
    f"|F0 [9AB][0-9A-F] {_C}{_C}"
    f"|F[1-3] {_C}{_C}{_C}"
    f"|F4 8[0-9A-F] {_C}{_C}"
)
_TRUNCATED = (
    "E0 [AB][0-9A-F] "
    f"|(?:E[1-9A-C]|E[EF]) {_C}"
    "|ED [89][0-9A-F] "
    f"|F0 [9AB][0-9A-F] (?:{_C})?"
    f"|F[1-3] {_C}(?:{_C})?"
    f"|F4 8[0-9A-F] (?:{_C})?"
)
_TOKEN = f"(?:{_VALID}|{_TRUNCATED}|[0-9A-F][0-9A-F] )"


def decode_lenient(blob: str) -> str:
    """DuckDB expression: ``blob`` decoded as UTF-8, ill-formed subparts as U+FFFD."""
    spaced = f"regexp_replace(hex({blob}), '(..)', '\\1 ', 'g')"
    tokens = f"regexp_extract_all({spaced}, '{_TOKEN}')"
    fixed = (
        f"list_transform({tokens}, lambda t: CASE WHEN regexp_full_match(t, '(?:{_VALID})') "
        "THEN t ELSE 'EF BF BD ' END)"
    )
    slow = f"decode(unhex(replace(array_to_string({fixed}, ''), ' ', '')))"
    return f"(CASE WHEN {blob} IS NULL THEN NULL ELSE coalesce(try(decode({blob})), {slow}) END)"


def split_space(s: str) -> str:
    """DuckDB expression: Java-style split of ``s`` on single spaces (null for null)."""
    return (
        f"(CASE WHEN {s} IS NULL THEN NULL "
        f"WHEN {s} <> '' AND rtrim({s}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({s}, ' '), ' ') END)"
    )


def split_whitespace(s: str) -> str:
    """DuckDB expression: Java-style split of ``s`` on runs of ASCII whitespace."""
    return split_space(f"regexp_replace({s}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')")


def batch_end(ts: str, interval_ms: int) -> str:
    """DuckDB expression: batch end in epoch ms of timestamp ``ts``."""
    return f"(((epoch_us({ts}) // 1000) // {interval_ms} + 1) * {interval_ms})"


# Each stored Kafka record once, with its value decoded.
KAFKA_LINES_CTE = f"""kafka_lines AS (
  SELECT topic, partition, "offset", timestamp AS ts, {decode_lenient('value')} AS line,
         key, value
  FROM (SELECT DISTINCT * FROM kafka_records)
)"""

# One row per word occurrence of every Kafka record.
KAFKA_WORDS_CTE = f"""{KAFKA_LINES_CTE},
kafka_words AS (
  SELECT topic, partition, "offset", ts,
         unnest(generate_series(1, len(w))) AS pos, unnest(w) AS word
  FROM (SELECT *, {split_space('line')} AS w FROM kafka_lines)
)"""

# Each file version's lines once.
FILE_LINES_CTE = """file_lines_once AS (
  SELECT DISTINCT ON (file_path, file_modified, line_no) * FROM file_lines
)"""

FILE_WORDS_CTE = f"""{FILE_LINES_CTE},
file_words AS (
  SELECT file_path, file_modified AS ts, unnest({split_space('line')}) AS word
  FROM file_lines_once
)"""

MESSAGE_WORDS_CTE = f"""message_words AS (
  SELECT msg_id, feeder, received_at AS ts,
         unnest(generate_series(1, len(w))) AS pos, unnest(w) AS word
  FROM (SELECT *, {split_whitespace('payload')} AS w FROM actor_messages)
)"""

# Batches of the metrics sink merged into one row each.
MERGED_BATCHES_CTE = """merged_batches AS (
  SELECT app_id, batch_time,
         max(input_records) AS input_records,
         max(scheduling_delay_ms) AS scheduling_delay_ms,
         max(processing_delay_ms) AS processing_delay_ms,
         max(total_delay_ms) AS total_delay_ms,
         count(*) AS n_reports,
         max(reported_at) AS last_reported_at
  FROM batch_reports GROUP BY app_id, batch_time
)"""
