"""Kafka record audits against their DuckDB statements, plus the offset-bucket edges."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from wordstream.operators import record_audit as RA
from wordstream.plans import kafka_audit as A
from wordstream.sources.tables import KAFKA_RECORDS

CASES = [
    ("kafka_duplicate_deliveries", A.kafka_duplicate_deliveries, A.KAFKA_DUPLICATE_DELIVERIES_SQL),
    ("kafka_offset_gaps", A.kafka_offset_gaps, A.KAFKA_OFFSET_GAPS_SQL),
    ("kafka_late_records", A.kafka_late_records, A.KAFKA_LATE_RECORDS_SQL),
    ("kafka_invalid_utf8_quarantine", A.kafka_invalid_utf8_quarantine, A.KAFKA_INVALID_UTF8_QUARANTINE_SQL),
    ("kafka_topic_volume", A.kafka_topic_volume, A.KAFKA_TOPIC_VOLUME_SQL),
    ("kafka_hot_keys", A.kafka_hot_keys, A.KAFKA_HOT_KEYS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, which, name, query, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(rows_of_spark(query(spark, d)), rows_of_duck(duck(d), sql), name)


def _records(spark, rows):
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    data = [(None, b"x", t, p, o, base + dt.timedelta(seconds=s), 0) for t, p, o, s in rows]
    return spark.createDataFrame(data, KAFKA_RECORDS)


def test_gaps_and_lateness_cross_bucket_edges(spark):
    # offsets straddle buckets of four; a copy of offset 5 is stored twice
    rows = [("t", 0, o, s) for o, s in [(0, 100), (1, 101), (5, 130), (5, 130), (6, 102), (9, 140), (13, 90)]]
    rows += [("t", 1, 3, 0), ("t", 1, 4, 50)]
    recs = _records(spark, rows)
    gaps = sorted(tuple(r) for r in RA.offset_gaps(recs, bucket_size=4).collect())
    assert gaps == [("t", 0, 2, 4, 3), ("t", 0, 7, 8, 2), ("t", 0, 10, 12, 3)]
    late = sorted((r.offset, r.lateness_ms) for r in RA.late_records(recs, 10_000, bucket_size=4).collect())
    # offset 6 lags 130 s by 28 s; offset 13 lags 140 s by 50 s
    assert late == [(6, 28_000), (13, 50_000)]
