"""Each stage of the corpus pipeline on small made-up documents: what it keeps, changes and leaves alone."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from wordstream.llm import stages

# extra columns have the names of columns that the operators add
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string, row string, component_id string"


def document(doc_id, text, source="a"):
    return (doc_id, text, "en", source, len(text or ""), "size", "copies", "row", "component")


def prose(seed: int, words: int = 60) -> str:
    return " ".join(f"word{seed * 1000 + i}" for i in range(words))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_one_text_of_each_group_stays(spark, empty):
    near = prose(1) + " changed"
    rows = [
        document(5, prose(1)), document(3, near), document(3, prose(2)), document(3, prose(3)), document(7, prose(2)),
        document(None, prose(1)), document(None, prose(4)), document(None, prose(4)), document(8, None), document(9, ""), document(9, ""),
    ]
    got = stages.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "")
    want = [document(3, near), document(3, prose(2)), document(3, prose(3)), document(None, prose(4)), document(8, None), document(9, ""), document(9, "")]
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert got.columns == empty.columns
    assert stages.keep_one_of_each_group(spark, empty, "").count() == 0


def test_mix_repeats_whole_documents(spark, empty):
    rows = [document(i, prose(i, 10), "ab"[i % 2]) for i in range(40)] + [document(None, None, None), document(1, prose(1, 10), "b")]
    got = stages.mix_to_target_weights(spark, spark.createDataFrame(rows, DOCS), "")
    copies, given = Counter(map(tuple, got.collect())), Counter(rows)
    assert got.columns == empty.columns and set(copies) <= set(given)
    assert all(n <= 2 * given[row] for row, n in copies.items())
    assert abs(sum(n * 10 for row, n in copies.items() if row[1]) - 1.5 * 410) <= 10
    assert stages.mix_to_target_weights(spark, empty, "").count() == 0


def test_masking_changes_only_private_spans(spark, empty):
    mail = "Write to someone@example.org today."  # made-up address
    rows = [document(1, mail), document(1, mail), document(2, None), document(None, "Nothing to hide.")]
    got = stages.mask_private_data(spark, spark.createDataFrame(rows, DOCS), "")
    texts = Counter((r.doc_id, r.text, r.n_chars) for r in got.collect())
    assert texts[(1, "Write to [email] today.", 23)] == 2 and texts[(None, "Nothing to hide.", 16)] == 1 and sum(texts.values()) == 4
    assert got.columns == empty.columns and stages.mask_private_data(spark, empty, "").count() == 0


def test_bad_lines_cost_a_document_its_place(spark, scratch, empty):
    good, bad = "The river ran past the old mill and on to the sea.", "$$$ click click >>> ### 1 2 3 |||"
    rows = [document(i, "\n".join([good if i % 2 else bad] * (1 + i % 5))) for i in range(200)]
    folder = os.path.join(scratch, "quality-labels")
    spark.createDataFrame([(i, i % 2, 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = stages.keep_good_documents(spark, spark.createDataFrame(rows, DOCS), folder)
    assert Counter(map(tuple, got.collect())) == Counter(row for row in rows if row[0] % 2)
    assert stages.keep_good_documents(spark, empty, folder).count() == 0


def test_packing_holds_every_token_once(spark, empty):
    rows = [document(i, prose(i, 5 + i * 40)) for i in range(20)] + [document(None, None), document(3, "")]
    pieces = stages.pack_into_sequences(spark, spark.createDataFrame(rows, DOCS), "").collect()
    spans = {}
    for p in pieces:
        spans.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in spans.values():
        assert [at for at, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert {p.doc_id for p in pieces} == {row[0] for row in rows}
    assert stages.pack_into_sequences(spark, empty, "").count() == 0
