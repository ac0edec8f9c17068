"""Collocations, mixed shards and hard negatives on small made-up rows, against brute-force versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordstream.llm import collocations, hard_negatives, sharding

DOCS = "doc_id long, text string, lang string, source string, shard string"


def made_up_docs(seed: int, count: int) -> list[tuple]:
    """Random texts over few words, with nulls, every kind of separator, and a column whose name clashes."""
    pick = random.Random(seed)
    words = ["New", "york", "ünder", "a", "b", "the", " ", "x-y"]
    parts = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "!", ""]
    rows = [(i, "".join(pick.choice(words) + pick.choice(parts) for _ in range(pick.randrange(60))), pick.choice(["en", "de", None]), pick.choice("aaab"), "x") for i in range(count)]
    return rows + [(count, None, "en", None, None), (count + 1, "", None, None, None), (count + 2, " \t..", "fr", "c", None), rows[0], rows[0], (None, "the end", "en", "a", "x")]


def phrases_by_hand(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    found, size = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang, lower = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            found.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= least}
    held = defaultdict(int)
    for (lang, words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                held[lang, words[i : i + k]] = max(held[lang, words[i : i + k]], a)
    ranked = defaultdict(list)
    for (lang, words), a in candidates.items():
        if 100 * held[lang, words] < 50 * a:
            score, k = min((10**6 * a * a // (found[lang, words[:k]] * found[lang, words[k:]]), k) for k in range(1, len(words)))
            ranked[lang].append((-score, -a, " ".join(words).encode(), found[lang, words[:k]], found[lang, words[k:]]))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, left, right, size[lang], -score)
        for lang, phrases in ranked.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top])
    )


# a small budget makes prefixes longer, up to whole phrases, and many groups
@pytest.mark.parametrize("longest, budget, top", [(3, 1_000_000, 2000), (3, 40, 7), (4, 100, 2000), (2, 300, 2000)])
def test_collocations_equal_brute_force(spark, longest, budget, top):
    rows = made_up_docs(longest, 150)
    got = collocations.collocations(spark.createDataFrame(rows, DOCS).repartition(3), max_words=longest, least=10, top=top, budget=budget)
    want = phrases_by_hand(rows, longest, 10, top)
    assert len(want) > 10
    assert sorted(map(tuple, got.collect())) == want


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, None, None, None, None)], DOCS)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 4_000_000_007, 5_000_000_029
    wide = lambda n: f"cast({n} as decimal(19, 0))"
    got = spark.sql(f"select cast(1000000 * {wide(a)} as decimal(38, 0)) * {wide(a)} div ({wide(left)} * {wide(right)})").first()[0]
    assert got == 10**6 * a * a // (left * right)


def test_texts_are_cut_into_words_across_slices(monkeypatch, spark):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 50)
    rows = made_up_docs(9, 40)
    batch = pa.RecordBatch.from_arrays([pa.array([r[2] or "und" for r in rows]), pa.array([r[1] for r in rows])], ["lang", "text"])
    got = Counter()
    for some in collocations.slices(batch):
        found = collocations.Suffixes(*some, 1)
        for phrase, n in zip(found.spell(np.arange(len(found.count)), 1).to_pylist(), found.count.tolist()):
            got[tuple(phrase.split("\n")[::-1])] += n
    want = Counter()
    for _, text, lang, *_ in rows:
        want.update((lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), w)) for w in re.findall(r"[^ \t.,;:!?\n\x0b\x0c\r]+", text or ""))
    assert got == want


def test_every_shard_has_the_mixture(spark):
    sources = ["big"] * 700 + ["mid"] * 200 + [None] * 60 + [f"only-{i}" for i in range(40)]
    rows = [(i, f"text {i}", "en", s, "old") for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sharding.interleave_sources(docs, 24).collect()
    assert sorted(r.doc_id for r in got) == list(range(1000))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and {len(s) for s in slots.values()} == {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, size in [("big", 700), ("mid", 200), (None, 60)]:
        counts = Counter(r.shard for r in got if r.source == source)
        assert all(abs(counts[i] - size / 24) <= 4 for i in range(24))
    singles = Counter(r.shard for r in got if (r.source or "").startswith("only"))
    assert max(singles.values()) <= 8  # small sources are spread, too
    again = sharding.interleave_sources(docs.repartition(5), 24).collect()
    assert {r.doc_id: (r.shard, r.slot) for r in got} == {r.doc_id: (r.shard, r.slot) for r in again}


def test_shards_of_odd_rows_and_their_files(spark, scratch):
    rows = made_up_docs(4, 30)
    docs = spark.createDataFrame(rows, DOCS)
    assert sharding.interleave_sources(spark.createDataFrame([], DOCS), 3).count() == 0
    few = sharding.interleave_sources(docs.limit(2), 24).collect()
    assert len(few) == 2 and {r.slot for r in few} == {0}
    with pytest.raises(ValueError):
        sharding.interleave_sources(docs, 0)
    folder = os.path.join(scratch, "shards")
    sharding.write_shards(docs, folder, 4, files=2)
    read = spark.read.parquet(folder)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(key, read.select("doc_id", "text", "lang", "source").collect())) == sorted(key(r[:4]) for r in rows)
    assert {r["count"] for r in read.groupBy("shard").count().collect()} == {9}
    for part in range(4):
        slots = [r.slot for r in spark.read.parquet(f"{folder}/shard={part}").withColumn("_f", F.input_file_name()).orderBy("_f", F.monotonically_increasing_id()).collect()]
        assert slots == sorted(slots)


def negatives_by_hand(rows: list[tuple], every: int) -> list[tuple]:
    good = {}
    for i, label, vector in rows:
        if None in (i, label, vector) or not vector or any(x is None or not math.isfinite(x) for x in vector) or sum(x * x for x in vector) >= 2**62:
            continue
        good[i] = min(good.get(i, (label, vector)), (label, vector))
    out = []
    for anchor, (label, query) in good.items():
        if anchor % every:
            continue
        scores = sorted((-sum(int(x) * int(y) for x, y in zip(query, v)), i, other) for i, (other, v) in good.items() if i != anchor and len(v) == len(query))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale, block", [(100, 4096), (100, 60), (2_000_000, 200)])
def test_hard_negatives_equal_brute_force(spark, scale, block):
    pick = random.Random(scale + block)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    vector = lambda c: [float(round(scale * (x + pick.gauss(0, 0.3)))) for x in c]
    # clustered vectors, so that the tree has several levels, and thousands of units apart in length
    rows = [(i, i % 3, vector(centres[i % 12])) for i in range(700)]
    rows += [(700 + i, i % 3, rows[0][2]) for i in range(150)]  # copies: ties go to the smaller id
    rows += [(900, None, rows[0][2]), (901, 1, None), (902, 1, [1.0, None] * 3), (903, 1, [math.nan] * 6), (904, 1, [1e30] * 6), (905, 1, []), (None, 1, rows[0][2])]
    rows += [(910, 1, [1.0, 2.0]), (920, 2, [2.0, 2.0]), (930, 1, [3.0, 2.0]), (940, 1, [0.0, 0.0]), (950, 0, [0.0] * 6), rows[5], (20, 0, rows[1][2])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block, block_anchors=50)
    want = negatives_by_hand(rows, 10)
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0


def test_tree_passes_over_nodes_outside_the_window():
    source = np.random.default_rng(5)
    centres = source.normal(size=(40, 8)) * 1000
    rows = np.round(np.repeat(centres, 200, axis=0) + source.normal(size=(8000, 8)) * 20)
    tree = hard_negatives.CoverTree(np.arange(8000), np.zeros(8000, int), rows)
    seen = []
    every = lambda labels: seen.append(len(labels)) or np.ones(len(labels), bool)
    scores = (rows @ rows[0]).astype(int)
    (ids, best), = tree.search(0, rows[0], every, np.array([[-(1 << 62), 1 << 62]]), 5)
    order = np.lexsort((np.arange(8000), -scores))
    assert list(ids) == [i for i in order if i][:5] and list(best) == list(scores[ids])
    assert sum(seen) < 1000
