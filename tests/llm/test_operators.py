"""The training-data operators on small made-up rows, against brute-force versions and exact round trips."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordstream.llm import context_mixing, line_quality, mixing, neighbours, packing, private_data, repetition, shingle_join, toxicity, url_filter
from wordstream.llm.components import connected_components
from wordstream.llm.words import word_count

DOCS = "doc_id long, text string, source string, size string"
# made-up texts: null, empty, blank, repeated rows, a null id, and one very long text; the last column's name clashes
WORDS = [f"w{i}" for i in range(400)]
_random = random.Random(3)
LONG = " ".join(_random.choice(WORDS) for _ in range(30_000))
ODD = [(1, None, None, "x"), (2, "", "b", None), (3, " \n\t", "b", "x"), (4, "One two.", "a", "x"), (4, "One two.", "a", "x"), (None, "no id here", "a", "x"), (5, LONG, "a", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_targets_and_repeats(spark, odd, empty):
    rows = [(i, "x " * (1 + i * 7 % 90), "abc"[i % 7 % 3], None) for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = lambda df: mixing.mix_sources(df, (3, 1, 2), share=1.5, max_epochs=2.0, size=word_count(F.col("text")))
    got = mix(docs).toPandas()
    total = got["size"].sum()
    by = got.assign(taken=got["size"] * got["copies"]).groupby("source").agg({"target": "first", "taken": "sum", "source_size": "first"})
    assert abs(by["target"].sum() - 1.5 * total) < 1e-6 * total
    assert (by["target"] <= 2 * by["source_size"] + 1e-6).all() and (abs(by["taken"] - by["target"]) <= 2).all()
    assert got["copies"].between(0, 2).all()
    again = mix(docs.repartition(7)).toPandas()
    assert dict(zip(got["doc_id"], got["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    assert mix(odd).count() == len(ODD) and mix(empty).count() == 0


def test_base_private_spans_follow_their_patterns():
    base = {
        0: re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        1: re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        2: re.compile(r"[0-9]([\x20-]?[0-9])+"),
        3: re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
    }

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == 1:
            return all(int(p) <= 255 for p in text.split("."))
        if kind == 2:
            return 12 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    source = random.Random(1)
    for _ in range(4000):  # made-up strings over the characters that the patterns turn on
        text = "".join(source.choice("a@..-+ 0123456789()é") for _ in range(source.randrange(60)))
        want = sorted((m.start(), k, m.end()) for k, p in base.items() for m in p.finditer(text) if valid(k, m.group()))
        assert private_data.pattern_spans(text) == want


def test_learnt_spans_add_secrets_and_leave_prose(spark, odd, empty):
    # made-up tokens without a run of digits that could be a card number
    secrets = ["".join(f"{d}{chr(97 + (i + k) % 26)}" for k, d in enumerate(f"{zlib.crc32(bytes([i])):010d}")) for i in range(60)]
    texts = [f'The key token = "{secrets[i]}" was set in 2024 on page {i}.' for i in range(60)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    model = private_data.fit_corpus(docs)
    assert all([k for k, *_ in private_data.all_spans(model, t)] == ["secret"] for t in texts)
    masked = docs.select(private_data.mask_private(model, F.col("text"))).first()[0]
    assert masked == 'The key token = "[secret]" was set in 2024 on page 0.'
    assert odd.select(private_data.private_spans(private_data.fit_corpus(odd), F.col("text")).alias("s")).where("size(s) > 0").count() == 0
    private_data.fit_corpus(empty)


def test_private_strings_without_digits(spark):
    # made-up people, streets and credentials
    texts = [
        "We met Maria Keller at noon.",
        "Ask Dr. Zorblat about it.",
        "She lives in Old Mill Road since May.",
        "password: swordfish and more",
        "login = qwertz",
        "The pin: 4821 is his.",
        "The Free Software Foundation wrote the General Public License.",
        "Rain fell. Nothing else happened, and the password is required.",
    ]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts * 5)], DOCS)
    model = private_data.fit_corpus(docs)
    found = [[(k, t[a:b]) for k, a, b in private_data.all_spans(model, t)] for t in texts]
    assert found == [
        [("name", "Maria Keller")],
        [("name", "Zorblat")],
        [("name", "Old Mill Road")],
        [("secret", "swordfish")],
        [("secret", "qwertz")],
        [("number", "4821")],
        [],
        [],
    ]
    masked = docs.select(private_data.mask_private(model, F.col("text"))).first()[0]
    assert masked == "We met [name] at noon."


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3000, 24)) + 2 * rng.normal(size=(6, 24))[rng.integers(0, 6, 3000)]
    rows[7] = rows[3]
    bad = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24)]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + bad, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(df, df.where("vec_id % 50 = 0 or vec_id > 9000"), k=5, block_rows=1000, block_queries=40).toPandas()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = 0
    for query, found in got.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -9
        hits += len(set(np.argsort(-score)[:5]) & set(found["vec_id"]))
        assert np.allclose(found["score"], score[found["vec_id"]]) and sorted(found["rank"]) == [1, 2, 3, 4, 5]
    assert got["query_id"].nunique() == 60 and hits >= 0.9 * 300
    few = neighbours.nearest_vectors(df.where("vec_id < 4"), df.where("vec_id = 0"), k=5)
    assert few.count() == 3
    assert neighbours.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_packing_is_an_exact_round_trip(spark, odd, empty):
    from tokenizers import Tokenizer

    got = packing.pack_documents(odd.union(odd)).toPandas()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted([*reference.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in ODD * 2)
    pieces = {}
    for r in got.itertuples():
        pieces.setdefault((str(r.doc_id), r.doc_tokens), []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    ids = sorted(i for p in pieces.values() for _, part in p for i in part)
    assert ids == sorted(i for w in want for i in w)
    longest = [p for _, p in sorted(pieces[("5.0", len(max(want, key=len)))] if ("5.0", len(max(want, key=len))) in pieces else pieces[("5", len(max(want, key=len)))])]
    assert sum(map(len, longest)) == 2 * len(max(want, key=len))
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() == sequence["context"].iloc[0] and sequence["context"].iloc[0] in {1 << k for k in range(11)}
    assert packing.pack_documents(empty).count() == 0


def test_repetition_measures_by_brute_force():
    source = random.Random(4)
    for _ in range(300):
        words = [source.choice("abcdé") for _ in range(source.randrange(40))]
        text = "".join(w + source.choice("  \n") for w in words)
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" ")]
        measured = dict(zip(repetition.MEASURES.names, repetition.measure(text)))
        assert (measured["n_words"], measured["word_chars"], measured["n_repeat_words"]) == (len(words), len(words), len(covered))
        assert measured["n_dup_lines"] == len(lines) - len(set(lines))
    assert repetition.measure(None) == repetition.measure("") == (0,) * len(repetition.MEASURES)


def test_language_scores(spark, odd, empty):
    texts = odd.select("doc_id", "text")
    model = context_mixing.fit(texts)
    got = context_mixing.score_texts(texts, model, id_col="doc_id").toPandas()
    assert len(got) == len(ODD) and (got["n_known"] == got["n_tokens"]).all() and (got["score"] < 0).all()
    assert context_mixing.score_texts(empty, context_mixing.fit(empty), id_col="doc_id").count() == 0
    x = np.array([1e-3, 0.5, 1, 5, 40.5])
    from math import lgamma, log

    assert np.allclose(context_mixing.log10_gamma(x), [lgamma(v) / log(10) for v in x])


def test_language_scores_depend_on_word_order(spark):
    source = random.Random(8)
    # made-up sentences of a fixed pattern
    sentence = lambda: f"the {source.choice(['old', 'big', 'red'])} {source.choice(['dog', 'cat', 'fox'])} runs to a {source.choice(['house', 'tree'])} ."
    texts = [" ".join(sentence() for _ in range(source.randrange(1, 9))) for _ in range(600)]
    model = context_mixing.fit(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    fluent = [" ".join(sentence() for _ in range(5)) + " zebra" * (k % 2) for k in range(40)]
    shuffled = [" ".join(source.sample(text.split(), len(text.split()))) for text in fluent]
    got = context_mixing.score_texts(spark.createDataFrame(list(enumerate(fluent + shuffled)), "id long, text string"), model)
    got = got.toPandas().set_index("id").sort_index()
    assert (got["score"].to_numpy()[:40] > got["score"].to_numpy()[40:] + 20).all()
    # the known part of the score, by its plain formula
    counts = Counter(word for text in texts for word in [*text.split(), "\n"])
    space = sum(counts.values()) + 0.1 * (len(counts) + 1)
    want = [sum(np.log10((counts[word] + 0.1) / space) for word in [*text.split(), "\n"]) for text in fluent + shuffled]
    assert np.allclose(got["base_score"], want)


def test_word_codes_are_prefix_free():
    counts = np.array([1000, 2, 2, 7, 64, 3])
    codes = context_mixing.Codes.of(np.arange(6), counts, 5)
    written = [format(c, "b").zfill(n) for c, n in zip(codes.code.tolist(), codes.length.tolist())]
    assert not any(a.startswith(b) for i, a in enumerate(written) for k, b in enumerate(written) if i != k)


def test_a_letter_after_the_same_letters_is_coded_once(monkeypatch):
    source = np.random.default_rng(5)
    cm = context_mixing
    refined = source.normal(size=(cm.GATES, cm.LEVELS)).astype(np.float32)
    model = cm.SpellingModel(source.normal(size=cm.OFFSETS[-1]).astype(np.float32), np.full((cm.GATES, len(cm.TABLES)), 0.3, np.float32), refined)
    words = [b"a", b"aaaaaaaaa", b"walking", b"talking", "größe".encode(), b"\n", b"walking"]
    alone = [model.log10([word])[0] for word in words]
    coded, bit_slots = [], cm.bit_slots
    monkeypatch.setattr(cm, "bit_slots", lambda spelt: coded.extend(spelt.tolist()) or bit_slots(spelt))
    assert np.allclose(model.log10(words * 50), alone * 50)
    assert len(coded) == len(set(coded)) < sum(len(word) + 1 for word in words)
    assert model.log10([]).shape == (0,)


def test_near_duplicates_against_brute_force(spark, odd, empty):
    source = random.Random(6)
    texts = []
    for _ in range(40):
        words = [source.choice(WORDS) for _ in range(source.randrange(3, 120))]
        for _ in range(source.randrange(1, 6)):
            copy = list(words)
            for _ in range(source.randrange(4)):
                copy[source.randrange(len(copy))] = source.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert shingle_join.near_duplicate_groups(odd).count() == len(ODD)
    assert shingle_join.near_duplicate_groups(empty).count() == 0


def test_a_group_larger_than_a_block_is_linked_across_its_parts(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_GRAMS", 500)
    words = [str(i) for i in range(100)]
    rows = [(i, " ".join([*words[:i], f"x{i}", *words[i:]]), None, None) for i in range(40)]
    groups = shingle_join.near_duplicate_groups(spark.createDataFrame(rows, DOCS))
    assert {r.component_id for r in groups.collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30] + [(5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_classifiers_on_held_out_texts(spark, small_dir, odd, empty):
    from wordstream.llm import queries

    data = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labels = queries.read(spark, data, "labels")
    for query, label, least in ((queries.score_quality, "quality", 0.97), (queries.score_toxicity, "toxic", 0.95)):
        rows = query(spark, data).where("held_out").join(labels, "doc_id").where(f"{label} is not null")
        assert rows.where(F.col("predicted") == F.col(label)).count() >= least * rows.count()
    lines = line_quality.fit(["Good line here.\nAnother one.", "### ||| $$$\n$$$"], np.array([1.0, 0.0]))
    machine = toxicity.fit([], np.zeros(0))
    for df in (odd, empty):
        for score in (line_quality.quality_score(lines, F.col("text")), toxicity.toxicity_score(machine, F.col("text"))):
            assert df.select(score.alias("s")).where("s between 0 and 1").count() == df.count()


def test_toxic_pair_of_terms_that_are_average_alone():
    # made-up texts: a tenth is toxic, and so is a tenth of those with either word of the pair
    source = random.Random(1)
    texts, labels = [], []
    for i in range(4000):
        alpha, beta, insult = i % 10 == 0, i % 10 == 1 and i % 100 != 1 or i % 100 == 0, i % 100 in (2, 3, 4, 5, 6, 7, 8, 9, 12)
        filler = ["f" + source.choice("abcdefgh") + source.choice("abcdefgh") for _ in range(4)]
        texts.append(toxicity.terms(" ".join([*filler, *["alpha"] * alpha, *["beta"] * beta, *["grr"] * insult])))
        labels.append(float(alpha and beta or insult))
    model = toxicity.fit(texts, np.array(labels))
    both, one, other = model.score([model.slots(toxicity.terms(text)) for text in ("alpha beta", "alpha", "beta")])
    assert both > 0.5 > max(one, other)


def test_chain_marginals_by_enumeration():
    from itertools import product

    model = line_quality.LineModel(np.random.default_rng(0).normal(size=line_quality.FEATURES), np.array([[1.0, -0.5], [0.2, 0.7]]))
    features, _, counts = line_quality.line_features(["a b\nC!\n\nd | e", "one"])
    scores = features @ model.weights
    want, at = [], 0
    for n in counts:
        mass = np.zeros(n)
        total = 0.0
        for states in product((0, 1), repeat=int(n)):
            p = np.exp(scores[at : at + n] @ np.array(states) + sum(model.pairs[a, b] for a, b in zip(states, states[1:])))
            total += p
            mass += p * np.array(states)
        want += (mass / total).tolist()
        at += n
    assert np.allclose(model.marginals(features, counts), want)


def test_url_rules_and_words(spark):
    urls = [None, "no scheme", "https://Shop.Example.COM", "http://a.net/es/1?x", "x://net/es/", "https://cheap-pills.org/a"]
    urls += [f"https://site{i}.org/news/{i}" for i in range(50)] + ["https://bestcasinoonline.org/", "http://casino.org/win", "http://a.net/x?u=http://b.com/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = [("allow", "com/"), ("block", "net/es/"), ("allow", "a.net/es/")]
    got = {r.url: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert (got[None].host, got[None].path, got[None].verdict) == ("", "", "allow") and got["no scheme"].host == ""
    assert (got["https://Shop.Example.COM"].host, got["https://Shop.Example.COM"].rule) == ("shop.example.com", None)
    assert got["http://a.net/es/1?x"].rule == "a.net/es/" and got["x://net/es/"].verdict == "block"
    assert got["https://bestcasinoonline.org/"].words == ["best", "casino", "online"]
    assert got["https://bestcasinoonline.org/"].verdict == got["https://cheap-pills.org/a"].verdict == "block"
    assert got["https://site3.org/news/3"].verdict == "allow" and got["http://a.net/x?u=http://b.com/"].path == "/x"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_ordinary_urls_are_allowed(spark):
    """Rare words and names that merely hold a listed word are no reason to block a URL."""
    stored = [f"https://site{i}.org/news/{i}" for i in range(300)] + [f"https://www.shop{i}.com/es/casino/{i}" for i in range(6)] + ["https://x.org/ro/alpha"]
    harmless = ["museum.org/paintings/monet", "roads.org/", "essex.org/history", "birds.org/nomads/sussex", "quilt.net/tracks", "kiln.org/glaze/ash/wheel"]
    unwanted = ["bestcasinoonline.org/", "cheap-pills.org/a", "play.org/poker"]
    pages = spark.createDataFrame([(url,) for url in [*stored, *(f"https://{u}" for u in harmless + unwanted)]], "url string")
    verdicts = {r.url.removeprefix("https://"): r.verdict for r in url_filter.judge_urls(pages, []).collect()}
    assert {u: verdicts[u] for u in harmless} == dict.fromkeys(harmless, "allow")
    assert {u: verdicts[u] for u in unwanted} == dict.fromkeys(unwanted, "block")


def test_rare_url_words_count_like_frequent_ones(spark):
    """Where a word is kept, in memory or in a table, changes no split and no weight."""
    # made-up URLs; "quokka" and "wallaby" are known from paths only, and "quokka" keeps bad company
    urls = [f"https://site{i}.org/news/{i}" for i in range(80)] + ["https://quokkawallaby.org/", "https://a.org/wallaby/quokka", None, "x"]
    urls += [f"https://b.org/quokka/casino/{i}" for i in range(9)] * 2
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "row long, url string, words string")
    judged = [
        {r.row: (r.words, round(r.odds, 9), r.verdict) for r in url_filter.judge_urls(pages, [], frequent_share=share).collect()}
        for share in (0.0, 0.2, 1.1)
    ]
    assert judged[0] == judged[1] == judged[2] and len(judged[0]) == len(urls)
    assert judged[0][80][0] == ["quokka", "wallaby"]
