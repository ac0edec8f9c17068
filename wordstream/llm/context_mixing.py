"""Language-model scores by logistic context mixing.

A text is coded word by word, and a word by yes-or-no decisions along its binary
code, which is shorter for more frequent words.  Several predictors know how often
each decision was a yes: in all texts, and after the same one, two or three words.
A mixer adds their log odds with weights that depend on the place in the code and on
whether the longer contexts tell something, and a table of what such predictions
turned out to mean refines the result.  The product over a word's decisions is its
probability after the words before it.

Words too rare for a code of their own share one.  After it, their share among such
words is weighed against the probability of their spelling, which a second set of
predictors and a mixer give letter by letter; so words that training has not seen
have a probability too.  Within a text the model adapts: after ``t`` tokens, the
text's own words so far count with weight ``t / (t + ADAPT)``.

Work is divided like this: one aggregation counts the words of all training texts.
Each task then codes its training texts in order, predicting every decision from what
it has seen before, which fits the mixer, and counts decisions by context.  The
counts and fits of all tasks are added up.  Tables of contexts grow with the training
texts up to ``CONTEXT_BITS``; beyond that, contexts share places, and places that hold
no more than the usual mixture count as unknown.  Codes and predictors go to every
task; rare words are joined with their counts by shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from wordstream.llm.staging import stage

#: bits of the table of each context length, from one letter up
TABLES = (12, 15, 17, 18)
OFFSETS = np.concatenate(([0], np.cumsum([1 << bits for bits in TABLES])))
#: a word has a code of its own if it comes twice and makes up this share of the training tokens: at most a million words
FREQUENT_SHARE = 1e-6
#: distinct words that one task fits a mixer on, and characters handled at once
MIXER_WORDS, CHUNK = 100_000, 2_000_000
#: contexts of up to this many words before; at most 2 ** CONTEXT_BITS places for each length, added up by SLICE counts
ORDERS, CONTEXT_BITS, SLICE = 3, 20, 1 << 14
#: the end of a text is a token that no word equals
END = b"\n"
GATES, LEVELS = 32, 24
#: zeros and ones that every context is taken to have seen
PRIOR = 0.3
#: tokens of a text after which its own words weigh as much as the corpus
ADAPT = 1200


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def log10_gamma(x: np.ndarray) -> np.ndarray:
    """Log10 of the gamma function for positive numbers, by Stirling's series from 8 upwards."""
    x = np.asarray(x, float)
    low = np.prod([x + k for k in range(8)], axis=0)
    z = x + 8
    series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return (series - np.log(low)) / np.log(10)


def letters_after(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every letter, the index of its word, and one number made of the letter (lowest byte) and those before it.

    A word ends with a space, which is coded like a letter; spaces also stand for what is before the word.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    letters = np.frombuffer((b" ".join(words) + b" ")[: sizes.sum()], np.uint8)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spelt = letters.astype(np.uint64)
    for back in range(1, len(TABLES) + 1):
        before = np.full(len(letters), 32, np.uint64)
        before[back:] = np.where(place[back:] >= back, letters[:-back], 32)
        spelt |= before << np.uint64(8 * back)
    return np.repeat(np.arange(len(words)), sizes), spelt


def bit_slots(spelt: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits of a letter: slots by context length, gate and bit, over letters from ``letters_after``."""
    letters = spelt & np.uint64(255)
    place = sum((spelt >> np.uint64(8 * back) & np.uint64(255) != 32).astype(np.int64) for back in (1, 2, 3))
    masks = [np.uint64((1 << 8 * back + 8) - 256) for back in range(1, len(TABLES) + 1)]
    contexts = [(spelt & mask) * np.uint64(0x9E3779B97F4A7C15) for mask in masks]
    for depth in range(8):
        node = (1 << depth) | (letters >> np.uint64(8 - depth))
        slots = [
            (((c + node) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64) + at
            for c, bits, at in zip(contexts, TABLES, OFFSETS)
        ]
        yield np.stack(slots), depth * 4 + place, (letters >> np.uint64(7 - depth) & np.uint64(1)).astype(np.uint8)


@dataclass
class SpellingModel:
    """Log odds of a 1 by slot; mixer weights by gate; refined log odds by gate and level."""

    odds: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    @staticmethod
    def level(mixed: np.ndarray) -> np.ndarray:
        return np.clip(mixed + LEVELS / 2, 0, LEVELS - 1).astype(np.int64)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word's spelling; a letter after the same letters is looked up once."""
        word, spelt = letters_after(words)
        found = pa.array(spelt).dictionary_encode()
        distinct, cost = found.dictionary.to_numpy(), np.zeros(len(found.dictionary), np.float32)
        for at in range(0, len(distinct), 40_000):
            some = slice(at, at + 40_000)
            for slots, gate, bit in bit_slots(distinct[some]):
                mixed = np.zeros(len(gate), np.float32)
                for k, row in enumerate(slots):
                    mixed += self.weights[:, k].take(gate) * self.odds.take(row)
                mixed = 0.5 * (mixed + self.refined.ravel().take(gate * LEVELS + self.level(mixed)))
                cost[some] += np.log(1 + np.exp(np.minimum(np.where(bit, -mixed, mixed), 80)))
        return -np.bincount(word, cost[found.indices.to_numpy()], len(words)) / np.log(10)


def refine(hits: np.ndarray) -> np.ndarray:
    """Log odds of a 1 at each level of mixed log odds; levels that never came keep their own."""
    one = 1 / (1 + np.exp(-(np.arange(LEVELS) + 0.5 - LEVELS / 2)))
    return np.log((hits[..., 1] + 2 * one) / (hits[..., 0] + 2 * (1 - one))).astype(np.float32)


def learn_mixer(words: list[bytes], bits: np.ndarray, rate: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Weights by gate, and how often each mixed level was followed by a 0 or 1, from one online pass over ``words``.

    ``bits`` counts the zeros and ones after each context.  A word is predicted
    without its own share of them, as if it was new.
    """
    weights = np.full((GATES, len(TABLES)), 0.3)
    hits = np.zeros((GATES, LEVELS, 2))
    seen_zeros, seen_ones = np.ascontiguousarray(bits.T)
    for at in range(0, len(words), 256):
        for slots, gate, bit in bit_slots(letters_after(words[at : at + 256])[1]):
            ones = np.maximum(seen_ones.take(slots) - bit, 0)
            zeros = np.maximum(seen_zeros.take(slots) - (1 - bit), 0)
            inputs = np.log((ones + PRIOR) / (zeros + PRIOR))
            mixed = (weights[gate].T * inputs).sum(axis=0)
            hits += np.bincount((gate * LEVELS + SpellingModel.level(mixed)) * 2 + bit, minlength=hits.size).reshape(hits.shape)
            error = bit - 1 / (1 + np.exp(-np.clip(mixed, -30, 30)))
            seen = np.maximum(np.bincount(gate, minlength=GATES), 1)
            for k, row in enumerate(inputs):
                weights[:, k] += rate * np.bincount(gate, error * row, GATES) / np.sqrt(seen)
    return weights, hits


@dataclass
class Codes:
    """Keys of frequent words in order, with their counts and binary codes; the last code is that of all other words."""

    keys: np.ndarray
    counts: np.ndarray
    code: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, others: float) -> Codes:
        """Prefix codes at most one bit longer than the words' shares ask for."""
        n = np.append(counts, others).astype(float)
        length = np.ceil(np.log2(n.sum() / n) - 1e-9).astype(np.int64)
        order = np.argsort(length, kind="stable")
        size = np.left_shift(1, length.max() - length[order])
        code = np.empty_like(length)
        code[order] = (np.cumsum(size) - size) // size
        return cls(keys, np.append(counts, 0).astype(np.int64), code, length)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, which is the last for other words."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))

    def odds(self, others: float) -> np.ndarray:
        """Log odds of a 1 at each node of the code, without context."""
        counts = np.append(self.counts[:-1], others)
        seen = np.zeros((2, 1 << int(self.length.max())))
        for depth in range(int(self.length.max())):
            some = self.length > depth
            rest = self.length[some] - depth
            node, bit = self.code[some] >> rest | 1 << depth, self.code[some] >> (rest - 1) & 1
            np.add.at(seen, (bit, node), counts[some])
        return np.log((seen[1] + PRIOR) / (seen[0] + PRIOR)).astype(np.float32)


class _Index(dict):
    """Numbers words in the order of their first lookup."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Reader:
    """Numbers the words of texts, and keeps the key and the place among the codes of each."""

    def __init__(self, codes: Codes):
        self.codes = codes
        self.clear()

    def clear(self) -> None:
        self.index, self.keys, self.place = _Index(), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Word numbers of all tokens, tokens of each text, and the words not met before."""
        if len(self.index) > 400_000:
            self.clear()
        index, old = self.index, len(self.index)
        words = [[*text.split(), END] for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        token = np.fromiter(map(index.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
        fresh = list(islice(index, old, None))
        keys = hashes(fresh)
        self.keys, self.place = np.concatenate([self.keys, keys]), np.concatenate([self.place, self.codes.find(keys)])
        return token, sizes, fresh


def word_bits(codes: Codes, place: np.ndarray, keys: np.ndarray, position: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each depth of the code: tokens that reach it, their nodes, places by context length, and bits.

    ``position`` counts the tokens before each in its text; contexts end where the text begins.
    """
    length = codes.length[place].astype(np.int8)
    order = np.argsort(-length, kind="stable")
    length, code = length[order].astype(np.int64), codes.code[place[order]]
    context, contexts = np.zeros(len(keys), np.uint64), np.empty((ORDERS, len(keys)), np.uint64)
    for back in range(1, ORDERS + 1):
        before = np.zeros(len(keys), np.uint64)
        before[back:] = np.where(position[back:] >= back, keys[:-back].view(np.uint64), 0)
        context = ((context ^ (context >> np.uint64(31))) + before + np.uint64(back)) * np.uint64(0x9E3779B97F4A7C15)
        contexts[back - 1] = context[order]
    for depth in range(int(length.max(initial=0))):
        n = np.searchsorted(-length, -depth)
        rest = length[:n] - depth
        node = code[:n] >> rest | 1 << depth
        slots = (contexts[:, :n] + node.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)
        yield order[:n], node, slots.view(np.int64), code[:n] >> (rest - 1) & 1


def context_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of a 1 by context length and place, from counts of zeros and ones.

    Where most places are taken, contexts share them; what a place usually holds then says nothing.
    """
    usual = np.median(counts[:, ::16].sum(axis=2), axis=1)[:, None]
    return np.log((counts[..., 1] + (PRIOR + usual)) / (counts[..., 0] + (PRIOR + usual))).astype(np.float32)


@dataclass
class WordModel:
    """Log odds of a 1 by node, and by context and node; mixer weights by depth; refined log odds by depth and level."""

    nodes: np.ndarray
    odds: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def inputs(self, node: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """The predictors' log odds, and again where two words of context tell something, else 0."""
        x = np.empty((2 * ORDERS + 2, len(node)), np.float32)
        x[0] = self.nodes[node]
        for k, row in enumerate(slots):
            np.take(self.odds[k], row, out=x[k + 1], mode="clip")
        np.multiply(x[: ORDERS + 1], np.abs(x[2]) > 1, out=x[ORDERS + 1 :])
        return x

    def log(self, codes: Codes, place: np.ndarray, keys: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Natural log probability of each token's code after the words before it."""
        total = np.zeros(len(place), np.float32)
        bits = self.odds.shape[1].bit_length() - 1
        for depth, (token, node, slots, bit) in enumerate(word_bits(codes, place, keys, position, bits)):
            mixed = self.weights[depth] @ self.inputs(node, slots)
            mixed = 0.5 * (mixed + self.refined[depth][SpellingModel.level(mixed)])
            total[token] -= np.log(1 + np.exp(np.minimum(np.where(bit, -mixed, mixed), 80)))
        return total


@dataclass
class LanguageModel:
    counts: DataFrame
    tokens: int
    distinct: int
    rare_tokens: int
    new_share: float
    codes: Codes
    words: WordModel
    spelling: SpellingModel


def least_count(tokens: int) -> float:
    """How often a word must come to have a code of its own."""
    return max(2.0, tokens * FREQUENT_SHARE)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's texts have each word."""
    counted: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        words, n = list(counted), list(counted.values())
        counted.clear()
        return pa.record_batch([hashes(words), pa.array(words, pa.binary()), pa.array(n, pa.int64())], names=["key", "word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counted.update((text.as_py() or "").encode().lower().split())
            counted[END] += 1
            if len(counted) > 300_000:
                yield flush()
    yield flush()


def _context_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a 0 or 1 follows each context in a task's distinct words."""
    bits = np.zeros(2 * OFFSETS[-1], np.int64)
    for batch in batches:
        for slots, _, bit in bit_slots(letters_after(batch.column(0).to_pylist())[1]):
            bits += np.bincount((2 * slots + bit).ravel(), minlength=len(bits))
    used = np.flatnonzero(bits)
    yield pa.record_batch([used, bits[used]], names=["place", "n"])


def fit_spelling(words: DataFrame, distinct: int) -> SpellingModel:
    """Predictors and mixer from all rows of ``words`` (key, word), which has each word once.

    Groups of about ``MIXER_WORDS`` words fit a mixer each, and the results are
    averaged.  The driver gets the tables, whose size is fixed.
    """
    places = StructType([StructField("place", LongType()), StructField("n", LongType())])
    table = words.select("word").mapInArrow(_context_bits, places).groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    bits = np.zeros(2 * OFFSETS[-1], np.float32)
    bits[table["place"].to_numpy()] = table["n"].to_numpy()
    bits = bits.reshape(-1, 2)

    def learn(group: pa.Table) -> pa.Table:
        weights, hits = learn_mixer(group.sort_by("key")["word"].to_pylist(), bits)
        values = np.concatenate([weights.ravel(), hits.ravel()])
        return pa.table({"place": np.arange(len(values)), "value": values})

    group = F.pmod(F.xxhash64("key"), F.lit(max(1, round(distinct / MIXER_WORDS)))).alias("group")
    parts = words.select("key", "word", group).groupBy("group").applyInArrow(learn, "place long, value double")
    learnt = parts.groupBy("place").agg(F.avg("value").alias("mean")).toArrow().sort_by("place")["mean"].to_numpy()
    size = GATES * len(TABLES)
    weights = learnt[:size].reshape(GATES, -1) if len(learnt) else np.full((GATES, len(TABLES)), 0.3)
    hits = learnt[size:].reshape(GATES, LEVELS, 2) if len(learnt) else np.zeros((GATES, LEVELS, 2))
    odds = np.log((bits[:, 1] + PRIOR) / (bits[:, 0] + PRIOR))
    return SpellingModel(odds.astype(np.float32), weights.astype(np.float32), refine(hits))


def _positions(sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _add_arrays(group: pa.Table) -> pa.Table:
    total = np.zeros(len(group["data"][0].as_py()) // 4, np.float32)
    for data in group["data"]:
        total += np.frombuffer(data.as_buffer(), np.float32)
    return pa.table({"part": group["part"][:1], "data": pa.array([total.tobytes()], pa.binary())})


def fit_words(texts: DataFrame, codes: Codes, others: float, tokens: int) -> WordModel:
    """Context counts and mixer from all rows of ``texts``, whose only column is the text.

    Every task fits the mixer by online Newton steps.  Its weights enter the common ones by the information behind them.
    """
    bits = int(np.clip(np.ceil(np.log2(max(tokens, 1) * 8)), 12, CONTEXT_BITS))
    nodes, depths, width = codes.odds(others), int(codes.length.max()), 2 * ORDERS + 2
    # until texts tell more, words alone count in full and contexts a little
    first = np.where(np.arange(width) == 0, 1.0, np.where(np.arange(width) <= ORDERS, 0.3, 0.0))
    start = 10 * np.eye(width)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = Reader(codes), np.zeros((ORDERS, 1 << bits, 2), np.int32)
        flat = counts.reshape(-1)
        weights, known = np.tile(first, (depths, 1)), np.tile(start, (depths, 1, 1))
        hits = np.zeros((depths, 2 * LEVELS))
        held, size, enough = [], 0, 4000

        def take() -> None:
            token, sizes, _ = reader.read(held)
            model = WordModel(nodes, context_odds(counts), weights, hits)
            found, seen = word_bits(codes, reader.place[token], reader.keys[token], _positions(sizes), bits), []
            for depth, (_, node, slots, bit) in enumerate(found):
                x = model.inputs(node, slots)
                mixed = weights[depth].astype(np.float32) @ x
                hits[depth] += np.bincount(2 * SpellingModel.level(mixed) + bit, minlength=2 * LEVELS)
                one = 1 / (1 + np.exp(-np.clip(mixed, -30, 30)))
                known[depth] += (x * (one * (1 - one))) @ x.T
                weights[depth] += np.linalg.solve(known[depth], x @ (bit - one).astype(np.float32))
                seen.append(2 * slots + bit)
            for k in range(ORDERS if seen else 0):
                counts[k] += np.bincount(np.concatenate([some[k] for some in seen]), minlength=2 << bits).reshape(-1, 2)

        for batch in batches:
            for text in batch.column(0):
                held.append((text.as_py() or "").encode().lower())
                size += len(held[-1])
                if size >= enough:
                    take()
                    held, size, enough = [], 0, min(2 * enough, CHUNK)
        if held:
            take()
        fits = np.concatenate([known.ravel(), np.einsum("dij,dj->di", known, weights).ravel(), hits.ravel()])
        yield pa.record_batch([pa.array([-1]), pa.array([fits.astype(np.float32).tobytes()], pa.binary())], names=["part", "data"])
        for part in range(0, len(flat), SLICE):
            if flat[part : part + SLICE].any():
                data = flat[part : part + SLICE].astype(np.float32).tobytes()
                yield pa.record_batch([pa.array([part]), pa.array([data], pa.binary())], names=["part", "data"])

    schema = StructType([StructField("part", LongType()), StructField("data", BinaryType())])
    added = texts.mapInArrow(learn, schema).groupBy("part").applyInArrow(_add_arrays, schema).toArrow()
    counts, fits = np.zeros(ORDERS * 2 << bits, np.float32), np.zeros(depths * (width * width + width + 2 * LEVELS))
    for part, data in zip(added["part"].to_pylist(), added["data"]):
        values = np.frombuffer(data.as_buffer(), np.float32)
        if part < 0:
            fits = values.astype(float)
        else:
            counts[part : part + len(values)] = values
    known, moved, hits = np.split(fits, np.cumsum([depths * width * width, depths * width]))
    known = known.reshape(depths, width, width) + 1e-3 * start
    weights = np.linalg.solve(known, (moved.reshape(depths, width) + 1e-3 * start @ first)[..., None])[..., 0]
    return WordModel(nodes, context_odds(counts.reshape(ORDERS, -1, 2)), weights.astype(np.float32), refine(hits.reshape(depths, LEVELS, 2)))


def fit(texts: DataFrame, *, text_col: str = "text") -> LanguageModel:
    """Word counts, predictors and mixers from all rows of ``texts``."""
    schema = StructType([StructField("key", LongType()), StructField("word", BinaryType()), StructField("n", LongType())])
    words = stage(texts.select(text_col).mapInArrow(_tally, schema).groupBy("key", "word").agg(F.sum("n").alias("n")), "words")
    tokens, distinct, once = words.agg(F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("long"))).first()
    tokens, once = tokens or 0, once or 0
    top = words.where(F.col("n") >= least_count(tokens)).select("key", "n").toArrow().sort_by("key")
    keys, counts = top["key"].to_numpy(), top["n"].to_numpy()
    rare = tokens - int(counts.sum())
    # words seen once tell how many of the rare words to come are new
    new_share = min(0.9, max(1e-4, (once + 1) / (rare + 2)))
    codes = Codes.of(keys, counts, rare + 1)
    word_model = fit_words(texts.select(text_col), codes, rare + 1, tokens)
    spelling = fit_spelling(words.select("key", "word"), distinct)
    return LanguageModel(words.select("key", "n"), tokens, distinct, rare, new_share, codes, word_model, spelling)


def score_texts(texts: DataFrame, model: LanguageModel, *, id_col: str = "id", text_col: str = "text", smoothing: float = 0.1) -> DataFrame:
    """``(row, id, n_tokens, n_known, base_score, score, bits_per_byte)`` for each row of ``texts``.

    ``base_score`` adds the smoothed log10 share of each token; ``score`` is the
    mixed model's log10 probability.  A null text is an empty one, whose only
    token is its end.  Repeated rows are scored separately; an empty table gives
    an empty result.
    """
    codes, word_model, spelling = model.codes, model.words, model.spelling
    rare_tokens, new = max(model.rare_tokens, 1), model.new_share
    space = model.tokens + smoothing * (model.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 33
        reader, spelt = Reader(codes), np.zeros(0)

        def chunk(ids: list, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal next_row, spelt
            token, sizes, fresh = reader.read(texts)
            unknown = np.flatnonzero(reader.place[len(reader.place) - len(fresh) :] == len(codes.keys))
            new_spelt = np.zeros(len(fresh))
            new_spelt[unknown] = spelling.log10([fresh[i] for i in unknown])
            spelt = np.concatenate([spelt[: len(reader.place) - len(fresh)], new_spelt])

            text, place, position = np.repeat(np.arange(len(sizes)), sizes), reader.place[token], _positions(sizes)
            mixed = np.exp(word_model.log(codes, place, reader.keys[token], position).astype(float))
            # each word's earlier occurrences in its text
            order = np.sort((text * len(reader.place) + token) * len(token) + np.arange(len(token)))
            pair, at = np.divmod(order, len(token))
            first = np.flatnonzero(np.diff(pair, prepend=-1))
            n = np.diff(first, append=len(pair))
            earlier = np.empty(len(token), np.int64)
            earlier[at] = np.arange(len(pair)) - np.repeat(first, n)
            often = place < len(codes.keys)
            # a rare word's share is so small that it only counts where the word is new to the text
            share = np.where(often | (earlier == 0), ADAPT * np.maximum(mixed, 1e-280), 0)

            c = codes.counts[place]
            rows = next_row + np.arange(len(sizes))
            next_row += len(sizes)
            total = lambda value: np.bincount(text, value, len(sizes))
            own = {
                "key": rows,
                "row": rows,
                "n": sizes,
                "spelt": total(np.log10(earlier + share)) - log10_gamma(sizes + ADAPT) + log10_gamma(ADAPT),
                "other": total(np.where(often, np.log10((c + smoothing) / space), 0)),
                "known": total(often).astype(np.int64),
                "id": pa.array(ids, pa.int64()),
                "bytes": np.fromiter(map(len, texts), np.int64, len(texts)),
            }
            row, word = np.divmod(pair[first], len(reader.place))
            rest = reader.place[word] == len(codes.keys)
            none = pa.nulls(int(rest.sum()), pa.int64())
            word = word[rest]
            rare = {"key": reader.keys[word], "row": rows[row[rest]], "n": n[rest], "spelt": spelt[word], "other": np.zeros(len(word))}
            yield pa.record_batch(list(map(pa.array, own.values())), names=list(own))
            yield pa.record_batch([*map(pa.array, rare.values()), none, none, none], names=list(own))

        for batch in batches:
            ids, held, size = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                held.append((text.as_py() or "").encode().lower())
                size += len(held[-1])
                if size >= CHUNK:
                    yield from chunk(ids, held)
                    ids, held, size = [], [], 0
            if ids:
                yield from chunk(ids, held)

    kinds = {"spelt": DoubleType(), "other": DoubleType()}
    names = ("key", "row", "n", "spelt", "other", "known", "id", "bytes")
    parts = texts.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, StructType([StructField(x, kinds.get(x, LongType())) for x in names]))
    counts = model.counts.where(F.col("n") < least_count(model.tokens)).select("key", F.col("n").alias("c"))
    own, c = F.col("bytes").isNotNull(), F.coalesce("c", F.lit(0))
    # the text's own row has the probability that a rare word comes; this is which one
    share: Column = F.greatest((1 - new) * c / rare_tokens + new * F.pow(F.lit(10.0), F.col("spelt")), F.lit(1e-280))
    joined = parts.join(counts, "key", "left").select(
        "row",
        "id",
        "bytes",
        F.when(own, F.col("n")).alias("n_tokens"),
        F.when(own, F.col("known")).when(c > 0, F.col("n")).otherwise(0).alias("n_known"),
        F.when(own, F.col("other")).otherwise(F.col("n") * F.log10((c + smoothing) / F.lit(space))).alias("base_score"),
        F.when(own, F.col("spelt")).otherwise(F.log10(share)).alias("score"),
    )
    scored = joined.groupBy("row").agg(
        F.max("id").alias("id"), F.max("bytes").alias("bytes"), *[F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base_score", "score")]
    )
    bits = -F.col("score") * float(np.log2(10)) / F.greatest(F.col("bytes"), F.lit(1))
    return scored.withColumn("bits_per_byte", bits).drop("bytes")
