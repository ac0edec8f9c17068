"""Phrases whose words occur together more often than chance, from partitioned suffix subtrees.

Counting every phrase of up to a few words needs the suffix tree of the corpus cut
off at that depth, which fits into no single memory.  It is cut into subtrees by
word prefixes.  A prefix with more suffixes than a subtree may hold is lengthened
by a word until it is small enough or as long as a phrase; prefixes are then
grouped so that a group fills about one memory budget.  Each group's subtrees are
built alone from its suffixes, as a sorted array in which a node is a run of
leaves, and the leaf totals of a run are the count of the node's phrase.  Prefixes
that were lengthened lie above all subtrees; their counts are known by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordstream.llm.staging import stage

#: bytes of text that a task cuts into words at a time
SLICE_BYTES = 4 << 20
#: parts of a language's phrases that are ranked alone first
PARTS = 64
LETTER, SPACE, BREAK = 0, 1, 2


def byte_classes() -> tuple[np.ndarray, np.ndarray]:
    """For every byte whether it is part of a word, a space or the end of a piece, and its lower-case form."""
    kind, lower = np.zeros(256, np.uint8), np.arange(256, dtype=np.uint8)
    kind[list(b" \t")] = SPACE
    kind[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
    lower[65:91] += 32
    return kind, lower


KIND, LOWER = byte_classes()


def words_of(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-cased words of all texts, the number of each word's text, and a number for its piece."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    kind = KIND[data]
    inside = kind == LETTER
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opening = ends[:-1][ends[:-1] < len(data)]
    first[opening] = inside[opening]
    starts = np.flatnonzero(first)
    text = np.searchsorted(ends, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(kind == BREAK), starts) + text
    # without the bytes between them, words lie end to end
    gaps = np.searchsorted(np.flatnonzero(~inside), starts)
    letters = LOWER[data[inside]]
    offsets = np.append(starts - gaps, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return words, text, piece


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts rows by ``keys``, whole numbers, and where in it each run of equal rows starts."""
    if not len(keys[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    packed, room = [], 1 << 62
    for key in keys:
        low, span = int(key.min()), int(key.max()) - int(key.min()) + 1
        key = key.astype(np.int64) - low
        # keys share a number as long as all their values fit into it
        if room * span < 1 << 62:
            packed[-1] = packed[-1] * span + key
        else:
            packed.append(key)
            room = 1
        room *= span
    order = np.argsort(packed[0]) if len(packed) == 1 else np.lexsort(packed[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in packed:
        new[1:] |= np.diff(key[order]) != 0
    return order, np.flatnonzero(new)


class Suffixes:
    """Distinct suffixes of some texts' pieces, cut off after ``depth`` words, in the order of a tree's leaves.

    A phrase is spelled with spaces between its words, a line feed and its language,
    neither of which occurs in words.
    """

    def __init__(self, langs: pa.Array, texts: pa.Array, depth: int):
        words, text, piece = words_of(texts)
        self.langs, coded = langs.dictionary_encode(), words.dictionary_encode()
        self.words, code = coded.dictionary.cast(pa.string()), coded.indices.to_numpy(zero_copy_only=False)
        columns = [self.langs.indices.to_numpy(zero_copy_only=False)[text], code]
        for ahead in range(1, depth):
            follows = np.full(len(code), -1, code.dtype)
            here = np.flatnonzero(piece[ahead:] == piece[:-ahead])
            follows[here] = code[here + ahead]
            columns.append(follows)
        order, starts = runs(*columns)
        self.count = np.diff(np.append(starts, len(order)))
        self.lang, *self.leaf = [column[order[starts]] for column in columns]

    def spell(self, at: np.ndarray, length: int) -> pa.Array:
        """The first ``length`` words of the leaves ``at``, or as many as there are."""
        words = [self.words.take(pa.array(code[at], mask=code[at] < 0)) for code in self.leaf[:length]]
        phrase = pc.binary_join_element_wise(*words, " ", null_handling="skip") if length > 1 else words[0]
        return pc.binary_join_element_wise(phrase, self.langs.dictionary.take(pa.array(self.lang[at])), "\n")

    def groups(self, long: list[pa.Array], groups: int) -> np.ndarray:
        """Each leaf's group of subtrees, a multiple of the depth plus the words of the prefix less one.

        The prefix is the shortest that is not in ``long``, which lists those of one word, of two, and so on.
        """
        depth = len(self.leaf)
        new, group = np.diff(self.lang, prepend=-1) != 0, np.full(len(self.lang), -1)
        for length in range(1, depth + 1):
            new |= np.diff(self.leaf[length - 1], prepend=-2) != 0
            starts = np.flatnonzero(new)
            waiting = np.flatnonzero(group[starts] < 0)
            prefix = self.spell(starts[waiting], length)
            place = pd.util.hash_array(prefix.to_numpy(zero_copy_only=False), categorize=False) % groups
            found = np.full(len(starts), -1)
            found[waiting] = place.astype(np.int64) * depth + length - 1
            if length < depth:
                found[waiting[pc.is_in(prefix, value_set=long[length - 1]).to_numpy(zero_copy_only=False)]] = -1
            group = np.where(group < 0, np.repeat(found, np.diff(np.append(starts, len(group)))), group)
        return group


def slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts of a batch in slices of about ``SLICE_BYTES``."""
    langs, texts = batch.column("lang"), batch.column("text")
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.searchsorted(size, np.arange(SLICE_BYTES, size[-1] if len(size) else 0, SLICE_BYTES), side="right")
    edges = np.unique(np.concatenate([[0], cuts, [len(texts)]]))
    for low, high in zip(edges[:-1], edges[1:]):
        yield langs[low:high], texts[low:high].cast(pa.large_string()).fill_null("")


def suffix_counts(texts: DataFrame, depth: int, long: list[pa.Array], groups: int = 1, lengthened: bool = False) -> DataFrame:
    """``group, phrase, n``: suffixes of up to ``depth`` words, counted within each slice of a task.

    With ``lengthened``, only those of ``depth`` words whose shorter prefixes are all in ``long``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                found = Suffixes(*some, depth)
                group = found.groups(long, groups)
                at = np.arange(len(group))
                if lengthened:
                    at = np.flatnonzero((group % depth == depth - 1) & (found.leaf[-1] >= 0))
                yield pa.RecordBatch.from_arrays([pa.array(group[at]), found.spell(at, depth), pa.array(found.count[at])], ["group", "phrase", "n"])
                pa.default_memory_pool().release_unused()

    return texts.mapInArrow(count, "group long, phrase string, n long")


def subtree_nodes(leaves: pa.Table, depth: int, least: int) -> pa.Table:
    """Phrases with at least ``least`` occurrences among the nodes of a group's subtrees, prefixes included."""
    parts = pc.split_pattern(leaves.column("phrase").combine_chunks(), "\n", max_splits=1).flatten()
    phrase, langs = parts.take(pa.array(np.arange(0, len(parts), 2))), parts.take(pa.array(np.arange(1, len(parts), 2)))
    words, langs = pc.split_pattern(phrase, " "), langs.dictionary_encode()
    length = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    coded = words.flatten().dictionary_encode()
    codes = np.full((depth, len(length)), -1, np.int32)
    codes.T[np.arange(depth) < length[:, None]] = coded.indices.to_numpy(zero_copy_only=False)
    lang = langs.indices.to_numpy(zero_copy_only=False)
    order, _ = runs(lang, *codes)
    codes, lang, n = codes[:, order], lang[order], leaves.column("n").to_numpy()[order]
    prefix = leaves.column("group")[0].as_py() % depth + 1
    new = np.diff(lang, prepend=-1) != 0
    found = []
    for level in range(1, depth + 1):
        new |= np.diff(codes[level - 1], prepend=-2) != 0
        if level < prefix:
            continue
        starts = np.flatnonzero(new)
        total = np.add.reduceat(n, starts)
        keep = (total >= least) & (codes[level - 1][starts] >= 0)
        node = starts[keep]
        spelled = [coded.dictionary.take(pa.array(code[node])) for code in codes[:level]]
        phrase = pc.binary_join_element_wise(*spelled, " ") if level > 1 else spelled[0]
        found.append(pa.table({"lang": langs.dictionary.take(pa.array(lang[node])), "phrase": phrase, "f": total[keep]}))
    return pa.concat_tables(found)


def phrase_and_language(counts: DataFrame) -> DataFrame:
    at = F.instr("phrase", "\n")
    return counts.select(F.substring("phrase", at + 1, F.length("phrase")).alias("lang"), F.substring("phrase", F.lit(1), at - 1).alias("phrase"), "f")


def phrase_counts(texts: DataFrame, words: DataFrame, depth: int, least: int, budget: int) -> DataFrame:
    """``lang, phrase, f``: every phrase of up to ``depth`` words with at least ``least`` occurrences.

    ``words`` has the occurrences ``f`` of every word; ``budget`` is the number of
    suffixes that a group of subtrees should hold.
    """
    groups = 1 + (words.agg(F.sum("f")).first()[0] or 0) // budget
    long: list[pa.Array] = []
    above = None
    for length in range(1, depth):
        counts = words
        if long:
            counts = suffix_counts(texts, length, long, lengthened=True).groupBy("phrase").agg(F.sum("n").alias("f"))
        counts = stage(counts.where(F.col("f") > max(budget, least)), "long-prefixes")
        above = counts if above is None else above.unionByName(counts)
        # few: at most one prefix for every ``budget`` occurrences
        long.append(counts.select("phrase").toArrow().column("phrase").combine_chunks().cast(pa.string()))
    leaves = suffix_counts(texts, depth, long, groups)
    nodes = leaves.groupBy("group").applyInArrow(lambda table: subtree_nodes(table, depth, least), "lang string, phrase string, f long")
    return nodes.unionByName(phrase_and_language(above))


def collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    least: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    budget: int = 250_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank from 1, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z), and no phrase crosses a line end or one of
    ``.,;:!?``.  A phrase of 2 to ``max_words`` words with ``a >= least`` occurrences
    is cut in two where its parts, with ``l`` and ``r`` occurrences, predict it
    worst; its score is ``1000000 a a / (l r)``, rounded down, and ``n`` is the number
    of words in the language.  A phrase is left out if one longer phrase that holds
    it makes up ``covered_percent`` of its occurrences.  Null texts are empty, a null
    language is ``und``, and repeated rows count each.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = stage(suffix_counts(texts, 1, []).groupBy("phrase").agg(F.sum("n").alias("f")), "word-counts")
    counts = stage(phrase_counts(texts, words, max_words, least, budget), "phrase-counts")
    candidates = counts.select("lang", "phrase", F.split("phrase", " ").alias("w"), F.col("f").alias("a"))
    candidates = candidates.withColumn("words", F.size("w")).where("words > 1")
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")

    inner = F.explode(
        F.flatten(
            F.transform(
                F.sequence(F.lit(2), F.col("words") - 1),
                lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: part(start, length)),
            )
        )
    )
    holding = candidates.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    kept = candidates.join(holding, ["lang", "phrase"], "left").where(F.expr(f"held is null or held * 100 < a * {covered_percent}"))

    cut = kept.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cut = cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    # products of counts pass 64 bits
    wide = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"cast(1000000 * {wide('a')} as decimal(38, 0)) * {wide('a')} div ({wide('l')} * {wide('r')})")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    # the best of each part first, so that no task ranks all phrases of a language
    part_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order))
    best = scored.withColumn("rank", part_rank).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    sizes = phrase_and_language(words).groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
