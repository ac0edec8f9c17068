"""Personal data in texts: exact patterns, and spans learnt from labelers that vote.

E-mail addresses, IP addresses, card and phone numbers follow patterns.  Other
strings with digits may be private too: access tokens, account numbers, ids.  No
labels exist for them, so simple labelers vote on each: by its shape, by a list
of words before it, by the characters around it, and by its length.  A vote is
private, harmless or none.  Expectation-maximisation over the counts of all vote
patterns estimates how reliable each labeler is and how likely each pattern is
private.  These probabilities train a logistic classifier on the string's own
features and its votes, which decides on every span.

Names, streets, user names and passwords often have no digit.  Runs of capitalised
words and values after cues such as ``password:`` have labelers of their own, one
of which looks the words up in a gazetteer, and a classifier learnt in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from wordstream.llm.gazetteer import NAMES, PUBLIC, STREETS

#: kinds with a fixed pattern, in the order in which spans with one start are listed, then learnt kinds
PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNT_KINDS = ("secret", "number", "name")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
EDGE = frozenset(" \t\n\r\x0b\f\"'`=:,;<>()[]{}|&#*$%!?")

PRIVATE_WORDS = frozenset(
    "account apikey auth bearer card code credential iban id key login member passport password patient pin secret session social ssn tax token user".split()
)
HARMLESS_WORDS = frozenset("article chapter figure license page part section step table version volume year".split())
WORD_BEFORE = re.compile(r"([A-Za-z_]+)[\s\"'`=:#-]*$")

CAPITAL = "[" + "".join(c for c in map(chr, range(1 << 16)) if c.isupper() and c.isalpha()) + "]"
CAPITALISED = CAPITAL + r"[^\W\d_]*(?:['’-][^\W\d_]+)*"
#: capitalised words in a row; a full stop between them only ends an initial
CAPITALS = re.compile(rf"{CAPITAL}(?<!\w.){CAPITALISED.removeprefix(CAPITAL)}(?:(?:(?<={CAPITAL})(?<![^\W_]{CAPITAL})\.)? {CAPITALISED})*(?!\w)")
#: what may stand between the word that names a value and the value
LEADS = (":", "=", " is ", " was ")
CUE = re.compile(r"(?<![a-z])(?:user(?:[ _-]?name)?|login|password|passwd|pwd|passphrase|passcode|pin|secret|(?:(?:first|last|full)[ _-]?)?name|surname)[\"']? ?$", re.IGNORECASE)
VALUE = re.compile(r"[ \t]*[\"']?")
TITLES = frozenset("called dear dr frau herr madame miss monsieur mr mrs ms name named prof professor señor señora sir surname".split())
ANNOUNCING = TITLES | {"is"}
#: capitalised at the start of a sentence or title, and no part of a name
LEADING = TITLES | frozenset(
    "a after an and as at but by for from he her his i if in it its my no not of on or our she so that the their then there these they this to was we when with you your".split()
)
NO_VALUE = frozenset("a an any bool empty false invalid missing no none not null optional required reset str string text the true undefined unknown wrong your".split())
TITLE_BEFORE = re.compile(r"([^\W\d_]+)(?:\.| is|:)? $")
SENTENCE_START = re.compile(r"(?:^|[\n.!?:][\s\"'(*#-]*)$")

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern matches, in order; matches of one kind do not overlap."""
    spans, after = [], 0
    at = text.find("@")
    while at >= 0:  # around each sign, so that no search starts at every letter
        start = at
        while start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            after = domain.end()
            spans.append((start, 0, after))
        else:
            after = at + 1
        at = text.find("@", after)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 37:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m.group())) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Strings with a digit, of six characters or more, that touch no known span."""
    out, after, k = [], 0, 0
    taken = sorted((start, end) for start, _, end in known)
    for m in DIGITS.finditer(text):
        start, end = m.span()
        if start < after:
            continue
        while start > after and text[start - 1] not in EDGE:
            start -= 1
        while end < len(text) and text[end] not in EDGE:
            end += 1
        after = end
        while end > start and text[end - 1] in ".-":
            end -= 1
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if end - start >= 6 and (k == len(taken) or taken[k][0] >= end):
            out.append((start, end))
    return out


def votes(text: str, start: int, end: int) -> tuple[int, int, int, int]:
    """Votes of the four labelers: 2 private, 1 harmless, 0 none."""
    span = text[start:end]
    digits = sum(map(str.isdigit, span))
    plain = span.isascii() and span.isalnum()
    shape = 2 if plain and (digits == len(span) >= 9 or (digits >= 4 and len(span) >= 16)) else 1 if digits < 4 else 0
    before = WORD_BEFORE.search(text, max(0, start - 24), start)
    word = before.group(1).lower() if before else ""
    listed = 2 if word in PRIVATE_WORDS else 1 if word in HARMLESS_WORDS else 0
    lead = text[max(0, start - 2) : start]
    around = 2 if lead[-1:] in ('"', "'", "=", ":", "#") and lead else 1 if text[end : end + 1] == "%" or not plain else 0
    size = 2 if len(span) >= 12 else 1 if len(span) < 8 else 0
    return shape, listed, around, size


def code(text: str, start: int, end: int) -> int:
    """Votes and the span's own features as one number below ``CODES``."""
    span = text[start:end]
    share = sum(map(str.isdigit, span)) / len(span)
    own = (min(len(span) // 6, 7), min(int(4 * share), 3), int(span.isalnum()))
    value = 0
    for part, base in zip((*votes(text, start, end), *own), BASES):
        value = value * base + part
    return value


def word_votes(text: str, start: int, end: int, cued: bool) -> tuple[int, int, int, int]:
    """Votes on a string without digits: by gazetteer, word before, form and place."""
    words = re.split(r"[ '’-]", text[start:end].lower())
    if not NAMES.isdisjoint(words) or len(words) > 1 and (words[-1] in STREETS or words[0] in STREETS):
        listed = 2
    else:
        listed = 1 if not PUBLIC.isdisjoint(words) or words[0] in NO_VALUE else 0
    if cued:
        return listed, 2, 0, 2
    lead = text[max(0, start - 24) : start]
    before = TITLE_BEFORE.search(lead)
    word = before.group(1).lower() if before else ""
    first = bool(SENTENCE_START.search(lead)) if start <= 24 or lead.strip() else False
    form = 1 if end - start > 1 and text[start:end].isupper() or len(words) > 4 else 2 if len(words) > 1 and not first else 0
    return listed, 2 if word in TITLES else 1 if word in ("a", "an", "the") else 0, form, int(first)


def follows_title(text: str, start: int) -> bool:
    """Whether the word before may announce a name."""
    before = text[max(0, start - 12) : start].split()
    return bool(before) and before[-1].rstrip(".:").lower() in ANNOUNCING


def lead_ends(text: str) -> Iterator[int]:
    """Where the values of passwords, user names and the like may start."""
    for lead in LEADS:
        at = text.find(lead)
        while at >= 0:
            if CUE.search(text[max(0, at - 16) : at]):
                yield at + len(lead)
            at = text.find(lead, at + 1)


def word_candidates(text: str, known: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``(start, end, code)`` of strings without digits that touch no known span and that a labeler finds private."""
    found = []
    for at in lead_ends(text):
        start = end = VALUE.match(text, at).end()
        if run := CAPITALS.match(text, start):
            end = run.end()
        while end < len(text) and text[end] not in EDGE:
            end += 1
        while end > start and text[end - 1] in ".-":
            end -= 1
        if end > start:
            found.append((start, end, True))
    for m in CAPITALS.finditer(text):
        start, end = m.span()
        while start < end:
            word = text[start:end].partition(" ")[0]
            if word.lower() not in LEADING:
                break
            start += len(word) + 1
        if end - start > 1 and (not text[start:end].isalpha() or text[start:end].lower() in NAMES or follows_title(text, start)):
            found.append((start, end, False))
    out, after, k = [], 0, 0
    known = sorted(known)
    for start, end, cued in sorted(found, key=lambda span: (span[0], not span[2])):
        while k < len(known) and known[k][1] <= start:
            k += 1
        if start < after or k < len(known) and known[k][0] < end:
            continue
        given = word_votes(text, start, end, cued)
        if 2 in given:
            value = 0
            for part, base in zip((*given, min(text.count(" ", start, end), 3)), WORD_BASES):
                value = value * base + part
            out.append((start, end, CODES + value))
            after = end
    return out


#: number of values of each part of a code; codes of strings without digits follow the others
BASES = (3, 3, 3, 3, 8, 4, 2)
WORD_BASES = (3, 3, 3, 3, 4)
CODES, WORD_CODES = int(np.prod(BASES)), int(np.prod(WORD_BASES))


def decode(codes: np.ndarray, bases: tuple[int, ...] = BASES) -> np.ndarray:
    """One column for each part of the codes."""
    return np.stack(np.unravel_index(codes, bases), axis=1)


#: ``P(vote | class)`` that estimation starts from: labelers are better than chance
START = np.tile([[0.4, 0.45, 0.15], [0.4, 0.15, 0.45]], (4, 1, 1))
#: the same for strings without digits: gazetteer, word before, form and place
WORD_START = np.array(
    [
        [[0.44, 0.5, 0.06], [0.35, 0.05, 0.6]],
        [[0.55, 0.4, 0.05], [0.5, 0.1, 0.4]],
        [[0.45, 0.3, 0.25], [0.6, 0.05, 0.35]],
        [[0.4, 0.5, 0.1], [0.4, 0.3, 0.3]],
    ]
)


def estimate(
    patterns: np.ndarray, counts: np.ndarray, start: np.ndarray = START, *, prior: float = 0.5, trust: float = 0.0, steps: int = 50
) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern is private, and ``P(vote | class)`` of each labeler (harmless, private).

    Labelers are taken as independent given the class.  ``trust`` is the weight of
    the start values against all spans; it keeps the classes' meaning where one of
    them is rare.
    """
    reliability, first, held = start.copy(), prior, trust * counts.sum()
    private = np.full(len(patterns), prior)
    for _ in range(steps):
        odds = np.log(prior / (1 - prior)) + sum(
            np.log(reliability[j, 1, patterns[:, j]] / reliability[j, 0, patterns[:, j]]) for j in range(patterns.shape[1])
        )
        private = 1 / (1 + np.exp(-odds))
        for j in range(patterns.shape[1]):
            for side, weight in enumerate((counts * (1 - private), counts * private)):
                seen = np.bincount(patterns[:, j], weight, 3) + (1.0, 1.0 + (side == 0), 1.0 + (side == 1)) + held * start[j, side]
                reliability[j, side] = seen / seen.sum()
        prior = float(np.clip((counts @ private + held * first + 1) / (counts.sum() + held + 2), 0.01, 0.99))
    return private, reliability


@dataclass
class SpanModel:
    """Verdict for each code, and the labelers' estimated reliabilities."""

    private: np.ndarray
    reliability: np.ndarray


def indicators(codes: np.ndarray, bases: tuple[int, ...] = BASES) -> np.ndarray:
    """One indicator per value of each part of a code."""
    parts = decode(codes, bases)
    return np.concatenate([np.eye(base)[parts[:, j]] for j, base in enumerate(bases)], axis=1)


def fit_classifier(
    codes: np.ndarray, counts: np.ndarray, bases: tuple[int, ...], *, steps: int = 400, rate: float = 0.1, threshold: float = 0.5, **start
) -> tuple[np.ndarray, np.ndarray]:
    """Verdict for each code, and the labelers' reliabilities; without spans only the start values decide."""
    every = np.arange(int(np.prod(bases)))
    if not len(codes):
        codes, counts = every, np.full(len(every), 1e-3)
    target, reliability = estimate(decode(codes, bases)[:, :4], counts, **start)
    features, weight = indicators(codes, bases), np.sqrt(counts) / np.sqrt(counts).sum()
    weights, speed = np.zeros(features.shape[1]), np.full(features.shape[1], 1e-6)
    for _ in range(steps):
        gradient = features.T @ (weight * (target - 1 / (1 + np.exp(-features @ weights)))) - 1e-4 * weights
        speed += gradient**2
        weights += rate * gradient / np.sqrt(speed)
    return 1 / (1 + np.exp(-indicators(every, bases) @ weights)) >= threshold, reliability


def fit(codes: np.ndarray, counts: np.ndarray) -> SpanModel:
    """Model from the number of spans of each code."""
    words = codes >= CODES
    private, reliability = fit_classifier(codes[~words], counts[~words], BASES)
    # every code of a string without digits counts a little, so that votes keep their meaning where names are rare
    seen = np.bincount(codes[words] - CODES, counts[words], WORD_CODES)
    seen = seen + 0.01 * max(seen.sum(), 1.0) / WORD_CODES
    private_words, word_reliability = fit_classifier(np.arange(WORD_CODES), seen, WORD_BASES, start=WORD_START, prior=0.2, trust=10.0)
    return SpanModel(np.concatenate([private, private_words]), np.concatenate([reliability, word_reliability]))


def coded_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(start, end, code)`` of all strings that labelers vote on."""
    digits = candidates(text, known)
    taken = [*digits, *((start, end) for start, _, end in known)]
    return [(start, end, code(text, start, end)) for start, end in digits] + word_candidates(text, taken)


def fit_corpus(texts: DataFrame, text_col: str = "text") -> SpanModel:
    """Fit on the candidates of all texts; the driver gets a count for each of at most ``CODES + WORD_CODES`` codes."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def codes(values: pd.Series) -> pd.Series:
        return values.map(lambda t: [value for *_, value in coded_spans(t, pattern_spans(t))] if t else [], na_action=None)

    table = texts.select(F.explode(codes(text_col)).alias("code")).groupBy("code").count().toPandas().sort_values("code")
    return fit(table["code"].to_numpy(int), table["count"].to_numpy(float))


def learnt_kind(span: str, value: int) -> int:
    """Place of the span's kind; strings without digits are names if they are capitalised."""
    return 4 + (2 if value >= CODES and span[0].isupper() else span.isdigit())


def all_spans(model: SpanModel, text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every private span, by start and kind; none for a null text."""
    if not text:
        return []
    found = pattern_spans(text)
    learnt = [(start, learnt_kind(text[start:end], value), end) for start, end, value in coded_spans(text, found) if model.private[value]]
    kinds = (*PATTERN_KINDS, *LEARNT_KINDS)
    return [(kinds[kind], start, end) for start, kind, end in sorted(found + learnt)]


def private_spans(model: SpanModel, text: Column) -> Column:
    """Array of (kind, start, end) in code points, end exclusive."""

    @F.pandas_udf(SPANS)
    def spans(values: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in all_spans(model, t)] for t in values], dtype=object)

    return spans(text)


def mask_private(model: SpanModel, text: Column) -> Column:
    """The text with every private span replaced by its kind in brackets; null stays null."""

    def masked(text: str | None) -> str | None:
        if not text:
            return text
        parts, after = [], 0
        for kind, start, end in all_spans(model, text):
            if start >= after:
                parts += [text[after:start], f"[{kind}]"]
            after = max(after, end)
        return "".join([*parts, text[after:]])

    @F.pandas_udf(StringType())
    def mask(values: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in values], dtype=object)

    return mask(text)
