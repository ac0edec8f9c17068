"""URL filters: host rules first, then naive Bayes over the words of host and path.

Host names run words together.  A unigram model of the words that URLs spell out
between hyphens, dots and slashes splits each name into its likeliest words
(Viterbi).  Multinomial naive Bayes then scores those words.  Its two classes are
learnt from the URLs themselves: those with a word of a given list are unwanted,
and words that keep company with them count against a URL as well.

Every word of every URL counts.  Frequent words, of which there is a bounded number,
go to every task; the others stay in tables that are joined by word.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from wordstream.llm.staging import stage
from wordstream.llm.words import lower_ascii

#: words that mark a URL as unwanted when its host or path has one
UNWANTED = (
    "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery", "payday", "phishing",
    "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "track", "tracker", "viagra", "warez", "xxx",
)
#: general words that names on the web are often made of
COMMON = (
    "best", "big", "blog", "book", "buy", "cheap", "click", "cloud", "data", "deal", "easy", "free", "game", "get",
    "good", "health", "home", "hot", "live", "mail", "money", "my", "net", "new", "news", "now", "online", "play",
    "sale", "shop", "site", "store", "the", "top", "travel", "video", "web", "win", "work", "world",
)

#: a word goes to every task if it makes up at least this share of all words; others are joined
FREQUENT_SHARE = 1 / 500_000
SHORTEST, LONGEST = 3, 24
#: URLs' worth of belief that a word's share of unwanted URLs is the overall one, and the share assumed of listed words
BELIEF, LISTED_SHARE = 20.0, 0.99


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null URL or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, url.substr(at + F.lit(3), F.length(url))), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule is ``(verdict, "host/path")``.  It fits its host and all subdomains
    where the URL's path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(pattern)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


@dataclass
class WordModel:
    """Log probability of each known word; other strings cost more with each letter."""

    words: dict[str, float]
    unknown: float

    def split(self, name: str, rare: Mapping[str, float]) -> list[str]:
        """The likeliest known words of a run of letters, or the whole run if it is not made of such words.

        ``rare`` has words that are known besides the model's.  Words of one or two
        letters are no evidence: ``roads`` is not ``ro`` and ``ads``.
        """
        known = ChainMap(rare, self.words) if rare else self.words
        found = self.likeliest(name, known)
        return found if all(word in known and len(word) >= SHORTEST for word in found) else [name]

    def likeliest(self, name: str, known: Mapping[str, float]) -> list[str]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST), end):
                word = name[start:end]
                options.append((best[start] + known.get(word, self.unknown - 2.5 * len(word)), start))
            value, start = max(options)
            best.append(value)
            back.append(start)
        out, end = [], len(name)
        while end:
            out.append(name[back[end] : end])
            end = back[end]
        return out[::-1]


def letters(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1)


def site_name(host: Column) -> Column:
    """The host without its last label or port."""
    return F.regexp_replace(host, r"(\.[^.]*|:[0-9]*)$", "")


def spelled_words(host: Column, path: Column) -> Column:
    """Runs of letters in host and path, the host's last label left out."""
    return letters(F.concat_ws("/", site_name(host), path))


def fit_words(parsed: DataFrame, share: float = FREQUENT_SHARE, extra: Sequence[str] = (*UNWANTED, *COMMON)) -> tuple[WordModel, DataFrame]:
    """Unigram model of the words in ``parsed`` (host, path), with each word of ``extra`` seen once more.

    Counts cover all rows.  Parts of host names without a hyphen are left out, as
    they may be words run together.  The model has the words that make up at least
    ``share`` of all; the table has all others (``word, cost``).
    """
    hyphenated = F.regexp_replace("host", r"(^|\.)[^.-]+(?=\.|$)", "$1")
    words = parsed.select(F.explode(spelled_words(hyphenated, F.col("path"))).alias("word"))
    counts = stage(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "url-words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = (F.col("n") >= total * share) | F.col("word").isin(*extra)
    kept = counts.where(frequent).toPandas()
    seen = dict(zip(kept["word"], kept["n"].astype(float)))
    typical = max(1.0, total / 1000)
    for word in extra:
        seen[word] = seen.get(word, 0.0) + typical
    size = total + typical * len(extra)
    rare = counts.where(~frequent & F.length("word").between(SHORTEST, LONGEST)).select("word", F.log(F.col("n") / size).alias("cost"))
    return WordModel({word: math.log(n / size) for word, n in seen.items()}, math.log(0.1 / size)), rare


def rare_words_of_sites(sites: DataFrame, rare: DataFrame) -> DataFrame:
    """``(site, rare)``: the words of the table ``rare`` that the name of a site holds, for sites with any."""
    ends = lambda start: F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.length("name") - start + 1))
    starts = F.sequence(F.lit(1), F.length("name") - SHORTEST + 1)
    parts = F.flatten(F.transform(starts, lambda start: F.transform(ends(start), lambda n: F.substring(F.col("name"), start, n))))
    names = sites.distinct().select("site", F.explode(letters(F.col("site"))).alias("name")).where(F.length("name") >= SHORTEST)
    held = names.select("site", F.explode(parts).alias("word")).distinct().join(rare, "word")
    return held.groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("word", "cost"))).alias("rare"))


def url_words(model: WordModel, host: Column, path: Column, rare: Column) -> Column:
    """Words of host and path; run-together names of hosts are split, paths have spaces or hyphens of their own."""

    @F.pandas_udf(ArrayType(StringType()))
    def split(names: pd.Series, rare: pd.Series) -> pd.Series:
        cached = lru_cache(maxsize=100_000)(lambda name: tuple(model.split(name, {})))
        cut = lambda run, known: model.split(run, dict(known)) if known else cached(run)
        return pd.Series([[word for run in text.split(" ") if run for word in cut(run, known)] for text, known in zip(names, rare)], dtype=object)

    return F.concat(split(F.array_join(letters(site_name(host)), " "), rare), letters(path))


@dataclass
class BayesModel:
    """Weight of each frequent word for the unwanted class, a table of the others' (``word, weight``), and the classes' log odds."""

    weights: dict[str, float]
    rare: DataFrame
    prior: float


def fit_bayes(words: DataFrame, share: float = FREQUENT_SHARE, unwanted: Sequence[str] = UNWANTED) -> BayesModel:
    """Learn from all rows of ``words`` (an array column ``words``)."""
    marked = words.select("words", F.arrays_overlap("words", F.array(*map(F.lit, unwanted))).cast("long").alias("bad"))
    rows = marked.agg(F.sum("bad"), F.count("*")).first()
    bad_rows, all_rows = rows[0] or 0, rows[1]
    each = marked.select("bad", F.explode("words").alias("word"))
    counts = stage(each.groupBy("word").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")), "url-word-classes")
    totals = counts.agg(F.sum("bad"), F.sum("n")).first()
    bad_total, total = totals[0] or 0, totals[1] or 0
    overall = (bad_total + 1) / (total + 2)
    prior_odds = math.log(overall / (1 - overall))
    # by Bayes' rule the ratio of a word's likelihoods is its odds over the overall odds; a word seen in few
    # URLs is taken to be unwanted as often as any other, so it does not count against a URL by being rare
    listed = F.col("word").isin(*unwanted)
    expected = BELIEF * F.when(listed, LISTED_SHARE).otherwise(overall)
    weight = F.log((F.col("bad") + expected) / (F.col("n") - F.col("bad") + BELIEF - expected)) - prior_odds
    frequent = (F.col("n") >= total * share) | listed
    table = counts.where(frequent).select("word", weight.alias("weight")).toPandas()
    # words of the list that no URL has yet
    weights = dict.fromkeys(unwanted, math.log(LISTED_SHARE / (1 - LISTED_SHARE)) - prior_odds) | dict(zip(table["word"], table["weight"]))
    rare = stage(counts.where(~frequent).select("word", weight.alias("weight")), "rare-url-words")
    return BayesModel(weights, rare, math.log((bad_rows + 1) / (all_rows - bad_rows + 1)))


def unwanted_odds(model: BayesModel, words: Column) -> Column:
    """Log odds that a URL is unwanted, by the frequent ones of its words."""
    weights, prior = model.weights, model.prior

    @F.pandas_udf(DoubleType())
    def odds(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: prior + sum(weights.get(word, 0.0) for word in row)).astype(float)

    return odds(words)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], *, url_col: str = "url", frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``pages`` with host, path, rule, verdict, words and odds; existing columns of these names are replaced.

    The longest fitting rule decides; where none fits, naive Bayes does.  A null
    URL or one without ``://`` has an empty host and path, no words, and is
    allowed.  Repeated rows are judged alike; an empty table gives an empty
    result.  ``frequent_share`` only divides the words between memory and joins.
    Pages are written once on the way, so pass only the columns that are needed.
    """
    host, path = split_url(pages[url_col])
    parsed = pages.select(host.alias("host"), path.alias("path"))
    word_model, rare = fit_words(parsed, frequent_share)
    # few sites, or none in a small table, have rare words in their names; written, the table tells Spark its size
    of_sites = stage(rare_words_of_sites(parsed.select(site_name(F.col("host")).alias("site")), rare), "rare-words-of-sites")
    whole = pages.select(F.struct(*[pages[name] for name in pages.columns]).alias("page"), host.alias("host"), path.alias("path"))
    located = whole.withColumn("site", site_name(F.col("host"))).join(of_sites, "site", "left")
    found = located.select("page", "host", "path", url_words(word_model, F.col("host"), F.col("path"), F.col("rare")).alias("words"))
    rows = stage(found.withColumn("row", F.monotonically_increasing_id()), "url-rows")
    bayes = fit_bayes(rows.select("words"), frequent_share)
    added = rows.select("row", F.explode("words").alias("word")).join(bayes.rare, "word").groupBy("row").agg(F.sum("weight").alias("more"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = rows.join(stage(added, "rare-word-odds"), "row", "left").withColumn("odds", unwanted_odds(bayes, F.col("words")) + F.coalesce("more", F.lit(0.0)))
    by_words = F.when((F.col("odds") > 0) & (F.size("words") > 0), "block").otherwise("allow")
    results = {"host": F.col("host"), "path": F.col("path"), "words": F.col("words"), "odds": F.col("odds"), "rule": rule, "verdict": F.coalesce(verdict, by_words)}
    kept = [F.col("page").getField(name).alias(name) for name in pages.columns if name not in results]
    return judged.select(*kept, *[column.alias(name) for name, column in results.items()])
