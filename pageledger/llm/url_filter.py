"""URL verdicts from a rule list held in cascades of Bloom filters.

A rule is a host and a path that ends in ``/``, such as ``example.net/en/``;
it fits its host and all subdomains where the URL's path starts with the
rule's. A URL can only be matched by a few keys (its parent hosts with its
parent folders), so the corpus's complete key universe is known. Level 1 of a
cascade encodes the listed keys, level 2 the keys of the universe that pass
level 1 wrongly, level 3 the listed keys that pass level 2, and so on until
none is left. Membership is then exact for every URL of the corpus.

The filters reach the tasks as values of scalar subqueries, so URLs are judged
without a join. Their size follows the rule list, and the size of the universe
only by its logarithm.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageledger.llm.staging import staged

# The most bytes of one filter; a longer rule list has to be split by host first.
MAX_FILTER_BYTES = 64 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Cascade:
    """Bloom filters of alternate levels, each with its number of bits and of hashes."""

    def __init__(self, levels: list[tuple[DataFrame, int, int]]):
        self.levels = levels

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for n in range(len(self.levels) - 1, -1, -1):
            verdict = F.when(passes(self.levels[n], n, key), verdict).otherwise(F.lit(n % 2 == 1))
        return verdict


def _positions(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(k), key), F.lit(bits)) for k in range(hashes)]


def passes(filter_: tuple[DataFrame, int, int], level: int, key: Column) -> Column:
    words, bits, hashes = filter_
    hit = F.lit(True)
    for at in _positions(key, level, bits, hashes):
        word = F.element_at(words.scalar(), F.floor(at / 64).cast("int") + 1)
        hit = hit & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
    return hit


def _filter(keys: DataFrame, level: int, rate: float, count: int) -> tuple[DataFrame, int, int]:
    """A Bloom filter of ``keys`` as one row with an array of 64-bit words, its bits and its hash count."""
    hashes = max(1, round(-math.log2(rate)))
    bits = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
    if bits // 8 > MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need a filter of {bits // 8} bytes; split the rule list by host")
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits, hashes))).alias("at"))
    one = F.expr("shiftleft(1L, cast(at % 64 as int))")
    words = at.groupBy(F.floor(F.col("at") / 64).alias("id")).agg(F.bit_or(one).alias("word"))
    every = keys.sparkSession.range(bits // 64).join(words, "id", "left")
    pairs = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word"))))
    return staged(every.agg(F.transform(pairs, lambda p: p.word).alias("words")), f"url-filter-{level}"), bits, hashes


def build_cascade(universe: DataFrame) -> Cascade:
    """Encode which keys of ``universe`` (distinct ``key``, boolean ``listed``) are listed."""
    sizes = {listed: n for listed, n in universe.groupBy("listed").count().collect()}
    listed, rest = sizes.get(True, 0), sizes.get(False, 0)
    levels: list[tuple[DataFrame, int, int]] = []
    inside, outside = universe.where("listed"), universe.where("not listed")
    rate = min(0.5, listed * math.sqrt(2) / rest) if rest else 0.5
    while listed:
        level = len(levels)
        levels.append(_filter(inside, level, rate, listed))
        wrong = outside.where(passes(levels[-1], level, F.col("key")))
        inside, outside, rate = wrong, inside, 0.5
        listed = wrong.count()
    return Cascade(levels)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def candidate_keys(host: Column, path: Column, labels: int, folders: int) -> list[Column]:
    """The rules that could fit: the host's last 1 to ``labels`` names with its first 1 to ``folders`` folders.

    A key that the URL is too short for is null.
    """
    names, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = [F.when(F.size(names) >= n, F.array_join(F.slice(names, -n, n), ".")) for n in range(1, labels + 1)]
    paths = [F.when(F.size(parts) > n, F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))) for n in range(1, folders + 1)]
    return [F.concat(h, p) for h in hosts for p in paths]


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, longest fitting rule and verdict of every row of ``pages``.

    ``rules`` has one row per rule: ``rule`` (host and path, the path ending in
    ``/``) and ``verdict`` (``allow`` or ``block``; block wins if both are
    given). A URL that no rule fits has a null rule and is allowed. Of equally
    long rules, the last by text counts.
    """
    shape = rules.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))), F.max(F.size(F.split("rule", "/")) - 1))
    labels, folders = shape.first()
    host, path = url_parts(F.col(url_col))
    urls = pages.select(id_col, host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), labels or 1, folders or 1)
    blocked = rules.groupBy("rule").agg(F.max(F.col("verdict") == "block").alias("blocked"))
    universe = urls.select(F.explode(F.array_compact(F.array(*keys))).alias("key")).distinct()
    universe = universe.join(blocked, F.col("key") == F.col("rule"), "left")
    universe = staged(universe.select("key", F.col("blocked").isNotNull().alias("listed"), "blocked"), "url-keys")
    listed = build_cascade(universe.select("key", "listed"))
    blocking = build_cascade(universe.where("listed").select("key", F.col("blocked").alias("listed")))
    fitting = [F.when(key.isNotNull() & listed.contains(key), F.struct(F.length(key).alias("size"), key.alias("rule"))) for key in keys]
    judged = urls.withColumn("rule", F.array_max(F.array(*fitting))["rule"])
    verdict = F.when(F.col("rule").isNotNull() & blocking.contains(F.col("rule")), "block").otherwise("allow")
    return judged.select(id_col, "host", "path", "rule", verdict.alias("verdict"))
