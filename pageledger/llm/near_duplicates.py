"""Groups of texts with much the same word shingles: an exact set-similarity join.

Two texts are linked if the Jaccard similarity of their shingle sets is at
least 3/4. Candidates come from a partition of the hash universe: two linked
sets of up to n shingles differ in at most 2n/7 of them, so if a set's shingles
are dealt to more segments than that, one segment is equal in both. Sets are
partitioned by size band, and each non-empty segment gives one signature.

Signatures that many sets share are the costly ones. A set with more segments
than it needs leaves out those shared by most sets. Where a band has a set with
none to spare, the band gives up its costliest segments and indexes as many
others with their one-deletion neighbourhoods, which still match after one
difference, as long as that saves more pairs than it adds signatures. All
candidates are verified on the full sets.

Exact copies are one node. Before the join, sets that cannot be linked are left
out: those with more than a quarter of shingles that no other set has. To see
that, a third of the hash universe is enough.

In a group of sets with a signature, pairs are not spelled out. Every set is
compared with the first set of most of its groups, which connects most linked
sets. Only sets that share a signature with another component are looked at
again, by their shingles from rare to common: of two linked sets, the first
shingle they share comes early enough in both to leave room for the overlap that
a link takes. Sets that are alike but not linked rarely pass that bound, however
many they are. Sets that links connect already are never compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageledger.llm.arrow_text import hash_shingles, mix, release_memory, slices
from pageledger.llm.components import connected_components
from pageledger.llm.staging import staged

SHINGLE_WORDS = 5
# Part of the hash universe in which unshared shingles are counted, of 2**64.
SCREEN_SHARE = 1 / 3
# Segments of a size band as multiples of its largest set; the last stands for one segment per hash.
SEGMENT_SHARES = (0.4, 0.6, 1.0, 0.0)


def _sets(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text of the second column."""
    hashes, bounds = hash_shingles(rows.column(1), SHINGLE_WORDS)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(hashes[start:end])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _per_text(docs: DataFrame, describe: Callable, schema: str) -> DataFrame:
    """Map each (id, text) to columns that ``describe`` makes from the list of shingle sets."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                columns = describe(list(_sets(rows)))
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns.values()], ["id", *columns])
            release_memory()

    return docs.mapInArrow(described, f"id {docs.schema['id'].dataType.simpleString()}, {schema}")


def _digests(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    """Size and 128-bit digest of each set."""
    first = [int(np.bitwise_xor.reduce(mix(s))) for s in sets]
    second = [int(np.add.reduce(mix(s ^ np.uint64(0x5851F42D4C957F2D)))) for s in sets]
    signed = (pa.array(np.array(d, np.uint64).view(np.int64)) for d in (first, second))
    return {"n": pa.array([len(s) for s in sets], pa.int64()), **dict(zip(("digest", "digest2"), signed, strict=True))}


def _screened(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    """The set's digest and its shingles in the screened part of the universe."""
    limit = np.uint64(int(SCREEN_SHARE * 2**64))
    return {"digest": _digests(sets)["digest"], "part": _lists([s[: np.searchsorted(s, limit)] for s in sets])}


def linkable_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``id``, ``n`` and ``shingles`` of the sets of which at most a quarter is certainly found nowhere else."""
    parts = _per_text(docs, _screened, "digest long, part array<long>")
    shingles = parts.select("digest", F.explode("part").alias("shingle"))
    owners = shingles.groupBy("shingle").agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
    alone = owners.where("digest = other").groupBy("digest").agg(F.count("*").alias("alone"))
    kept = sets.join(alone, "digest", "left").where("4 * coalesce(alone, 0) <= n")
    texts = docs.join(kept.select("id"), "id").dropDuplicates(["id"])
    return _per_text(texts, lambda s: {"n": pa.array([len(x) for x in s], pa.int64()), "shingles": _lists(s)}, "n long, shingles array<long>")


class Partition:
    """How the sets of one size band (2**band shingles up to twice that) are cut: segments and their weights.

    A weight is how many differences a segment takes to stop matching: 1 as
    rule, 0 for a segment given up, 2 with one-deletion neighbours.
    """

    def __init__(self, band: int, share: float, given_up: tuple[int, ...] = (), deepened: tuple[int, ...] = ()):
        self.band, self.share = band, share
        self.segments = int(share * 2 ** (band + 1))
        self.given_up, self.deepened = np.array(given_up, np.uint64), np.array(deepened, np.uint64)

    def cut(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Segment numbers, their weights, where each starts among the mixed shingles, and these."""
        segment = mix(shingles ^ np.uint64(self.band + 1))
        if self.segments:
            segment %= np.uint64(self.segments)
        order = np.argsort(segment, kind="stable")
        segment, mixed = segment[order], mix(shingles[order])
        starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        numbers = segment[starts]
        weights = np.ones(len(numbers), np.int64)
        if len(self.given_up):
            sizes = np.diff(starts, append=len(mixed))
            weights[np.isin(numbers, self.given_up)] = 0
            weights[np.isin(numbers, self.deepened)] = 2
            weights = np.minimum(weights, sizes)
        return numbers, weights, starts, mixed

    def slack(self, shingles: np.ndarray) -> int:
        """Spare weight beyond the most differences to a linked set that is no larger; negative if links may be missed."""
        return int(self.cut(shingles)[1].sum()) - 2 * len(shingles) // 7 - 1

    def spare(self, shingles: np.ndarray, weights: np.ndarray) -> int:
        """How many signatures the set can do without, if all sets leave out those shared by most sets.

        A linked set misses at most n/3 of them, so that many and one more are enough.
        """
        return 0 if len(self.given_up) else max(0, len(weights) - len(shingles) // 3 - 1)

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Signatures of a set, the segments they belong to, and how many of them are to spare."""
        numbers, weights, starts, mixed = self.cut(shingles)
        whole = np.bitwise_xor.reduceat(mixed, starts)
        salt = mix(numbers * np.uint64(64) + np.uint64(self.band))
        values, places = [whole[weights > 0] ^ salt[weights > 0]], [numbers[weights > 0]]
        for k in np.flatnonzero(weights == 2):
            own = mixed[starts[k] : starts[k + 1] if k + 1 < len(starts) else len(mixed)]
            values.append(whole[k] ^ own ^ salt[k])
            places.append(np.full(len(own), numbers[k]))
        return mix(np.concatenate(values)), np.concatenate(places), self.spare(shingles, weights)


def _bands(n: int) -> tuple[int, ...]:
    """The band of a set, and the next one if a linked set may lie there."""
    band = n.bit_length() - 1
    return (band, band + 1) if 4 * n >= 3 * 2 ** (band + 1) else (band,)


def _runs(batch: pa.RecordBatch, most: int = 256) -> Iterator[pa.RecordBatch]:
    """A batch in runs of few rows, since a set makes many rows."""
    return (batch.slice(start, most) for start in range(0, batch.num_rows, most))


def _each_set(sets: DataFrame, rows_of: Callable[[int, np.ndarray], Iterator[dict]], schema: str) -> DataFrame:
    """Rows made from each set; ``rows_of`` yields columns of equal length."""
    names = [column.split()[0] for column in schema.split(", ")]

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _runs(whole)):
            lists = batch.column(1)
            values, bounds = lists.flatten().to_numpy().view(np.uint64), np.cumsum([0, *(len(x) for x in lists)])
            found = [rows_of(k, values[a:b]) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
            parts = [(k, part) for k, own in enumerate(found) for part in own]
            owner = np.repeat([k for k, _ in parts], [len(part[0]) for _, part in parts]).astype(np.int64)
            columns = [np.concatenate([p[c] for _, p in parts]).view(np.int64) if parts else np.zeros(0, np.int64) for c in range(len(names))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *map(pa.array, columns)], ["id", *names])

    return sets.select("id", "shingles").mapInArrow(made, f"id {sets.schema['id'].dataType.simpleString()}, {schema}")


def _least_slack(sets: DataFrame, plans: dict[int, list[Partition]]) -> dict[tuple[int, int], int]:
    """The least slack of each band's plans over the sets of the band."""

    def slack(_: int, shingles: np.ndarray) -> Iterator[tuple]:
        band = len(shingles).bit_length() - 1
        for k, plan in enumerate(plans.get(band, ())):
            yield np.array([band]), np.array([k]), np.array([plan.slack(shingles)])

    rows = _each_set(sets, slack, "band long, plan long, slack long").groupBy("band", "plan").agg(F.min("slack").alias("slack"))
    return {(row["band"], row["plan"]): row["slack"] for row in rows.collect()}


def signatures(sets: DataFrame, partitions: dict[int, Partition]) -> DataFrame:
    """One row per set, band and signature: ``id``, ``band``, ``segment``, ``signature``, and how many are to ``spare``."""

    def rows_of(_: int, shingles: np.ndarray) -> Iterator[tuple]:
        for band in _bands(len(shingles)):
            if band in partitions:
                values, places, spare = partitions[band].signatures(shingles)
                yield np.full(len(values), band), places, values, np.full(len(values), spare)

    return _each_set(sets, rows_of, "band long, segment long, signature long, spare long")


def plan_partitions(sets: DataFrame) -> dict[int, Partition]:
    """Choose the segments of each band, so that no link can be missed, and then where to exchange segments.

    In a band with a set that has no signature to spare, a segment is given up,
    and the least shared one deepened, if its signatures make more pairs than
    the neighbourhoods add signatures. The plan has a few numbers per band; it
    grows with the longest text, not with the number of texts.
    """
    bands = [row[0] for row in sets.select(F.floor(F.log2("n")).cast("int").alias("band")).distinct().collect()]
    trials = {band: [Partition(band, share) for share in SEGMENT_SHARES] for band in bands}
    slack = _least_slack(sets, trials)
    picked = {band: next(k for k in range(len(SEGMENT_SHARES)) if slack[band, k] >= 0) for band in bands}
    chosen = {band: trials[band][k] for band, k in picked.items()}
    tight = {band: p for band, p in chosen.items() if p.segments and slack[band, picked[band]] == 0}
    shared = signatures(sets, tight).groupBy("band", "segment", "signature").count()
    pairs = shared.groupBy("band", "segment").agg(
        F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("pairs"), F.sum("count").alias("sets")
    )
    by_band: dict[int, list] = {band: [] for band in tight}
    for row in pairs.collect():
        by_band[row["band"]].append(row)
    exchanged: dict[int, list[Partition]] = {}
    for band, rows in by_band.items():
        costs = sorted(rows, key=lambda row: (row["pairs"], row["segment"]))
        tokens = 1 / chosen[band].share
        swaps = 0
        while 2 * swaps + 1 < len(costs) and costs[-1 - swaps]["pairs"] - costs[swaps]["pairs"] > tokens * costs[swaps]["sets"]:
            swaps += 1
        if swaps := min(swaps, len(costs) // 8):
            given_up, deepened = [c["segment"] for c in costs[-swaps:]], [c["segment"] for c in costs[:swaps]]
            exchanged[band] = [Partition(band, chosen[band].share, tuple(given_up), tuple(deepened))]
    if exchanged:
        slack = _least_slack(sets, exchanged)
        chosen |= {band: plans[0] for band, plans in exchanged.items() if slack.get((band, 0), -1) >= 0}
    return chosen


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add whether they are ``linked`` to pairs of set ids ``high`` and ``low``."""
    left = sets.select(F.col("id").alias("high"), F.col("n").alias("n_high"), F.col("shingles").alias("of_high"))
    right = sets.select(F.col("id").alias("low"), F.col("n").alias("n_low"), F.col("shingles").alias("of_low"))
    common = F.size(F.array_intersect("of_high", "of_low"))
    joined = pairs.join(left, "high").join(right, "low").withColumn("common", common)
    union = F.col("n_high") + F.col("n_low") - F.col("common")
    return joined.select(*pairs.columns, (4 * F.col("common") >= 3 * union).alias("linked"))


def links(sets: DataFrame) -> DataFrame:
    """Edges (``high``, ``low``) between linked sets that connect all sets which chains of links connect."""
    index = staged(signatures(sets, plan_partitions(sets)).drop("segment"), "signatures")
    common = index.groupBy("signature").agg(F.count("*").alias("owners")).where("owners > 1")
    most_common = Window.partitionBy("id", "band").orderBy(F.desc("owners"), "signature")
    index = index.join(common, "signature").withColumn("nth", F.row_number().over(most_common)).where("nth > spare")
    index = staged(index.select("signature", "id"), "candidates")
    groups = index.groupBy("signature").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    votes = index.join(groups, "signature").where("id > first").groupBy("id", "first").count()
    star = votes.groupBy(F.col("id").alias("high")).agg(F.max(F.struct("count", (-F.col("first")).alias("low"))).alias("top"))
    star = compare(star.select("high", (-F.col("top.low")).alias("low")), sets).where("linked")
    edges = staged(star.select("high", "low"), "stars")

    placed = staged(with_component(sets.select("id"), connected_components(edges), "id"), "placed")
    members = index.join(placed, "id")
    mixed = members.groupBy("signature").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    open_ids = members.join(mixed, "signature").select("id", "component").distinct()
    pairs = staged(_pairs_with_room(sets.join(open_ids, "id")), "pairs")
    return edges.unionByName(compare(pairs, sets).where("linked").select("high", "low"))


def _pairs_with_room(sets: DataFrame) -> DataFrame:
    """Pairs of sets in different components whose first common shingle leaves room for a link.

    Shingles are ordered from rare to common. If a set of n has b shingles before
    a common one, at most n - b are shared; a link to a set of m takes 3 (n + m) / 7,
    so m is at most (4 n - 7 b) / 3, and at least 3 n / 4. Components are matched
    first, so that members of one are never paired with each other.
    """
    shingles = sets.select("id", "n", "component", F.explode("shingles").alias("shingle"))
    owners = shingles.groupBy("shingle").agg(F.count("*").alias("owners"))
    rare_first = Window.partitionBy("id").orderBy("owners", "shingle")
    ranked = shingles.join(owners, "shingle").withColumn("before", F.row_number().over(rare_first) - 1).where("4 * before <= n")
    ranked = ranked.where("owners > 1").select("shingle", "component", "id", "n", F.expr("(4 * n - 7 * before) / 3").alias("most"))
    ranked = staged(ranked, "rare-shingles")
    parts = ranked.groupBy("shingle", "component").agg(F.min("n").alias("n"), F.max("most").alias("most"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "shingle"))

    fits = (F.col("n_a") <= F.col("most_b")) & (F.col("n_b") <= F.col("most_a"))
    met = side(parts, "a").join(side(parts, "b"), "shingle").where(fits & (F.col("component_a") < F.col("component_b")))
    members = met.drop("n_a", "most_a").join(side(ranked, "a"), ["shingle", "component_a"]).where(fits)
    both = members.drop("n_b", "most_b").join(side(ranked, "b"), ["shingle", "component_b"]).where(fits)
    return both.select(F.greatest("id_a", "id_b").alias("high"), F.least("id_a", "id_b").alias("low")).distinct()


def with_component(rows: DataFrame, component: DataFrame, column: str) -> DataFrame:
    """Add the component of a column's sets; a set without links is its own."""
    own = component.select(F.col("node").alias(column), F.col("component").alias("_least"))
    return rows.join(own, column, "left").withColumn("component", F.coalesce("_least", column)).drop("_least")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of the shingle set (``n_shingles``) and group (``component_id``) of every document.

    The group is the smallest id that links lead to, the document's own
    included. A text of one to four words has one shingle, the whole text. Null,
    empty and wordless texts have none and are alone. Ids are expected to name
    one text each; rows with the same id and text get the same result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sized = staged(_per_text(docs, _digests, "n long, digest long, digest2 long"), "shingle-sets")
    distinct = sized.where("n > 0").groupBy("digest", "digest2").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    sets = staged(linkable_sets(docs, distinct), "linkable-sets")
    component = connected_components(links(sets))
    grouped = distinct.join(component, F.col("id") == F.col("node"), "left")
    grouped = grouped.select("digest", "digest2", F.coalesce("component", "id").alias("component_id"))
    joined = sized.join(grouped, ["digest", "digest2"], "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"))
