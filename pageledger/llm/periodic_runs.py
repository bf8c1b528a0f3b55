"""Periodic runs of words ("the cat the cat the cat ..."), found exactly by recompression.

Runs of equal words (blocks), then pairs of neighbours, get a new symbol by
turns until one symbol is left. Which neighbours pair up depends only on the
two symbols, so equal stretches are compressed alike but for their edges. How
far two places agree is then read off the tiers of symbols: upwards while they
agree, downwards to the first difference.

A run with period p agrees with itself p words further on, for long enough to
meet a grid whose width grows with p. So the grids of all periods, harmonic in
number, give the candidates, and agreement to both sides gives each whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pageledger.llm.arrow_text import mix, slices
from pageledger.llm.word_lists import join_words, split_words

LEAST_REPEATS = 4
LEAST_WORDS = 6
GRID_PLACES = 1 << 20

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("text", StringType())])


class Tier(NamedTuple):
    """Symbols in order; those above are made of the symbols from first[i] to first[i + 1], and parent leads up to them."""

    names: np.ndarray
    first: np.ndarray
    parent: np.ndarray
    blocks: bool


def _tier(names: np.ndarray, starts: np.ndarray, blocks: bool) -> Tier:
    return Tier(names, np.append(np.flatnonzero(starts), len(names)), np.cumsum(starts) - 1, blocks)


def recompress(names: np.ndarray) -> list[Tier]:
    """The tiers of a sequence of small integers, by turns of block and pair compression."""
    tiers = []
    for turn in count():
        if len(names) < 2:
            return tiers
        starts = np.ones(len(names), bool)
        starts[1:] = names[1:] != names[:-1]
        if not starts.all():
            tiers.append(_tier(names, starts, True))
            first = tiers[-1].first
            names = np.unique(names[first[:-1]] * (len(names) + 1) + np.diff(first), return_inverse=True)[1]
        left = (mix(names + (turn << 32)) >> np.uint64(40)).astype(np.uint8) % 2 == 1
        pairs = left[:-1] & ~left[1:]
        swapped = ~left[:-1] & left[1:]
        if pairs.sum() < swapped.sum():
            pairs = swapped
        if not pairs.any():
            continue  # other sides next time
        starts = np.append(True, ~pairs)
        tiers.append(_tier(names, starts, False))
        first = tiers[-1].first[:-1]
        second = np.where(np.append(pairs, False)[first], names[np.minimum(first + 1, len(names) - 1)] + 1, 0)
        names = np.unique(names[first] * (int(names.max()) + 2) + second, return_inverse=True)[1]


def agreement(tiers: list[Tier], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from the places ``a`` and ``b`` on, forwards (``step`` 1) or backwards (-1).

    The places of a pair must differ, and no walk may leave the sequence, which
    symbols that occur once, at both ends, make sure of.
    """
    origin, (a, b) = a, (a.copy(), b.copy())
    reached = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    for k, tier in enumerate(tiers):
        x, y = a[open_], b[open_]
        same = tier.names[x] == tier.names[y]
        open_, x, y = open_[same], x[same], y[same]
        up, vp = tier.parent[x], tier.parent[y]
        # Symbols left of the parents, this one included: one or both may lie inside a parent.
        if step > 0:
            rest_x, rest_y, whole = tier.first[up + 1] - x, tier.first[vp + 1] - y, (tier.first[up] == x) & (tier.first[vp] == y)
        else:
            rest_x, rest_y = x - tier.first[up] + 1, y - tier.first[vp] + 1
            whole = (tier.first[up + 1] - 1 == x) & (tier.first[vp + 1] - 1 == y)
        move = np.where(whole, 0, np.minimum(rest_x, rest_y) if tier.blocks else 1) * step
        x, y = x + move, y + move
        a[open_], b[open_] = x, y
        # Blocks that end at different distances differ in the next symbol.
        on = whole | (rest_x == rest_y) if tier.blocks else np.ones(len(x), bool)
        open_ = open_[on]
        a[open_], b[open_] = tier.parent[x[on]], tier.parent[y[on]]
        reached[open_] = k + 1
        if not len(open_):
            break
    order = np.argsort(-reached, kind="stable")
    a, b, high = a[order], b[order], -reached[order]
    for k in range(-int(high[0]) if len(high) else 0, 0, -1):
        tier, n = tiers[k - 1], int(np.searchsorted(high, -k, side="right"))
        u, v = a[:n], b[:n]
        if tier.blocks:
            move = np.minimum(tier.first[u + 1] - tier.first[u], tier.first[v + 1] - tier.first[v])
        else:
            move = 1
        x, y = (tier.first[u], tier.first[v]) if step > 0 else (tier.first[u + 1] - 1, tier.first[v + 1] - 1)
        move = np.where(tier.names[x] == tier.names[y], move, 0) * step
        a[:n], b[:n] = x + move, y + move
    out = np.empty(len(a), np.int64)
    out[order] = a
    return np.abs(out - origin)


def _grids(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to compare, a bounded number at a time (or one grid)."""
    sizes = np.diff(bounds)
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_REPEATS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum(LEAST_WORDS, LEAST_REPEATS * period) - period
    counts = -(-(sizes[text] - period) // width)
    ends = np.cumsum(counts)
    at = 0
    while at < len(text):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + GRID_PLACES, side="right")))
        part = np.repeat(np.arange(at, to), counts[at:to])
        nth = np.arange(len(part)) + before - (ends - counts)[part]
        yield bounds[text[part]] + nth * width[part], period[part]
        at = to


def find_runs(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (in the row of all words), length and least period of all runs, by start and period."""
    # A symbol of its own stands before each text and at the end.
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    fenced = np.empty(len(ids) + len(bounds), np.int64)
    fenced[np.arange(len(ids)) + texts + 1] = ids
    fenced[bounds + np.arange(len(bounds))] = ids.max(initial=0) + 1 + np.arange(len(bounds))
    tiers = None
    found = [np.zeros((3, 0), np.int64)]
    for place, period in _grids(bounds):
        same = ids[place] == ids[place + period]
        place, period = place[same], period[same]
        if not len(place):
            continue
        tiers = tiers or recompress(fenced)
        at = place + texts[place] + 1
        after = agreement(tiers, at, at + period, 1)
        before = agreement(tiers, at - 1, at - 1 + period, -1)
        length = before + after + period
        run = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([place - before, length, period])[:, run])
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A run with period p also has the periods 2p, 3p, ...; its least one comes first.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


@F.arrow_udf(FOUND)
def periodic_runs(texts: pa.Array) -> pa.Array:
    """The periodic runs of words in each text, and the text with each run cut to its first period.

    ``runs`` has the first word's number, the length and the least period, all
    in words, by start and period. A run repeats at least ``LEAST_REPEATS``
    times, has at least ``LEAST_WORDS`` words, and can't be made longer. Where
    runs overlap, a word goes if any of them drops it. The words left in
    ``text`` are joined by single spaces. A null or empty text has no runs and
    an empty text.
    """
    done = []
    for batch in slices(pa.record_batch({"text": texts}), "text") if len(texts) else [pa.record_batch({"text": texts})]:
        lists = split_words(batch.column(0))
        start, length, period = find_runs(lists.ids, lists.bounds)
        drop = np.zeros(len(lists.ids) + 1, np.int64)
        np.add.at(drop, start + period, 1)
        np.add.at(drop, start + length, -1)
        text = np.searchsorted(lists.bounds, start, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - lists.bounds[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        owned = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
        kept = join_words(lists, np.cumsum(drop)[:-1] == 0)
        done.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(owned, runs), kept], ["runs", "text"]))
    return pa.concat_arrays(done)
