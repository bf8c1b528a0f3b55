"""Removal of passages of 20 words or more that repeat across a corpus, by recompression.

Runs of equal words, then pairs of neighbours, become one symbol by turns. The
name of a symbol is a hash of its parts, and which neighbours pair up follows
from their names, so all executors name equal symbols alike without an exchange
of dictionaries, and equal passages get equal symbols but for their edges.

Spark then compares symbols over all texts in two rounds:

1. Long symbols that occur earlier give long repeats at once. Short ones stand
   for the windows of 20 words around them: a window is represented by one of
   the symbols that its own words determine, so if that one occurs once, the
   window does too.
2. Only the windows left open by both are compared themselves.

In each round, what comes back to a text is where it holds a first (or only)
occurrence; everything else repeats. So no symbol, however frequent, needs its
rows together: first occurrences are minima, which Spark combines before it
shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pageledger.llm.arrow_text import mix, slices
from pageledger.llm.first_places import first_places, place_rows, place_schema
from pageledger.llm.word_lists import WordLists, join_words, split_words

WINDOW = 20
# Turns after which symbols stand for windows, and those after which long symbols are compared (and each fourth from there).
SHORT_TURNS = 2
LONG_TURNS, LONG_STEP = 12, 4
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
# The place of a symbol is its first word's number in the text times this, plus the turn of a long symbol (0 for a short one).
TURNS = 256
CLEANED = StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])


class Symbols(NamedTuple):
    """What stands for the windows of many texts. All places count words from the start of the first text.

    ``window`` holds the windows' first words, ``sign`` the number of the short
    symbol for each (-1: none), ``low`` and ``high`` the words that determine
    the short symbols. Long symbols have a name, bounds and turn.
    """

    window: np.ndarray
    sign: np.ndarray
    low: np.ndarray
    high: np.ndarray
    long_name: np.ndarray
    long_start: np.ndarray
    long_end: np.ndarray
    long_turn: np.ndarray


def word_hashes(lists: WordLists) -> np.ndarray:
    distinct = lists.distinct.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(distinct, categorize=False)[lists.ids] if len(distinct) else np.zeros(0, np.uint64)


class Fingerprints:
    """Hashes of any stretches of a row of words, from running sums."""

    def __init__(self, words: np.ndarray, base: int) -> None:
        steps = np.full((2, len(words) + 1), [[base], [pow(base, -1, 1 << 64)]], np.uint64)
        steps[:, 0] = 1
        up, self.down = np.multiply.accumulate(steps, axis=1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words) * up[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def _signs(names: np.ndarray, low: np.ndarray, high: np.ndarray, window: np.ndarray) -> np.ndarray:
    """For each window, the number of the symbol with the least name of those that its words determine, or -1."""
    least = [(names >> np.uint64(32) << np.uint64(32)) | np.arange(len(names), dtype=np.uint64)]
    while 1 << len(least) <= WINDOW:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]) if len(least[-1]) > half else least[-1][:0])
    start = np.searchsorted(low, window)
    size = np.searchsorted(high, window + WINDOW, side="right") - start
    sign = np.full(len(window), -1)
    for k, table in enumerate(least):
        of = np.flatnonzero((size >= 1 << k) & (size < 2 << k))
        best = np.minimum(table[start[of]], table[start[of] + size[of] - (1 << k)])
        sign[of] = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return sign


def recompress(words: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Compress each text by itself, until it is one symbol."""
    sizes = np.diff(bounds)
    texts = int((sizes > 0).sum())
    head = np.zeros(len(words), bool)  # the first symbol of a text joins none before it
    head[bounds[:-1][sizes > 0]] = True
    window = np.arange(len(words))[: max(0, len(words) - WINDOW + 1)]
    window = window[np.searchsorted(bounds, window, side="right") == np.searchsorted(bounds, window + WINDOW - 1, side="right")]
    names, start = words, np.arange(len(words) + 1)
    low, high = start[:-1], start[1:]
    sign, short = np.full(len(window), -1), (low[:0], high[:0])
    longs, last = [], None
    turn = 0
    while len(window):
        turn += 1
        new = head.copy()
        new[1:] |= names[1:] != names[:-1]
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(names)))
        if turn <= SHORT_TURNS:  # a run ends where other symbols begin, so those determine it too
            low, high = np.append(-1, low)[first], np.append(high, len(words) + 1)[first + size]
        names = np.where(size > 1, mix(names[first] + mix(size)), names[first])
        start, head = np.append(start[first], len(words)), head[first]

        left = mix(names ^ mix(np.array([turn]))) >> np.uint64(63) == 1
        pair = np.append(left[:-1] & ~left[1:] & ~head[1:], False)
        first = np.flatnonzero(np.append(True, ~pair[:-1]))
        paired, after = pair[first], np.minimum(first + 1, len(names) - 1)
        if turn <= SHORT_TURNS:  # a symbol stays single because of the one after it, or before it
            low = np.append(-1, low)[first + left[first]]
            high = np.append(high, len(words) + 1)[first + left[first]]
        names = np.where(paired, mix(names[first] * np.uint64(_BASES[0]) + mix(names[after])), names[first])
        start, head = np.append(start[first], len(words)), head[first]

        if turn == SHORT_TURNS:
            sign, short = _signs(names, low, high, window), (low, high)
        if turn >= LONG_TURNS and (turn - LONG_TURNS) % LONG_STEP == 0:
            long = np.diff(start) >= WINDOW
            if last is not None:  # not those that have stayed the same
                long &= np.diff(np.searchsorted(last, start)) > 1
            longs.append((names[long], start[:-1][long], start[1:][long], np.full(long.sum(), turn)))
            last = start
            if len(names) == texts or turn + LONG_STEP >= TURNS:
                break
    parts = [np.concatenate(part) for part in zip(*longs, strict=True)] or [words[:0], *[window[:0]] * 3]
    return Symbols(window, sign, *short, *parts)


class Passages:
    """Symbols and windows of a slice of texts, as the rounds need them."""

    def __init__(self, texts: pa.Array) -> None:
        self.lists = split_words(texts)
        words = word_hashes(self.lists)
        self.symbols = recompress(words, self.lists.bounds)
        self.hashes = [Fingerprints(words, base) for base in _BASES]

    def text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lists.bounds, word, side="right") - 1

    def check(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.hashes[1](start, end).astype(np.uint32).view(np.int32)

    def symbol_rows(self) -> tuple[np.ndarray, ...]:
        """Name, check, text and place of the short symbols in use and the first long ones of each name in a text."""
        s = self.symbols
        used = np.unique(s.sign[s.sign >= 0])
        low, high = s.low[used], s.high[used]
        text = self.text_of(s.long_start)
        order = np.lexsort((s.long_start, s.long_name, text))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(text[order]) != 0) | (s.long_name[order][1:] != s.long_name[order][:-1])
        first = order[new]
        start, end = s.long_start[first], s.long_end[first]
        texts = np.concatenate([self.text_of(low), text[first]])
        place = (np.concatenate([low, start]) - self.lists.bounds[texts]) * TURNS
        place[len(low) :] += s.long_turn[first]
        name = np.concatenate([self.hashes[0](low, high), s.long_name[first]])
        return name, np.concatenate([self.check(low, high), self.check(start, end)]), texts, place

    def _in_slice(self, places: pa.Array, unit: int) -> np.ndarray:
        """Places in each text, given as lists, as places in the slice."""
        sizes = places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return places.flatten().to_numpy() + np.repeat(self.lists.bounds[:-1], sizes) * unit

    def split_windows(self, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """First words of the windows that repeat earlier ones for sure, and of those that may."""
        s, known = self.symbols, self._in_slice(known, TURNS)
        later = ~np.isin(s.long_start * TURNS + s.long_turn, known)
        edge = np.zeros(len(self.lists.ids) + 1, np.int64)
        np.add.at(edge, s.long_start[later], 1)
        np.add.at(edge, s.long_end[later] - WINDOW + 1, -1)
        copied = np.cumsum(edge)[s.window] > 0
        unique = np.append(np.isin(s.low * TURNS, known), False)[s.sign]
        return s.window[copied], s.window[~copied & ~unique]

    def window_rows(self, known: pa.Array) -> tuple[np.ndarray, ...]:
        """Name, check, text and place of the first of each open window in a text."""
        start = self.split_windows(known)[1]
        name, text = self.hashes[0](start, start + WINDOW), self.text_of(start)
        order = np.lexsort((start, name, text))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(text[order]) != 0) | (name[order][1:] != name[order][:-1])
        first = np.sort(order[new])
        start, text = start[first], text[first]
        return name[first], self.check(start, start + WINDOW), text, start - self.lists.bounds[text]

    def without_repeats(self, known: pa.Array, firsts: pa.Array, counts: np.ndarray) -> pa.StructArray:
        """The texts (of those that count) without repeated windows, and their numbers of words before and removed."""
        copied, open_ = self.split_windows(known)
        gone = np.concatenate([copied, open_[~np.isin(open_, self._in_slice(firsts, 1))]])
        gone = gone[counts[self.text_of(gone)]]
        edge = np.zeros(len(self.lists.ids) + WINDOW + 1, np.int64)
        np.add.at(edge, gone, 1)
        np.add.at(edge, gone + WINDOW, -1)
        kept = np.cumsum(edge)[: len(self.lists.ids)] == 0
        sizes = np.diff(self.lists.bounds)
        left = np.diff(np.concatenate([[0], np.cumsum(kept)])[self.lists.bounds])
        return pa.StructArray.from_arrays([join_words(self.lists, kept), pa.array(sizes), pa.array(sizes - left)], list(CLEANED.names))


def _symbol_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield place_rows(part, Passages(part.column("text")).symbol_rows())


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.filter(batch.column("doc").is_valid()), "text"):
            yield place_rows(part, Passages(part.column("text")).window_rows(part.column("known")))


@F.arrow_udf(CLEANED)
def _cleaned(doc: pa.Array, text: pa.Array, known: pa.Array, firsts: pa.Array) -> pa.Array:
    batch = pa.record_batch([doc, text, known, firsts], ["doc", "text", "known", "firsts"])
    done = []
    for part in slices(batch, "text") if len(text) else [batch]:
        counts = part.column("doc").is_valid().to_numpy(zero_copy_only=False)
        done.append(Passages(part.column("text")).without_repeats(part.column("known"), part.column("firsts"), counts))
    return pa.concat_arrays(done)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text of each row without the passages of ``WINDOW`` words or more that occur earlier.

    Earlier means in a text with a lower id, or before in the same text; what
    counts is the texts as given. The words left are joined by single spaces;
    ``n_words`` and ``n_removed`` count words before and removed. Texts without
    words, null ones too, become empty. Rows with a null id lose nothing, and
    no text loses anything to them. Rows that are equal keep the same words. If
    texts differ but share an id, repeats among them may stay.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    real = texts.where("doc is not null and text is not null")
    kind = place_schema(texts.schema["doc"].dataType)
    # Long symbols tell where they occur first; short ones only matter if they occur once.
    known = first_places(real.mapInArrow(_symbol_rows, kind), "known", (F.col("place") % TURNS > 0) | (F.col("times") == 1))
    joined = texts.join(known, "doc", "left")
    # No filter here: both uses of ``joined`` then share one shuffle of the texts.
    windows = joined.mapInArrow(_window_rows, kind)
    found = joined.join(first_places(windows, "firsts"), "doc", "left")
    cleaned = _cleaned.asNondeterministic()("doc", "text", "known", "firsts")
    rows = found.select("doc", cleaned.alias("cleaned"))
    return rows.select(F.col("doc").alias(id_col), F.col("cleaned.text").alias(text_col), "cleaned.n_words", "cleaned.n_removed")
