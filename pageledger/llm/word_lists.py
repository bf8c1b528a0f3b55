"""Texts as lists of words, and back.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; letter case counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordLists(NamedTuple):
    """All words of many texts in a row; text i has those from bounds[i] to bounds[i + 1]. Equal words have equal ids."""

    words: pa.Array
    ids: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> WordLists:
    """The words of each text; none for null."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words, ends = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    ends -= ends[0]
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not real.all():  # white space at either end of a text
        words = words.filter(pa.array(real))
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
    coded = words.dictionary_encode()
    return WordLists(words, coded.indices.to_numpy().astype(np.int64), coded.dictionary, ends)


def join_words(split: WordLists, kept: np.ndarray) -> pa.Array:
    """The texts of the kept words (a flag for each), joined by single spaces."""
    ends = np.concatenate([[0], np.cumsum(kept)])[split.bounds]
    words = split.words if kept.all() else split.words.filter(pa.array(kept))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
