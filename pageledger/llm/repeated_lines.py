"""Removal of passages that repeat across a corpus, by overlapping windows of three lines or sentences.

A line of more than ``LONG_LINE`` characters is often a whole paragraph, so it
is split at its sentence ends; a shorter line is one unit. Every run of three
consecutive units is hashed and grouped over all texts. The first occurrence
of a window (lowest document id, then position) stays; every later one is
removed, as far as it doesn't overlap that first one, and overlapping removals
merge. The first occurrence of any unit is never removed, so none vanishes from
the corpus.

Blank lines are no part of windows and stay. A text of one or two units forms
a single window of them all, so whole copies of short texts go too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pageledger.llm.arrow_text import mix, release_memory, slices
from pageledger.llm.first_places import first_places, place_rows, place_schema

WINDOW_UNITS = 3
LONG_LINE = 120
# One or two letters before a full stop are mostly an initial or a title ("Mr. J. R. Smith") and end no sentence.
SENTENCE_END = re.compile(r"""[.!?…。！？](?:(?<=[^\s.]{3}[.!?…])["'”’»)\]]?[ \t]|(?<=[。！？])[」』”’]?)""")


def line_units(line: str) -> list[str]:
    """The parts of a line that count as one unit each; joined, they give the line."""
    if len(line) <= LONG_LINE:
        return [line]
    ends = [match.end() for match in SENTENCE_END.finditer(line)]
    return [line[start:end] for start, end in zip([0, *ends], [*ends, len(line)], strict=True)]


class Windows(NamedTuple):
    """All windows of many texts: two hashes, the text's number and the first unit's among those with ink."""

    name: np.ndarray
    check: np.ndarray
    text: np.ndarray
    nth: np.ndarray


def unit_windows(texts: pa.Array) -> Windows:
    """Hash the units with ink of each text, without the space around them, and then each window."""
    found, bounds = [], [0]
    for text in texts:
        for line in (text.as_py() or "").split("\n"):
            found += [blake2b(ink.encode(), digest_size=8).digest() for unit in line_units(line) if (ink := unit.strip())]
        bounds.append(len(found))
    units = np.append(np.frombuffer(b"".join(found), np.uint64), np.zeros(WINDOW_UNITS, np.uint64))
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, np.maximum(sizes - WINDOW_UNITS + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.asarray(bounds)[text] + nth
    name, check = np.zeros((2, len(text)), np.uint64)
    for k in range(WINDOW_UNITS):
        unit = np.where(k < sizes[text], units[at + k], np.uint64(0))
        name, check = mix(name * np.uint64(3) + unit), mix(check * np.uint64(5) + ~unit)
    return Windows(name, check.astype(np.uint32).view(np.int32), text, nth)


def first_in_text(windows: Windows) -> np.ndarray:
    """For each window, the number of the first one in its text that is equal."""
    order = np.lexsort((windows.nth, windows.name, windows.text))
    text, name = windows.text[order], windows.name[order]
    new = np.append(True, (text[1:] != text[:-1]) | (name[1:] != name[:-1]))[: len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            windows = unit_windows(part.column("text"))
            own = first_in_text(windows) == np.arange(len(windows.nth))
            yield place_rows(part, tuple(column[own] for column in windows))
        release_memory()


def cut_units(text: str, gone: set[int]) -> str:
    """The text without the given units with ink; a line goes whole if none of its units is left."""
    kept, nth = [], 0
    for line in text.split("\n"):
        left, cut = [], False
        for unit in line_units(line):
            ink = bool(unit.strip())
            if ink and nth in gone:
                cut = True
            else:
                left.append(unit)
            nth += ink
        rest = "".join(left)
        if not cut:
            kept.append(line)
        elif rest.strip():
            kept.append(rest.rstrip())
    return "\n".join(kept)


def repeated_units(windows: Windows, firsts: pa.Array) -> dict[int, set[int]]:
    """The units to remove by text, given where each text holds first windows (null: it keeps all)."""
    owners = np.repeat(np.arange(len(firsts)), firsts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    kept = owners << 32 | firsts.flatten().to_numpy()
    judged = firsts.is_valid().to_numpy(zero_copy_only=False)[windows.text]
    first = np.isin(windows.text << 32 | windows.nth, kept)
    own = first_in_text(windows)
    start = np.where(first[own], np.maximum(windows.nth, windows.nth[own] + WINDOW_UNITS), windows.nth)
    later = np.flatnonzero(judged & ~first)
    gone: dict[int, set[int]] = {}
    for text, unit, end in zip(*(x[later].tolist() for x in (windows.text, start, windows.nth + WINDOW_UNITS)), strict=True):
        gone.setdefault(text, set()).update(range(unit, end))
    return gone


@F.arrow_udf(StringType())
def without_repeats(texts: pa.Array, firsts: pa.Array) -> pa.Array:
    """The texts without their repeated windows."""
    out = []
    batch = pa.record_batch([texts, firsts], ["text", "firsts"])
    for part in slices(batch, "text"):
        gone = repeated_units(unit_windows(part.column(0)), part.column(1))
        own = part.column(0).to_pylist()
        out.append(pa.array([cut_units(text, gone[k]) if gone.get(k) else text for k, text in enumerate(own)], pa.string()))
    release_memory()
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text; all rows and other columns stay as they are.

    A text that repeats earlier ones throughout becomes empty or blank. Rows
    with a null id or text pass unchanged, and so does an empty table. Equal
    ids count as one document.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null and text is not null")
    windows = texts.mapInArrow(_window_rows, place_schema(docs.schema[id_col].dataType))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"))
    joined = rows.join(first_places(windows, "firsts"), "doc", "left")
    firsts = F.when(F.col("doc").isNotNull(), F.coalesce("firsts", F.array().cast("array<long>")))
    cut = without_repeats(F.col("row").getField(text_col), firsts)
    return joined.select(*(cut.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))
