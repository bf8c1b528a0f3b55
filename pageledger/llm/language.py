"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes, learned
from labelled texts and then frozen. A byte seen in a context costs its share
there; an unseen one costs an escape and is then looked up in the next shorter
context, down to a flat code. The language whose tree codes the whole text in
the fewest bits wins.

The trees hold what was seen often enough: of each length, at most
``MOST_CONTEXTS`` contexts with their next byte over all languages. So their size
is bounded, however much text they were learned from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pageledger.llm.arrow_text import release_memory, slices, utf8
from pageledger.llm.staging import staged

ORDER = 4
FLAT_BITS = 8.0
UNDETERMINED = "und"
MOST_CONTEXTS = 1 << 20
# Bytes looked at together, and bytes whose contexts a task holds before it counts them.
CHUNK_BYTES = 1 << 16
HELD_BYTES = 1 << 23

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
# What keeps the last 0, 1, ... bytes of a number.
_LAST = np.array([(1 << 8 * length) - 1 for length in range(ORDER + 2)], np.uint64)
_BYTE = np.uint64(8)


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte with the ``ORDER`` bytes before it as one number, and its text's row; in chunks.

    A-Z count as a-z. Zero bytes stand before the start of a text.
    """
    starts, data = utf8(texts)
    for first in range(0, len(data), CHUNK_BYTES):
        place = np.arange(first, min(first + CHUNK_BYTES, len(data)))
        row = np.searchsorted(starts, place, side="right") - 1
        depth = place - starts[row]
        gram = _LOWER[data[place]]
        for back in range(1, ORDER + 1):
            before = _LOWER[data[np.maximum(place - back, 0)]]
            gram |= np.where(depth >= back, before, np.uint64(0)) << np.uint64(8 * back)
        yield gram, row


class Level(NamedTuple):
    """What is known of byte strings of one length: by string (sorted) and language, two costs in bits.

    ``bits`` codes the last byte after the others; ``escapes`` says that the next byte is new after the string.
    """

    strings: np.ndarray
    bits: np.ndarray
    escapes: np.ndarray

    def find(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which strings are known, and the rows of these."""
        row = np.minimum(np.searchsorted(self.strings, strings), len(self.strings) - 1)
        known = self.strings[row] == strings
        return known, row[known]


class LanguageModel(NamedTuple):
    """Languages, and a level for strings of 0 to ``ORDER`` + 1 bytes."""

    languages: tuple[str, ...]
    levels: tuple[Level, ...]


def freeze(languages: tuple[str, ...], length: np.ndarray, string: np.ndarray, language: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Costs from counts: how often a string of some length was seen in a language (by number)."""
    string = string.astype(np.uint64)
    strings = [np.unique(string[length == ORDER + 1])]
    for size in range(ORDER, 0, -1):
        longer = strings[0]
        strings.insert(0, np.unique(np.concatenate([string[length == size], longer >> _BYTE, longer & _LAST[size]])))
    strings.insert(0, np.zeros(1, np.uint64))
    bits = np.full((1, len(languages)), FLAT_BITS, np.float32)
    levels = []
    for size in range(1, ORDER + 2):
        own = length == size
        seen = np.zeros((len(strings[size]), len(languages)))
        seen[np.searchsorted(strings[size], string[own]), language[own]] = n[own]
        context = np.searchsorted(strings[size - 1], strings[size] >> _BYTE)
        total, kinds = np.zeros((2, len(strings[size - 1]), len(languages)))
        np.add.at(total, context, seen)
        np.add.at(kinds, context, seen > 0)
        room = total + kinds
        escapes = np.log2(np.where(kinds > 0, room, 1) / np.maximum(kinds, 1)).astype(np.float32)
        levels.append(Level(strings[size - 1], bits, escapes))
        shorter = bits[np.searchsorted(strings[size - 1], strings[size] & _LAST[size - 1])]
        coded = np.log2(np.maximum(room[context], 1) / np.maximum(seen, 1))
        bits = np.where(seen > 0, coded, escapes[context] + shorter).astype(np.float32)
    return LanguageModel(languages, (*levels, Level(strings[-1], bits, np.zeros_like(bits))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the grams of texts by language; a language's grams may come in several parts."""
    held: dict[str, list[np.ndarray]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            gram, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]).take(pa.array(np.zeros(len(gram), np.int64))), pa.array(gram.view(np.int64)), pa.array(n)],
                ["lang", "gram", "n"],
            )
        held.clear()

    size = 0
    for batch in batches:
        for rows in slices(batch, "text"):
            labels = rows.column(0).dictionary_encode()
            code = labels.indices.to_numpy()
            for gram, row in grams(rows.column(1)):
                for k in np.unique(code[row]):
                    held.setdefault(labels.dictionary[k].as_py(), []).append(gram[code[row] == k])
                size += len(gram)
                if size >= HELD_BYTES:
                    yield from counted()
                    size = 0
    yield from counted()
    release_memory()


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn a model from all labelled texts; rows with a null text or label are left out.

    Spark counts; the driver gets the strings that make up a share of at least
    (number of languages) / ``MOST_CONTEXTS`` of their language.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    whole = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    whole = staged(whole, "language-contexts")
    totals = whole.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = tuple(sorted(row["lang"] for row in totals.select("lang").collect()))
    ends = [F.struct(F.lit(size).alias("length"), F.col("gram").bitwiseAND(F.lit(int(_LAST[size]))).alias("string")) for size in range(1, ORDER + 2)]
    strings = whole.select("lang", "n", F.explode(F.array(*ends)).alias("end")).groupBy("lang", "end.length", "end.string").agg(F.sum("n").alias("n"))
    often = F.col("n") * MOST_CONTEXTS >= F.col("total") * len(languages)
    kept = strings.join(F.broadcast(totals), "lang").where(often).drop("total").toPandas()
    language = np.searchsorted(np.array(languages, object), kept["lang"].to_numpy(object))
    return freeze(languages, kept["length"].to_numpy(), kept["string"].to_numpy(), language, kept["n"].to_numpy())


def code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Bits that each text takes in each language."""
    total = np.zeros((len(texts), len(model.languages)))
    for gram, row in grams(texts):
        bits = np.zeros((len(gram), len(model.languages)), np.float32)
        left = np.arange(len(gram))
        for size in range(ORDER + 1, -1, -1):
            known, found = model.levels[size].find(gram[left] & _LAST[size])
            bits[left[known]] += model.levels[size].bits[found]
            left = left[~known]
            if not len(left):
                break
            known, found = model.levels[size - 1].find(gram[left] >> _BYTE & _LAST[size - 1])
            bits[left[known]] += model.levels[size - 1].escapes[found]
        heads = np.flatnonzero(np.diff(row, prepend=-1))
        total[row[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.float64)
    return total


def score_texts(model: LanguageModel, texts: pa.Array) -> list[tuple[str, float, float]]:
    """Language, confidence and bits per byte of each text.

    The confidence is the language's share when every code counts by its
    probability, with long texts brought down to 100 bytes. A text that is
    null or has no letter is ``und`` with confidence 0; so is any text if the
    model knows no language. Ties go to the first language by name.
    """
    starts, data = utf8(texts)
    sizes = np.diff(starts)
    out = [(UNDETERMINED, 0.0, FLAT_BITS)] * len(sizes)
    rows = np.flatnonzero(sizes)
    if not len(rows) or not model.languages:
        return out
    total = code_lengths(model, texts)[rows]
    latin = np.bitwise_or.reduceat((data | 32) - 97 < 26, starts[:-1][rows])
    best = total.argmin(1)
    excess = (total - total.min(1, keepdims=True)) * np.minimum(1, 100 / sizes[rows])[:, None]
    share = 1 / np.exp2(-excess).sum(1)
    for k, row in enumerate(rows):
        if latin[k] or any(map(str.isalpha, texts[row].as_py())):
            out[row] = (model.languages[best[k]], float(share[k]), float(total[k, best[k]] / sizes[row]))
    return out


def identify(model: LanguageModel, docs: DataFrame) -> Callable[[Column | str], Column]:
    """A column function: struct of ``lang``, ``score`` and ``bits_per_byte`` of a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("lang", StringType()), StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType())]

    @F.arrow_udf(StructType(fields))
    def identified(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [f for rows in slices(batch, "text") for f in score_texts(shared.value, rows.column(0))]
        release_memory()
        lang, score, bits = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(bits, pa.float64())],
            ["lang", "score", "bits_per_byte"],
        )

    return identified
