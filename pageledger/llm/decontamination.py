"""Benchmark decontamination by pigeonhole edit matching.

A test item may occur in a text with a few edits. With an error budget of k
edits, an item cut into k + 1 pieces has at least one piece without an edit in
every such occurrence. Exact hits of all pieces are found in one pass over a
text (Aho-Corasick), and the surroundings of each hit are verified with Myers'
bit-parallel edit distance.

Texts and items are compared by their words: lower case, with every run of
other characters counted as one space. An item matches at word boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# One edit is allowed for every so many characters of an item.
CHARS_PER_EDIT = 16
# The most item text that one pass over the documents holds in each task.
BLOCK_BYTES = 16 << 20
_SEPARATORS = re.compile(r"[\W_]+")


def comparable(text: str) -> str:
    """The words of a text in lower case, with one space before, between and after them."""
    return f" {_SEPARATORS.sub(' ', text.lower()).strip()} "


def edit_budget(item: str) -> int:
    return len(item) // CHARS_PER_EDIT


def cut(item: str) -> list[tuple[int, str]]:
    """The pieces of an item with their offsets: one more than its error budget."""
    count = edit_budget(item) + 1
    marks = [len(item) * k // count for k in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(marks, marks[1:], strict=False)]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    last = 1 << (len(item) - 1)
    full = (last << 1) - 1
    masks: dict[str, int] = {}
    for k, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << k
    rises, falls, distance = full, 0, len(item)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | falls
        diagonal = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(vertical | up) & full, up & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemIndex:
    """An automaton over the pieces of all items."""

    def __init__(self, items: list[str]):
        self.items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            for offset, piece in cut(item):
                pieces.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, tuple[int, int]]:
        """For every item within its budget in the comparable ``text``: the smallest distance and its end."""
        found: dict[int, tuple[int, int]] = {}
        if not self.items:
            return found
        seen = set()
        for end, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                start = end + 1 - size - offset
                item = self.items[number]
                if found.get(number, (1,))[0] == 0 or (number, start) in seen:
                    continue
                seen.add((number, start))
                budget = edit_budget(item)
                low = max(0, start - budget)
                if text.startswith(item, max(0, start)):
                    found[number] = (0, start + len(item))
                    continue
                distance, at = best_match(item, text[low : start + len(item) + budget])
                if distance <= min(budget, found.get(number, (budget,))[0]):
                    found.setdefault(number, (distance, low + at))
                    found[number] = min(found[number], (distance, low + at))
        return found


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 1
) -> DataFrame:
    """One row per document and test item found in it: ids, edit ``distance`` and ``end_word``.

    ``end_word`` counts the document's words up to the end of the best match.
    ``items`` has ``item_id`` and ``text``. Null, empty and wordless texts and
    items match nothing, nor do items with fewer than ``least_words`` words;
    items with equal words all match. The items are taken
    in blocks of bounded size, each with a pass of its own over the documents.
    """
    spark = docs.sparkSession
    worded = items.where(F.length("text") > 0).select("item_id", "text")
    total = worded.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc {docs.schema[id_col].dataType.simpleString()}, item_id {id_type}, distance int, end_word int"

    def scan(block: int) -> DataFrame:
        ids: dict[str, list] = {}
        for row in worded.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toLocalIterator():
            words = comparable(row["text"])
            if len(words.split()) >= max(1, least_words):
                ids.setdefault(words, []).append(row["item_id"])
        shared = spark.sparkContext.broadcast(ids)

        def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(list(shared.value))
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                    words = comparable(text.as_py() or "")
                    for number, (distance, end) in index.search(words).items():
                        end_word = len(words[:end].split())
                        rows += [(doc.as_py(), item, distance, end_word) for item in shared.value[index.items[number]]]
                columns = zip(*rows, strict=True) if rows else ((), (), (), ())
                types = (batch.schema.types[0], item_type, pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc", "item_id", "distance", "end_word"]
                )

        return docs.select(id_col, text_col).mapInArrow(matches, schema)

    item_type = to_arrow_type(items.schema["item_id"].dataType)
    found = scan(0)
    for block in range(1, blocks):
        found = found.unionByName(scan(block))
    return found.withColumnRenamed("doc", id_col)
