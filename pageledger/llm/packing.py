"""Best-fit packing of tokenised documents into training sequences of fixed length.

How pieces combine depends on their lengths alone, so packing is planned on
the counts of each length: single lengths, pairs and triples that exactly fill
the gap beside a piece are taken while there are pieces of these lengths, and
what is left goes by best fit, longest first. The plan says which copies of a
length go to which sequences; pieces find their places by their rank among
those of equal length. Only the counts pass through the driver.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pageledger.llm.arrow_text import release_memory, slices
from pageledger.llm.staging import staged

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
CACHED_WORDS = 400_000
# Texts of these characters are split into words in the same way by either library.
_UNUSUAL = re.compile("[^\t\n\r -~\u00a1-\u024f]")
# White space that belongs to more than the words beside it.
_LONG_SPACE = re.compile(r"\s{3}|\s\s\Z")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level tokenizer file as bytes; ids order the merges.

    The file writes bytes as characters: printable ones as themselves, the rest
    from U+0100 on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, w)): k for w, k in content["model"]["vocab"].items() if w not in special}


class WordCache:
    """Token ids of texts, as little-endian 32-bit integers, by looking up the words they are split into.

    Byte-level merging never crosses a space before a word, so a word has the
    same ids in every text. Texts with long runs of white space are encoded as
    a whole, and those with other than Latin characters or with a token that was
    added to the vocabulary (such as ``<|endoftext|>``) by the tokenizer itself.
    When the cache is full, further words are encoded each time.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.own_work = re.compile("|".join([_UNUSUAL.pattern, *added]))
        ranks = byte_ranks(tokenizer_file)
        self.merges = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.ids: dict[str, bytes] = {}

    def _merged(self, text: str) -> bytes:
        ids = self.merges.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """Ids of a word that follows a space, or that begins with its line feed."""
        found = self.ids.get(word)
        if found is None:
            found = self._merged(word if word[:1] == "\n" else f" {word}")
            if len(self.ids) < CACHED_WORDS:
                self.ids[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if self.own_work.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _LONG_SPACE.search(text):
            return self._merged(text)
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            return self._merged(first) + b"".join(map(self.ids.__getitem__, words))
        except KeyError:
            return self._merged(first) + b"".join(map(self._word, words))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str) -> DataFrame:
    """One row per piece of each document, with its rank ``nth`` among the pieces of its length in its task ``part``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part = WordCache(tokenizer_file), TaskContext.get().partitionId()
        seen = [0] * (SEQUENCE_TOKENS + 1)
        for batch in batches:
            for rows in slices(batch, "text"):
                out: list[tuple] = []
                encoded = [cache.encode(text or "") for text in rows.column(1).to_pylist()]
                for doc, ids in zip(rows.column(0).to_pylist(), encoded, strict=True):
                    ids += END_OF_TEXT.to_bytes(4, "little")
                    end, total, piece = (len(ids) // 4 - 1) % SEQUENCE_TOKENS + 1, len(ids) // 4, 0
                    start = 0
                    while start < total:
                        length = end - start
                        out.append((doc, piece, start, length, zlib.crc32(ids[4 * start : 4 * end]), part, seen[length]))
                        seen[length] += 1
                        start, end, piece = end, end + SEQUENCE_TOKENS, piece + 1
                types = (rows.schema.types[0], pa.int32(), *[pa.int64()] * 5)
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "piece", "start", "length", "ids_crc32", "part", "nth"])
        del cache
        release_memory()

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc {kind}, piece int, start long, length long, ids_crc32 long, part long, nth long"
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


Group = tuple[tuple[tuple[int, int], ...], int]  # (length, copies) of each sequence, and the number of sequences


def _fill(gap: int, stock: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three lengths in stock that add up to ``gap``, the longest first."""
    if stock[gap]:
        return (gap,)
    have = np.flatnonzero(stock[: gap + 1])
    have = have[have > 0][::-1]
    pairs = have[stock[gap - have] > 0]
    for b in pairs:
        c = gap - b
        if b != c or stock[b] > 1:
            return (int(b), int(c))
    for b in have:
        rest = gap - b
        seconds = have[have <= min(b, rest - 1)]
        for c in seconds[stock[rest - seconds] > 0]:
            need = (int(b), int(c), int(rest - c))
            if all(stock[x] >= need.count(x) for x in need):
                return need
    return None


def plan_packing(counts: np.ndarray, room: int = SEQUENCE_TOKENS) -> list[Group]:
    """Combine pieces, given the number of each length from 0 to ``room``, into as few sequences as it can."""
    stock = counts.astype(np.int64).copy()
    groups: list[Group] = [(((room, 1),), int(stock[room]))] if stock[room] else []
    stock[room] = 0

    def runs(lengths: tuple[int, ...]) -> tuple[tuple[int, int], ...]:
        return tuple((x, lengths.count(x)) for x in sorted(set(lengths), reverse=True))

    for length in range(room - 1, 0, -1):
        while stock[length]:
            stock[length] -= 1
            others = _fill(room - length, stock)
            stock[length] += 1
            if others is None:
                break
            pattern = runs((length, *others))
            times = min(int(stock[x]) // k for x, k in pattern)
            for x, k in pattern:
                stock[x] -= times * k
            groups.append((pattern, times))
    open_: dict[int, list[Group]] = {}

    def put(pattern: tuple, times: int, gap: int) -> None:
        if times:
            open_.setdefault(gap, []).append((pattern, times))

    for length in range(room - 1, 0, -1):
        left = int(stock[length])
        for gap in sorted(g for g in open_ if g >= length):
            each = gap // length
            while left and open_.get(gap):
                pattern, times = open_[gap].pop()
                filled = min(times, left // each)
                put((*pattern, (length, each)), filled, gap - each * length)
                left -= filled * each
                rest = left if filled < times else 0
                if rest:
                    put((*pattern, (length, rest)), 1, gap - rest * length)
                    left = 0
                put(pattern, times - filled - bool(rest), gap)
        if left:
            each = room // length
            put(((length, each),), left // each, room - each * length)
            put(((length, left % each),), int(left % each > 0), room - left % each * length)
    return groups + [group for gap in sorted(open_) for group in open_[gap]]


def slots(groups: list[Group]) -> np.ndarray:
    """For each length and group that uses it: length, first rank, copies a sequence, first sequence, offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in groups:
        offset = 0
        for length, copies in pattern:
            rows.append((length, used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``SEQUENCE_TOKENS`` tokens.

    A document is its token ids and an end-of-text id; a null or empty text is
    that id alone. Only longer documents are cut, so that every piece but the
    first is full. One row per piece: id, ``piece``, ``start`` and ``length``
    in the document, ``ids_crc32``, ``sequence_id`` and ``offset`` there.
    Repeated rows are packed as often as they occur.
    """
    pieces = staged(tokenized_pieces(docs, tokenizer_file, id_col, text_col), "pieces")
    parts = pieces.groupBy("part", "length").count()
    counts = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(slots(plan_packing(counts)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(parts.select("part", "length", F.coalesce(before, F.lit(0)).alias("before")), ["part", "length"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        starts = table[:, 0] * (1 << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            slot = table[np.searchsorted(starts, length * (1 << 48) + rank, side="right") - 1].reshape(-1, 5)
            nth, copies = rank - slot[:, 1], np.maximum(slot[:, 2], 1)
            columns = [*batch.columns[:-1], pa.array(slot[:, 3] + nth // copies), pa.array(slot[:, 4] + nth % copies * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    rows = ranked.select("doc", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return rows.mapInArrow(place, schema).withColumnRenamed("doc", id_col)
