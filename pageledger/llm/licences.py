"""Licence scan by canonical digests.

A text is normalised (case, punctuation, white space, copyright lines,
equivalent spellings) and hashed; the digest is looked up among the digests of
known licence texts, which are normalised in the same way. Looked up are each
whole document and each of its lines, so that licence files as well as licence
notices within other texts are found. The longer standard texts lie in
``licence_texts``, one file per SPDX identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

# Licence notices and short licence texts by SPDX identifier.
KNOWN_TEXTS: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    (
        "MIT",
        """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    ),
)

# Words that count as another: other spellings and abbreviations.
SAME_WORDS: dict[str, str] = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "authorisation": "authorization",
    "organisation": "organization",
    "favour": "favor",
    "merchantibility": "merchantability",
    "v": "version",
    "https": "http",
}
_COPYRIGHT_LINE = re.compile(r"\s*(?:copyright\s*(?:\(c\)|©|\d)|\(c\)\s|©|all rights reserved\W*$)", re.IGNORECASE)
TITLE_WORDS = 12
_END_OF_TERMS = re.compile(r"^\s*END OF TERMS AND CONDITIONS\s*$", re.MULTILINE)
_SEPARATORS = re.compile(r"[\W_]+")


def canonical_lines(text: str) -> list[str]:
    """The words of each line in lower case, one space apart; copyright lines are empty."""
    out = []
    for line in text.split("\n"):
        words = _SEPARATORS.sub(" ", line.lower()).split()
        out.append("" if _COPYRIGHT_LINE.match(line) else " ".join([SAME_WORDS.get(w, w) for w in words]))
    return out


def digest(words: str) -> bytes:
    return blake2b(words.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def whole_digest(lines: list[str]) -> bytes:
    return digest(" ".join([line for line in lines if line]))


@F.arrow_udf(ArrayType(BinaryType()))
def digests(texts: pa.Array) -> pa.Array:
    """Digests of the whole text and then of each line; null for lines without words."""
    out = []
    for text in texts.to_pylist():
        lines = canonical_lines(text or "")
        out.append([whole_digest(lines), *[digest(line) if line else None for line in lines]])
    return pa.array(out, pa.list_(pa.binary()))


def standard_texts() -> tuple[tuple[str, str], ...]:
    """Whole licence texts by SPDX identifier."""
    texts = [f for f in files("pageledger.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return tuple((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts)


def usual_forms(text: str) -> Iterator[str]:
    """A licence with and without its title lines, and with and without the advice that follows its terms."""
    end = _END_OF_TERMS.search(text)
    for form in (text, text[: end.end()], text[: end.start()]) if end else (text,):
        yield form
        paragraphs = re.split(r"\n\s*\n", form.strip())
        while len(paragraphs) > 1 and len(paragraphs[0].split()) <= TITLE_WORDS:
            yield "\n".join(paragraphs := paragraphs[1:])


def known_digests(spark: SparkSession, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """One row per form of a known text (all that are shipped by default): its digest and the licence it stands for."""
    texts = (*KNOWN_TEXTS, *standard_texts()) if texts is None else texts
    rows = {(whole_digest(canonical_lines(form)), licence) for licence, text in texts for form in usual_forms(text)}
    return spark.createDataFrame(sorted(rows), "digest binary, licence string")


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it.

    ``whole_text`` says whether the document is nothing but the licence;
    ``lines`` numbers the lines (from 0) that are a notice of it. Documents
    without a licence, with null, empty or blank text have no row. ``known``
    is a reference list of fixed size, which every task gets.
    """
    pieces = docs.select(F.col(id_col), F.posexplode(digests(F.col(text_col))).alias("at", "digest"))
    found = pieces.join(F.broadcast(known), "digest")
    numbered = F.sort_array(F.collect_set(F.when(F.col("at") > 0, F.col("at") - 1)))
    return found.groupBy(id_col, "licence").agg((F.min("at") == 0).alias("whole_text"), numbered.alias("lines"))
