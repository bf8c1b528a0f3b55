"""Personal data and secrets in texts, found by rules and by a semi-Markov conditional random field.

Four kinds are defined by exact rules (``base_spans``). Further spans come from
a model that scores whole candidate spans: features describe a span's shape,
digit count, check digits and the word before it, not single characters. Spans
have at most ``MAX_ATOMS`` atoms (words, numbers, marks or spaces), and dynamic
programming chooses boundaries and kinds of a stretch of text jointly. Only
stretches of words with a digit, an ``@`` or an "(at)" are looked at, since no
other span is a candidate.

The model is fitted when first used, on made-up examples of each kind and of
harmless numbers, by the likelihood of their labels.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone", "iban", "secret")
# Atoms of the longest entity of each kind: an address of three names, "(at)" and five domain parts with a hyphen each
# side, 15 digits in pairs with signs between them, 34 characters in groups of four.
LONGEST = {"email": 21, "ip": 7, "card": 9, "phone": 18, "iban": 17, "secret": 12}
MAX_ATOMS = max(LONGEST.values())
# What follows the check digits of an IBAN by country: numbers of digits (n), letters (a) or either (c).
IBAN_FORMS = {
    "AT": "n16", "BE": "n12", "CH": "n5c12", "CZ": "n20", "DE": "n18", "DK": "n14", "ES": "n20", "FI": "n14", "FR": "n10c11n2",
    "GB": "a4n14", "GR": "n7c16", "HU": "n24", "IE": "a4n14", "IT": "a1n10c12", "LC": "a4c24", "LU": "n3c13", "MT": "a4n5c18",
    "NL": "a4n10", "NO": "n11", "PL": "n24", "PT": "n21", "RO": "a4c16", "SE": "n20", "SK": "n20",
}
IBAN_LENGTHS = {country: 4 + sum(map(int, re.findall("[0-9]+", form))) for country, form in IBAN_FORMS.items()}

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRACE = re.compile(r"[0-9@(\[](?:(?<=[0-9@])|[aA][tT][)\]])")
AT_SIGN = re.compile(r"[(\[][aA][tT][)\]]")
ADDRESS = re.compile(r"[\w.%+-]+ ?(?:@|[(\[][aA][tT][)\]]) ?[\w-]+(?:\.[\w-]+)+")
# From the last character of one part of a word to the next part.
INSIDE = re.compile(r"[\w.%+-][.%+-]?\w")
ATOM = re.compile(r"[^\W_]+|\s|[^\s\w]|_")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses: around each ``@``, as far back as local characters go, but not into the last one."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield Span("email", start, done)
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[Span]:
    """E-mail addresses, IPv4 addresses, card and phone numbers by their rules; a failed candidate is skipped whole."""
    spans = list(_emails(text))
    spans += [Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", *match.span()))
    return spans + [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def stretches(text: str) -> Iterator[tuple[int, int, str]]:
    """Runs of neighbouring words with a digit, ``@`` or "(at)": start, end and the last word with letters before them.

    An "(at)" that stands alone takes in the words on both sides.
    """
    words = list(re.finditer(r"\S+", text))
    traced = [TRACE.search(word[0]) is not None for word in words]
    if AT_SIGN.search(text):
        for k in [k for k, word in enumerate(words) if AT_SIGN.fullmatch(word[0])]:
            traced[max(k - 1, 0) : k + 2] = [True] * len(traced[max(k - 1, 0) : k + 2])
    start = end = -1
    cue = before = ""
    for word, trace in zip(words, traced, strict=True):
        # Some countries' account numbers have groups of letters only.
        if trace or (start >= 0 and word.start() == end + 1 and re.fullmatch("-|[A-Z]{4}", word[0])):
            if start >= 0 and word.start() == end + 1:
                end = word.end()
                continue
            if start >= 0:
                yield start, end, before
            start, end = word.span()
            before = cue
        elif letters := re.sub(r"[\W\d]+", "", word[0][-40:]):
            cue = letters.lower()
    if start >= 0:
        yield start, end, before


def span_features(text: str, cue: str) -> list[str]:
    """What the model knows of a candidate span."""
    digits = re.sub("[^0-9]", "", text)
    letters = sum(map(str.isalpha, text))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", text))
    out = [f"shape {shape[:16]}", f"digits {min(len(digits), 20)}", f"letters {min(letters, 8)}", f"cue {cue}", f"ends {shape[:1]}{shape[-1:]}"]
    out.append(f"cued {cue} {min(len(digits) // 4, 5)} {min(letters // 4, 5)}")
    if 13 <= len(digits) <= 19 and not letters:
        out.append(f"check digit {luhn(digits)}")
    if re.fullmatch(r"[0-9A-Za-z_-]{20,}", text) and digits and letters:
        out.append("long mixed word")
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?", text):
        out.append("country code and groups")
        if len(text.replace(" ", "")) == IBAN_LENGTHS.get(text[:2]):
            return ["country code, groups and length of its country"]
    out.append(f"address {ADDRESS.fullmatch(text) is not None}")
    return out


def made_up_examples(count: int = 320, seed: int = 7) -> list[tuple[str, str, list[tuple[str, int, int]]]]:
    """Invented stretches with the word before them and their spans, for fitting the model."""
    pick = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(pick.choices("0123456789", k=n))

    def word(n: int = 6) -> str:
        return "".join(pick.choices("abcdefghijklmnoprstuvwz", k=pick.randint(3, n)))

    def name(most: int) -> str:
        return pick.choice(".-_").join(word() + pick.choice(["", "", digits(2)]) for _ in range(pick.randint(1, most)))

    def address() -> str:
        domain = ".".join([*(word() + pick.choice(["", "", digits(1), f"-{word()}"]) for _ in range(pick.randint(1, 3))), pick.choice(["com", "org", "net", "de"])])
        return name(3) + pick.choice(["@", " (at) ", " [at] ", "(at)"]) + domain

    def iban() -> str:
        country = pick.choice(list(IBAN_FORMS))
        signs = {"n": "0123456789", "a": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "c": "0123456789" * 5 + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
        number = country + digits(2) + "".join("".join(pick.choices(signs[sign], k=int(n))) for sign, n in re.findall("([nac])([0-9]+)", IBAN_FORMS[country]))
        return pick.choice([number, *[" ".join(number[k : k + 4] for k in range(0, len(number), 4))] * 3])

    def card() -> str:
        body = pick.choice("3456") + digits(14)
        number = next(body + d for d in "0123456789" if luhn(body + d))
        return pick.choice([number, " ".join(number[k : k + 4] for k in range(0, 16, 4))])

    makers = {
        "email": lambda: (word(), address()),
        "ip": lambda: (word(), ".".join(str(pick.randint(0, 255)) for _ in range(4))),
        "card": lambda: (pick.choice(["card", word()]), card()),
        "phone": lambda: (
            pick.choice(["phone", "tel", "call", "mobile"]),
            pick.choice([f"+{digits(2)} {digits(3)} {digits(7)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}"]),
        ),
        "iban": lambda: (pick.choice(["iban", "account", word()]), iban()),
        "secret": lambda: (pick.choice(["token", "key", "secret", "password"]), "".join(pick.choices("0123456789abcdef", k=pick.choice([32, 40, 64])))),
    }
    def failing_card() -> str:
        body = digits(15)
        return next(body + d for d in "0123456789" if not luhn(body + d))

    harmless = (
        failing_card,
        failing_card,
        lambda: f"{digits(4)}-0{digits(1)}-1{digits(1)}",
        lambda: f"{digits(1)}.{digits(1)}",
        lambda: f"{digits(1)},{digits(3)}",
        lambda: digits(pick.randint(1, 16)),
        lambda: f"{word()}{digits(pick.randint(1, 4))}",
        lambda: f"{digits(2)}:{digits(2)}",
        lambda: f"v{digits(1)}.{digits(2)}.{digits(1)}",
        lambda: f"{word()} (at) {word()}",
    )
    out = []
    for k in range(count):
        kind = (*KINDS, None, None)[k % (len(KINDS) + 2)]
        cue, value = makers[kind]() if kind else (pick.choice([word(), "version", "token", "call"]), pick.choice(harmless)())
        lead, tail = pick.choice(["", "", '"', "(", f"{digits(2)} "]), pick.choice(["", "", ".", ",", '"', "!!", ")", f" {digits(3)}"])
        spans = [(kind, len(lead), len(lead) + len(value))] if kind else []
        out.append((lead + value + tail, cue, spans))
    return out


class Lattice:
    """All candidate spans of a stretch: spans of up to ``MAX_ATOMS`` atoms, by their first and last atom."""

    def __init__(self, text: str, cue: str, known: dict[str, int], learn: bool = False):
        self.atoms = [m.span() for m in ATOM.finditer(text)]
        self.edges: list[tuple[int, int]] = []
        self.features: list[list[int]] = []
        for i, (start, _) in enumerate(self.atoms):
            for j in range(i + 1, min(i + MAX_ATOMS, len(self.atoms)) + 1):
                span = text[start : self.atoms[j - 1][1]]
                if span[0].isspace() or span[-1].isspace() or not TRACE.search(span):
                    continue
                names = span_features(span, cue)
                if start and INSIDE.match(text, start - 1):
                    names.append("starts inside a word")
                if INSIDE.match(text, self.atoms[j - 1][1] - 1):
                    names.append("ends inside a word")
                ids = [known.setdefault(n, len(known)) for n in names] if learn else [known[n] for n in names if n in known]
                self.edges.append((i, j))
                self.features.append(ids)

    def scores(self, weights: np.ndarray) -> list[np.ndarray]:
        return [weights[ids].sum(0) for ids in self.features]


def _fit_step(lattice: Lattice, gold: dict[tuple[int, int], int], weights: np.ndarray, rate: float) -> None:
    """Move the weights up the gradient of the labels' log-likelihood, by the forward-backward sums."""
    scores, count = lattice.scores(weights), len(lattice.atoms)
    ahead, back = np.full(count + 1, -np.inf), np.full(count + 1, -np.inf)
    ahead[0] = back[count] = 0.0
    total = [np.logaddexp.reduce(s) for s in scores]
    into: list[list[int]] = [[] for _ in range(count + 1)]
    out_of: list[list[int]] = [[] for _ in range(count + 1)]
    for e, (i, j) in enumerate(lattice.edges):
        into[j].append(e)
        out_of[i].append(e)
    for j in range(1, count + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[lattice.edges[e][0]] + total[e] for e in into[j])])
    for i in range(count - 1, -1, -1):
        back[i] = np.logaddexp.reduce([back[i + 1], *(back[lattice.edges[e][1]] + total[e] for e in out_of[i])])
    for edge, ids, score in zip(lattice.edges, lattice.features, scores, strict=True):
        change = -np.exp(ahead[edge[0]] + score + back[edge[1]] - ahead[count])
        if edge in gold:
            change[gold[edge]] += 1
        if np.abs(change).max() > 1e-4:
            weights[ids] += rate * change


@cache
def model(epochs: int = 12) -> tuple[dict[str, int], np.ndarray]:
    """Feature numbers and their weights by kind."""
    known: dict[str, int] = {}
    examples = []
    for text, cue, spans in made_up_examples():
        lattice = Lattice(text, cue, known, learn=True)
        place = {(lattice.atoms[i][0], lattice.atoms[j - 1][1]): (i, j) for i, j in lattice.edges}
        examples.append((lattice, {place[start, end]: KINDS.index(kind) for kind, start, end in spans}))
    weights = np.full((len(known), len(KINDS)), -0.5)
    for epoch in range(epochs):
        for lattice, gold in examples:
            _fit_step(lattice, gold, weights, 0.5 / (1 + epoch / 4))
    return known, weights


def modelled_spans(text: str) -> list[Span]:
    """The best joint choice of spans and kinds; all other text scores nothing."""
    known, weights = model()
    spans = []
    for start, end, cue in stretches(text):
        lattice = Lattice(text[start:end], cue, known)
        best, chosen = [0.0], [None]
        into: dict[int, list[tuple[int, float, int]]] = {}
        for (i, j), score in zip(lattice.edges, lattice.scores(weights), strict=True):
            if (top := float(score.max())) > 0:
                into.setdefault(j, []).append((i, top, int(score.argmax())))
        for j in range(1, len(lattice.atoms) + 1):
            options = [(best[i] + top, i, kind) for i, top, kind in into.get(j, ())]
            value, *choice = max(options, default=(-np.inf,))
            best.append(max(best[-1], value))
            chosen.append(choice if value > best[-2] else None)
        j = len(lattice.atoms)
        while j:
            if chosen[j]:
                i, kind = chosen[j]
                spans.append(Span(KINDS[kind], start + lattice.atoms[i][0], start + lattice.atoms[j - 1][1]))
                j = i
            else:
                j -= 1
    return spans


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Base spans, and all spans: the base ones and those modelled ones that touch none; by kind, then start."""
    if not text or not TRACE.search(text):
        return [], []
    base = sorted(base_spans(text), key=lambda s: (KINDS.index(s.kind), s.start))
    taken = sorted((s.start, s.end) for s in base)
    more = [s for s in modelled_spans(text) if not any(a < s.end and s.start < b for a, b in taken)]
    return base, sorted(base + more, key=lambda s: (KINDS.index(s.kind), s.start))


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


@F.arrow_udf(StructType([StructField("base", _SPANS), StructField("all", _SPANS)]))
def personal_data(texts: pa.Array) -> pa.Array:
    """Column function: struct of ``base`` and ``all`` spans (kind, start, end in code points).

    Null, empty and harmless texts have none. A modelled span never replaces or
    overlaps a base one; base spans of different kinds may overlap.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    rows = [find_spans(text.as_py()) for text in texts]
    columns = [pa.array([[s._asdict() for s in row[k]] for row in rows], pa.list_(span)) for k in (0, 1)]
    return pa.StructArray.from_arrays(columns, ["base", "all"])


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
