"""Near duplicates, fingerprints and repeated lines against brute force on small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from corpus_pipeline import keep_one_of_near_duplicates
from pageledger.llm.arrow_text import hash_shingles, hash_words
from pageledger.llm.components import connected_components
from pageledger.llm.fingerprints import fingerprint, fingerprint_texts, likeness
from pageledger.llm.near_duplicates import Partition, near_duplicate_groups
from pageledger.llm.repeated_lines import drop_repeated_lines


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingles(text):
    own = words(text)
    return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def grouped(texts):
    """Set size and least linked id of each text, by comparing all pairs."""
    sets = {k: shingles(t) for k, t in enumerate(texts, 1)}
    least = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a, b in ((a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]):
            if least[a] != least[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {k: (len(sets[k]), least[k]) for k in sets}


def edited_copies(seed):
    """Invented texts of many lengths with chains of edited copies."""
    pick = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(40)]
    texts = []
    for size in (2, 5, 7, 20, 60, 130) * 2:
        text = pick.choices(vocabulary, k=size)
        for _ in range(9):
            copy = list(text)
            for _ in range(pick.randint(0, max(1, size // 25))):
                copy[pick.randrange(size)] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
            text = copy if pick.random() < 0.4 else text
    return texts


def test_groups_equal_brute_force(make_docs):
    texts = [*edited_copies(1), None, "", " \n", "One", "one", "ONE two"]
    found = near_duplicate_groups(make_docs(texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == grouped(texts)


def test_groups_of_an_empty_table(make_docs):
    assert near_duplicate_groups(make_docs(["a"]).where("false")).count() == 0


def test_repeated_rows_are_kept_once(spark, make_docs):
    docs = make_docs(["one text", "another text", "one text"])
    kept = keep_one_of_near_duplicates(spark, docs.union(docs), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2] and kept.columns == docs.columns


def test_linked_sets_share_a_signature():
    """Also with segments exchanged, as long as the plan has no negative slack."""
    random_ = np.random.default_rng(5)
    for size in (70, 100, 127):
        plain = Partition(6, 0.6)
        exchanged = Partition(6, 0.6, given_up=(1, 2, 3), deepened=(7, 8, 9))
        whole = np.unique(random_.integers(0, 2**63, size).astype(np.uint64))
        drop = len(whole) // 4
        for plan in (plain, exchanged):
            if plan.slack(whole) >= 0:
                assert np.intersect1d(plan.signatures(whole)[0], plan.signatures(whole[drop:])[0]).size


def test_hashes_tell_words_and_shingles_apart():
    texts = ["Hello  World a\x0bb", "", None, " x ", "hello world A b c", "one two three four five six", "é ß z\n"]
    column = pa.array(texts)
    seen = {}
    for found, parts in ((hash_words(column), words), (hash_shingles(column), None)):
        for k, text in enumerate(texts):
            own = found.words[found.bounds[k] : found.bounds[k + 1]]
            want = parts(text) if parts else [s for s in [tuple(words(text)[i : i + 5]) for i in range(max(1, len(words(text)) - 4))] if s]
            assert len(own) == len(want)
            assert all(seen.setdefault(w, h) == h for w, h in zip(want, own, strict=True))
    assert len(set(seen.values())) == len(seen)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(1, 60)] + [(101, 100)], "high long, low long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {k: 1 for k in range(2, 61)} | {101: 100}


def test_fingerprints_estimate_weighted_jaccard():
    pick = random.Random(3)
    errors = []
    for trial in range(150):
        left = [f"w{trial}.{pick.randrange(80)}" for _ in range(200)]
        cut = pick.randrange(200)
        right = left[:cut] + [f"v{trial}.{pick.randrange(80)}" for _ in range(200 - cut)]
        a, b = Counter(left), Counter(right)
        exact = sum((a & b).values()) / sum((a | b).values())
        errors.append(likeness(*fingerprint_texts(pa.array([" ".join(left), " ".join(right)]))) - exact)
    assert abs(np.mean(errors)) < 0.02 and np.mean(np.abs(errors)) < 0.07


def test_fingerprints_of_odd_texts(odd_docs):
    rows = [r[0] for r in odd_docs.orderBy("doc_id").select(fingerprint("text")).collect()]
    assert rows[:7] == rows[7:] and rows[:3] == ["", "", ""] and all(len(r) == 128 for r in rows[3:7])
    assert likeness("", "") == 1 and likeness("", rows[3]) == 0


def test_later_passages_go_and_no_line_is_lost(make_docs):
    passage = "alpha\nbeta\ngamma\ndelta"
    texts = [f"x\n{passage}\ny", f"p\n\n{passage}\nq", "alpha\nbeta", f"{passage}\n{passage}", "solo", "solo", None]
    found = [r["text"] for r in drop_repeated_lines(make_docs(texts)).orderBy("doc_id").collect()]
    assert found == [texts[0], "p\n\nq", "alpha\nbeta", "", "solo", "", None]


def test_repeated_lines_keep_rows_and_columns(odd_docs):
    found = drop_repeated_lines(odd_docs)
    assert found.columns == odd_docs.columns and found.count() == odd_docs.count()
    assert drop_repeated_lines(odd_docs.where("false")).count() == 0


def test_passages_within_long_lines_go(make_docs):
    """Invented sentences; the passage lies within one paragraph of each text, with other sentences around it."""
    def sentences(topic):
        return [f"Sentence {k} of the {topic} goes on for a while with words." for k in ("one", "two", "three", "four")]

    passage, own, other = (" ".join(sentences(topic)) for topic in ("passage", "first text", "second text"))
    texts = [f"{own} {passage}\nend", f"{other} {passage} {own[:50]}\n\nlast", f"{other[:60]}\n  \n{passage}\nlast", f"By Mr. J. R. Smith. {other[:110]}", f"By Mr. J. R. Jones. {own[:110]}"]
    found = [r["text"] for r in drop_repeated_lines(make_docs(texts)).orderBy("doc_id").collect()]
    assert found == [texts[0], f"{other} {own[:50]}\n\nlast", f"{other[:60]}\n  \nlast", *texts[3:]]


def test_first_of_overlapping_windows_stays(make_docs):
    texts = ["\n".join(["again"] * 5), "\n".join("abcabcab"), "\n".join(["again"] * 4)]
    found = [r["text"] for r in drop_repeated_lines(make_docs(texts)).orderBy("doc_id").collect()]
    assert found == ["\n".join(["again"] * 3), "\n".join("abc"), ""]


def plainly_cut(texts):
    """Texts of one-letter lines without repeated windows, by a dictionary of the first ones."""
    first, out = {}, []
    for doc, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for nth in range(max(1, len(lines) - 2)):
            window = tuple(lines[nth : nth + 3])
            own, at = first.setdefault(window, (doc, nth))
            if (own, at) != (doc, nth):
                gone.update(range(max(nth, at + 3) if own == doc else nth, nth + len(window)))
        out.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    return out


def test_repeated_lines_equal_plain_search(make_docs):
    pick = random.Random(8)
    texts = ["\n".join(pick.choices("abcd", k=pick.randint(1, 14))) for _ in range(120)]
    found = [r["text"] for r in drop_repeated_lines(make_docs(texts)).orderBy("doc_id").collect()]
    assert found == plainly_cut(texts)
