"""The corpus pipeline from end to end, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from pageledger.llm.jobs import documents

WORDS = {
    "en": "the river house small walks under bright morning while people garden after rain with their old friends quiet".split(),
    "de": "der Fluss Haus klein geht unter heller Morgen während Leute Garten nach Regen mit ihren alten Freunden ruhig".split(),
}


def sentences(pick, lang, count):
    return "\n".join(" ".join(pick.choices(WORDS[lang], k=12)) + "." for _ in range(count))


def test_stages_keep_clean_documents_only(spark, tmp_path):
    pick = random.Random(3)
    texts = [(k, sentences(pick, lang, 8), lang) for k in range(40) for lang in ["en" if k % 2 else "de"]]
    item = "water boils at one hundred degrees at the level of the sea"
    near = texts[3][1].replace("river", "stream", 1)
    passage = "\n".join(texts[4][1].split("\n")[:4])
    texts += [
        (50, texts[1][1], "en"),
        (51, f"{sentences(pick, 'en', 6)}\n{item}", "en"),
        (52, "12 34 -- 56", None),
        (53, None, "en"),
        (54, near, "en"),
        (55, f"{passage}\n{sentences(pick, 'de', 6)}", "de"),
    ]
    # Columns named as the stages name theirs inside must come through unchanged.
    rows = [(k, text, lang, "s", len(text or ""), f"note {k}", k) for k, text, lang in texts]
    schema = "doc_id long, text string, lang string, source string, n_chars long, found string, _found long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "the"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, str(tmp_path))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "found", "_found"]
        assert all(row.found == f"note {row.doc_id}" and row._found == row.doc_id for row in docs.collect())
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    every = {k for k, *_ in texts}
    assert set(kept["language"]) == every - {52, 53}
    assert set(kept["repeated lines"]) <= every - {50, 52, 53} and passage not in kept["repeated lines"][55]
    assert set(kept["benchmark leaks"]) == {*range(40), 55} | ({54} & set(kept["near duplicates"]))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == set(kept["benchmark leaks"])
