"""The corpus pipeline on documents made up here: toxic texts and copies go,
clean documents stay, and every stage but the last keeps the columns."""

from __future__ import annotations

import random

import corpus_pipeline
from overage_audit.llm import toxicity
from overage_audit.llm.common import table


VOCABULARY = ["".join(random.Random(i).choices("abcdefgh", k=5)) for i in range(200)]


def words(seed, n):
    return random.Random(seed).choices(VOCABULARY, k=n)


def corpus(spark, folder):
    """'blargh' stands for an insult. Every third text has it in four places."""
    rows = []
    for i in range(240):
        text = words(i, 150 + i)
        if i % 3 == 0:
            for place in random.Random(i).sample(range(len(text)), 4):
                text[place] = "blargh"
        rows.append((i, " ".join(text), f"s{i % 2}", "en", 7, "kept", None))
    rows += [(1000, rows[1][1], "s0", "en", 7, None, 1.5), (1001, rows[2][1] + " more", None, None, None, None, None),
             (1002, None, None, None, None, None, None), (1003, "", "s1", "en", 0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, keys string, toxic_score double")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages(spark, tmp_path):
    corpus(spark, str(tmp_path))
    docs = table(spark, str(tmp_path), "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).persist()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == "BPE encoding"
    clean = {i for i in range(240) if i % 3} | {1000, 1001, 1002, 1003}
    assert len(kept["toxicity"] ^ clean) <= 12
    # Of equal texts, also null and empty ones, the largest id stays; of similar ones the smallest.
    assert kept["exact dedup"] == kept["toxicity"] - {1, 1002}
    assert kept["n-gram Jaccard join"] == kept["exact dedup"] - {1001}
    assert kept["BPE encoding"] == kept["mixing sources"] <= kept["n-gram Jaccard join"]
    assert all(r.n_tokens == len(r.token_ids) for r in docs.collect())


def test_scores_of_odd_tables(spark, tmp_path):
    corpus(spark, str(tmp_path))
    docs, labels = (table(spark, str(tmp_path), name) for name in ("documents", "labels"))
    twice = docs.filter("doc_id > 230").union(docs.filter("doc_id > 230"))
    scored = toxicity.score_texts(twice, labels.limit(0))
    assert scored.columns == [c for c in docs.columns if c != "toxic_score"] + ["toxic_score", "toxic_predicted"]
    rows = scored.collect()
    assert len(rows) == 26 and {r.toxic_score for r in rows} == {0.0}
    assert toxicity.score_texts(docs.limit(0), labels).count() == 0
