import time
from pathlib import Path

import numpy as np

import corpus_pipeline
from tripfit.llm import ngram_join
from tripfit.llm.stages import settled


def test_stages_keep_columns_whose_names_they_use_themselves(spark, documents):
    # Prose made up for the test: 80 different words a text, one near copy, and two texts of one id.
    def text(seed, words=80):
        return " ".join(f"{chr(97 + (seed * 7 + i * i) % 26)}word{seed * 100 + i}" for i in range(words))

    near = text(1).replace("word105", "other")
    rows = [(1, text(1), "en", "a"), (2, near, "en", "a"), (3, text(3), "en", "b"), (3, text(4), "en", "b"), (5, text(3, 5) + "\n" + text(5), "en", "b")]
    names = {"gone_id": 7, "taken_id": 8, "n_removed": 9, "copies": 10, "removed": 11}
    docs = documents(rows).selectExpr("*", *[f"{v} AS {k}" for k, v in names.items()])
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, None)
        assert result.columns == docs.columns
        found = result.collect()
        assert all(r[k] == v for r in found for k, v in names.items())
        kept[name] = sorted((r.doc_id, r.text) for r in found)
    everything = sorted((i, t) for i, t, *_ in rows)
    assert kept["quality rules"] == everything
    assert kept["line dedup"] == [x for x in everything if x != (2, near)]  # one word from an earlier line
    assert kept["n-gram Jaccard join"] == [x for x in everything if x != (2, near)]
    assert set(kept["mixing sources"]) <= set(everything)


def test_near_duplicates_compare_only_texts_that_share_much(spark, documents, monkeypatch):
    # Made-up texts: each repeats 40 words of the one before, and the last is a near copy.
    own = [[f"w{i}.{j}" for j in range(1000)] for i in range(30)]
    texts = [" ".join(words + before[:40]) for before, words in zip(own, own[1:])]
    texts.append(texts[-1].replace("w29.500", "other"))
    # N-grams in no order of rarity, as in a corpus so large that all buckets have about as many.
    monkeypatch.setattr(ngram_join, "_commonness", lambda counts: np.zeros(1 << 18, dtype=np.uint8))
    sent, sets_of = [], ngram_join._sets_of
    monkeypatch.setattr(ngram_join, "_sets_of", lambda members, words: sent.append(members.count()) or sets_of(members, words))
    kept = corpus_pipeline.near_duplicates(spark, documents(list(enumerate(texts))), "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(29))
    assert sent == [2]


def test_a_settled_step_leaves_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}
    before = files()
    rows = settled(spark, spark.range(1000).repartition(5, "id"))
    end = time.monotonic() + 10
    while files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not files() - before
    assert rows.count() == 1000
