import random
import re

import numpy as np
import pytest

from tripfit.llm import decontamination
from tripfit.llm.decontamination import find_test_items, without_test_items
from tripfit.llm.word_index import WordIndex, suffix_order

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, size):
    phrases = []
    for item, text in items:
        words = _words(text)
        phrases += [(item, words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    out = []
    for doc_id, text in docs:
        words, hit, named = _words(text), set(), set()
        for item, phrase in phrases:
            for i in range(len(words) - len(phrase) + 1):
                if words[i : i + len(phrase)] == phrase:
                    hit.update(range(i, i + len(phrase)))
                    named.add(item)
        out.append((doc_id, len(words), len(hit), sorted(str(x) for x in named if x is not None)))
    return out


def _key(row):
    return (row[0] is None, row[0] or 0, row[1], row[2])


@pytest.mark.parametrize("seed", range(6))
def test_index_finds_and_locates_every_phrase(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(0, 120, 30)
    sizes[3] = 0
    words = rng.integers(1, rng.choice([2, 4, 60]) + 1, sizes.sum()).astype(np.uint64) * np.uint64(2**59 + 7)
    index = WordIndex(words, sizes)
    documents = [x.tolist() for x in np.split(words, np.cumsum(sizes)[:-1])]
    phrases = [words[a : a + n] for a, n in zip(rng.integers(0, len(words) - 9, 60), rng.integers(1, 9, 60))]
    phrases += [np.array([5, 5], dtype=np.uint64)]
    lengths = np.array([len(x) for x in phrases])
    found, low, high = index.find(np.concatenate(phrases), np.cumsum(lengths) - lengths, lengths)
    got = {int(p): sorted(index.located(np.arange(a, b)).tolist()) for p, a, b in zip(found, low, high)}
    for number, phrase in enumerate(phrases):
        phrase = phrase.tolist()
        places = [
            int(index.starts[d]) + i
            for d, text in enumerate(documents)
            for i in range(len(text) - len(phrase) + 1)
            if text[i : i + len(phrase)] == phrase
        ]
        assert got.get(number, []) == places


def test_suffixes_are_sorted():
    text = np.array([3, 3, 3, 3, 0, 3, 3, 4, 3, 3, 4, 1, 2])
    assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("block_words, shard_bytes", [(1 << 21, 8 << 20), (40, 300)])
def test_documents_equal_a_plain_search(spark, documents, odd_texts, monkeypatch, block_words, shard_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(4)
    prose = [" ".join(rng.choices(["Tram", "été", "x9", "of", "the", "z"], k=k)) for k in (12, 30, 9, 14)]
    items = [(1, prose[0]), (10, prose[1]), (2, prose[2]), (2, prose[3]), (3, None), (4, "--"), (None, "№5 Été"), (7, prose[0])]
    texts = [*odd_texts, prose[0].upper().replace("É", "é") + "!", "so " + prose[1][20:] + "\n" + prose[2], prose[1] * 2, prose[3], "Été"]
    rows = [(i - 2, text) for i, text in enumerate(texts)] + [(None, prose[2]), (None, prose[2]), (5, prose[3]), (5, prose[3])]
    docs = documents(rows).repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_test_items(spark, docs, tests, words=5).collect()]
    assert sorted(got, key=_key) == sorted(_plain(rows, items, 5), key=_key)


def test_cut_texts_hold_no_test_phrase(spark, documents):
    item = "one two three four five six seven"
    rows = [(1, f"Before, {item.title()} after."), (2, "one two three four - five"), (3, None), (1, item)]
    docs = documents(rows).withColumnRenamed("lang", "spans")
    tests = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = without_test_items(spark, docs, tests, words=5)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == [(1, ""), (1, "Before,  after."), (2, ""), (3, None)]


def test_empty_tables(spark, documents):
    tests = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:5] for r in find_test_items(spark, documents([(1, "a b")]), tests).collect()] == [(2, 0, [])]
    assert find_test_items(spark, documents([]), tests).count() == 0
