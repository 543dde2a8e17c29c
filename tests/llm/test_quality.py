import random
import re

import pytest

from tripfit.llm.quality import Limits, keep_quality, measure_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, again, len(repeated), failed


def prose(seed, words):
    """Made-up words with the letter statistics of prose."""
    rng = random.Random(seed)
    syllables = ["the", "an", "er", "in", "tion", "re", "on", "at", "ed", "ing", "ou", "es", "st", "en"]
    return " ".join("".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3]))) for _ in range(words))


def test_measures_equal_plain_counting(documents, odd_texts):
    line = prose(1, 12)
    texts = [t for t in odd_texts if len(t or "") < 20_000] + [f"{line}\n{line}\n# {line} <b>", prose(2, 90)]
    got = {r.doc_id: r for r in measure_quality(documents(list(enumerate(texts)))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_measures(text)
        assert not (r.base_failed and r.kept)


def test_repetitive_and_random_texts_go_and_prose_stays(documents):
    rng = random.Random(5)
    noise = " ".join("".join(rng.choices([chr(c) for c in range(0x21, 0x7F)], k=9)) for _ in range(900))
    numbered = " ".join(f"item {i % 7} of the list no {i}" for i in range(3000))
    half_noise = prose(8, 2500) + " " + noise * 2
    rows = [(1, prose(6, 30)), (2, prose(7, 9000)), (3, noise), (4, numbered), (5, half_noise), (6, None), (7, "")]
    docs = documents(rows)
    assert {r.doc_id for r in keep_quality(docs).collect()} == {1, 2}
    assert keep_quality(docs).schema == docs.schema
    bad = {r.doc_id: r.n_bad_chunks for r in measure_quality(docs, Limits(min_words=1, max_repeated_percent=100)).collect()}
    assert bad[5] > 2 and bad[2] == 0


@pytest.mark.parametrize("job", [measure_quality, keep_quality])
def test_empty_table_and_clashing_columns(documents, job):
    assert job(documents([])).count() == 0
    extra = documents([(1, prose(6, 30))]).selectExpr("*", "'x' AS kept", "1 AS ratio")
    assert job(extra).count() == 1
