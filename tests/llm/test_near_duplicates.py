import hashlib
import random
import re

import numpy as np
import pytest

from tripfit.llm import ngram_join, suffix_dedup, vector_dedup
from tripfit.llm.components import connected_components
from tripfit.llm.line_dedup import _halved_lines, without_repeated_lines
from tripfit.llm.ngram_join import similar_texts
from tripfit.llm.suffix_dedup import without_shared_passages
from tripfit.llm.vector_dedup import near_vectors


def smallest_linked(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def copies_with_edits(seed, families=12, words=60):
    """Made-up texts in families of copies that differ by a few words."""
    rng = random.Random(seed)
    texts = []
    for _ in range(families):
        base = [f"w{rng.randrange(4000)}" for _ in range(words)]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(words)] = f"x{rng.randrange(4000)}"
            texts.append(" ".join(copy))
    return texts


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(501, 500), (7, 7)]
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links for n in (a, b)}
    assert {r.node: r.component for r in got} == smallest_linked(nodes, links)


@pytest.mark.parametrize("words, percent, block", [(4, 85, 1024), (5, 80, 3)])
def test_similar_texts_equal_all_pairs(spark, documents, odd_texts, monkeypatch, words, percent, block):
    texts = [t for t in odd_texts if len(t or "") < 20_000] + copies_with_edits(3)
    sets = []
    for text in texts:
        own = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)})
        own = [w for w in own.split(" ") if w]
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    docs = documents(list(enumerate(texts))).selectExpr("*", "1 AS set_id", "2 AS cluster")
    monkeypatch.setattr(ngram_join, "_BLOCK", block)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_texts(spark, docs, words, percent).collect()}
    groups = smallest_linked(range(len(texts)), links)
    assert got == {i: (len(s), groups[i], sum(i in pair for pair in links)) for i, s in enumerate(sets)}
    assert similar_texts(spark, documents([])).count() == 0


@pytest.mark.parametrize("listed", [16, 2])
def test_texts_that_share_a_passage_only_are_no_candidates(spark, documents, monkeypatch, listed):
    # Made-up texts: each shares 20 words with the next one and a common line with all, and the last two are near copies.
    monkeypatch.setattr(ngram_join, "_LISTED", listed)
    rng = random.Random(6)
    line = [f"line{i}" for i in range(20)]
    own = [[f"w{rng.randrange(10**9)}" for _ in range(800)] for _ in range(60)]
    texts = [" ".join(a + b[:20] + line) for a, b in zip(own, own[1:])]
    texts.append(texts[-1].replace(own[-2][400], "other"))
    # N-grams in no order of rarity, as in a corpus so large that all buckets have about as many.
    monkeypatch.setattr(ngram_join, "_commonness", lambda counts: np.zeros(1 << 18, dtype=np.uint8))
    sent, sets_of = [], ngram_join._sets_of
    monkeypatch.setattr(ngram_join, "_sets_of", lambda members, words: sent.append(members.count()) or sets_of(members, words))
    got = {r.doc_id: (r.component_id, r.n_links) for r in similar_texts(spark, documents(list(enumerate(texts)))).collect()}
    assert got == {**{i: (i, 0) for i in range(58)}, 58: (58, 1), 59: (58, 1)}
    assert sent == [2]


def test_links_within_a_block_count_once_if_another_block_is_empty(spark, documents, monkeypatch):
    # Two blocks for each three texts, so that in some groups one block has them all.
    monkeypatch.setattr(ngram_join, "_BLOCK_NGRAMS", 100)
    texts = [" ".join(f"w{group}.{i}" for i in range(60)) + f" x{copy}" for group in range(20) for copy in range(3)]
    got = similar_texts(spark, documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.component_id, r.n_links) for r in got} == {i: (i - i % 3, 2) for i in range(60)}


@pytest.mark.parametrize("block_bytes", [16 << 20, 3000])
def test_shared_passages_equal_a_plain_search(spark, documents, odd_texts, monkeypatch, block_bytes):
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", block_bytes)
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdé fgh", k=130))
    noise = lambda k: "".join(rng.choices("ijklm nop\0", k=k))
    texts = [t for t in odd_texts if len(t or "") < 20_000]
    texts += ["-" * 300 + noise(9) + "-" * 60, "-" * 140, noise(30) + passage * 3, *[noise(i) + passage + noise(9) for i in range(20)]]
    texts += [noise(40) + passage, passage[3:70] + noise(5) + passage[60:], passage[:49], "a" * 200, "a" * 90 + noise(60)]
    expected, seen = {}, set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(strings) if s in seen for k in range(j, j + 50)}
        seen.update(strings)
        left = bytes(c for k, c in enumerate(data) if k not in gone)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(left).hexdigest())
    rows = without_shared_passages(spark, documents(list(enumerate(texts))).repartition(3)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert without_shared_passages(spark, documents([])).count() == 0


def test_a_shared_text_stays_in_the_smallest_document(spark, documents):
    text = "A passage that is well over fifty bytes long, held by several documents."
    rows = without_shared_passages(spark, documents([(i, text) for i in (5, -1, -2, None, -2)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(-2, 0), (-2, 0), (-1, len(text)), (0, len(text)), (5, len(text))]


def test_lines_repeated_exactly_or_but_for_one_sentence_go(spark, documents):
    line = "One is here. Two is there. Three went home. Four stayed. Five slept."
    inserted = line.replace("Four", "And then. Four")
    replaced = line.replace("Two is there", "Two has left")
    two_apart = replaced.replace("Five slept", "Five woke")
    rows = [(1, f"Start.\n{line}"), (2, f"{inserted}\nOwn words."), (3, f"{replaced}\n\n{line.upper()}")]
    rows += [(4, two_apart), (5, "Start."), (6, None), (7, ""), (8, "Stop."), (None, "Start."), (8, "Stop.")]
    got = [(r.doc_id, r.text) for r in without_repeated_lines(spark, documents(rows)).collect()]
    # Document 4 is two sentences from the first line, but one from document 3's.
    expected = [(1, rows[0][1]), (2, "Own words."), (3, ""), (4, ""), (5, ""), (6, None), (7, ""), (8, "Stop."), (None, "Start."), (8, "Stop.")]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert without_repeated_lines(spark, documents([])).count() == 0


def test_lines_are_compared_before_texts_are_joined(spark, documents, capsys):
    # So the shuffle files of the comparison are gone when whole texts are shuffled.
    without_repeated_lines(spark, documents([(1, "One two three four five."), (2, "One two three four six.")])).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "levenshtein" not in plan


@pytest.mark.parametrize("block", [4096, 16])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "_BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    vectors = [(base[i % 30] + 0.04 * rng.normal(size=16)).tolist() for i in range(300)] + [base[0].tolist()] * 5
    rows = [(i, v, i % 3 if i < 300 else 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, vectors[0], None), (904, [], 1)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.93
    links = [(i, j) for i in range(305) for j in range(i) if close[i, j] and rows[i][2] == rows[j][2]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_vectors(spark, frame, cell_rows=60).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[i].n_links for i in range(305)] == [sum(i in pair for pair in links) for i in range(305)]
    groups = smallest_linked(range(305), links)
    assert [got[i].component_id for i in range(305)] == [groups[i] for i in range(305)]
    assert all(got[i].kept and got[i].n_links == 0 for i, *_ in odd)
    assert near_vectors(spark, frame.limit(0)).count() == 0


def test_lines_removed_are_those_that_comparing_all_lines_finds(spark, documents):
    # Sentences of few kinds, so that many lines are equal, one edit apart or nearly so.
    draw = random.Random(5)
    lines = [[draw.choice("abc") for _ in range(draw.randint(3, 8))] for _ in range(300)]
    rows = [(i, "\n".join(" ".join(f"{x}." for x in line) for line in lines[3 * i : 3 * i + 3])) for i in range(100)]

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    kept = [line for i, line in enumerate(lines) if not any(near(line, x) for x in lines[:i])]
    # A repeated row is the same document, not a repeat of its lines.
    got = without_repeated_lines(spark, documents(rows + rows[:1])).dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    found = [line for row in got for line in row.text.split("\n") if line]
    assert found == [" ".join(f"{x}." for x in line) for line in kept]


def test_lines_one_word_apart_go_and_lines_with_a_new_sentence_stay(spark, documents):
    # Lines made up for the test.
    headline = "council votes to close the old harbour bridge"
    five = "One is here. Two is there. Three went home. Four stayed. "
    lines = [headline, headline.replace("old", "new"), headline.replace("old ", ""), "see the next page", "see the last page"]
    lines += [five + "Five slept until noon that day.", five + "Nobody has written down who else came along later."]
    lines += [five + "Five slept until dawn this day."]
    got = without_repeated_lines(spark, documents(list(enumerate(lines)))).orderBy("doc_id").collect()
    assert [r.doc_id for r in got if r.text] == [0, 3, 4, 5, 6]


def test_vectors_just_above_the_limit_meet_among_hundreds_of_cells(spark):
    rng = np.random.default_rng(8)
    base, other = rng.normal(size=(2, 1000, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    other -= (other * base).sum(axis=1)[:, None] * base
    other /= np.linalg.norm(other, axis=1)[:, None]
    pairs = np.concatenate([base, 0.935 * base + np.sqrt(1 - 0.935**2) * other])
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(pairs)], "vec_id long, embedding array<double>, label int")
    got = near_vectors(spark, frame, cell_rows=10).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (1, i % 1000) for i in range(2000)}


def test_code_that_reads_every_line_can_be_compiled(documents, capsys):
    _halved_lines(documents([(1, "One two three four five.")]), 5, 5).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_white_space_does_not_tell_lines_apart(spark, documents):
    first = "One two. Three four! Five six? Seven eight; nine ten."
    others = [first.upper(), f" {first}\r", first.replace(" ", "  "), first.replace(" ", "\t"), first.replace(" ", " \x0b", 1), f"{first}\x0c"]
    got = without_repeated_lines(spark, documents(list(enumerate([first, *others])))).orderBy("doc_id").collect()
    assert [r.text for r in got] == [first] + [""] * len(others)
