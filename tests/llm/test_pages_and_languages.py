import base64
import gzip
import hashlib
import io
import random
from itertools import combinations

import numpy as np

from tripfit.llm.language import identify_languages, language_shares, learn_languages
from tripfit.llm.warc import read_archives, record, records_in_range, write_archives


def test_ranges_own_each_record_once():
    pages = [(i, "x" * random.Random(i).randrange(3000)) for i in range(60)]
    data = b"".join(record(i, f"http://a/{i}", text.encode()) for i, text in pages)
    assert gzip.decompress(data).count(b"WARC/1.1") == 60
    for size in (97, 1000, len(data) + 5000):
        found = [f for a in range(0, len(data), size) for f, _ in records_in_range(io.BytesIO(data), a, a + size)]
        assert [f["warc-record-id"] for f in found] == [f"<urn:page:{i}>" for i in range(60)]


def test_archives_round_trip(spark, scratch):
    html = ["<p>é</p>", "same", "same", None, "", "same", "\r\n\r\nWARC/1.1\r\n", "long " * 90_000]
    rows = [(i, f"http://a/ {i}\r\n" if i else None, text) for i, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS first")
    archives = write_archives(spark, pages, f"{scratch}/archives")
    got = {r.page_id: r for r in read_archives(archives, range_bytes=150).collect()}
    firsts = {"same": 1, "": 3}
    for i, _, text in rows:
        data = (text or "").encode()
        first = firsts.get(text or "", i)
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert got[i].payload is None or bytes(got[i].payload) == data
    assert read_archives(write_archives(spark, pages.limit(0), f"{scratch}/none")).count() == 0


def test_languages_of_plain_and_mixed_texts(spark, documents):
    """Two made-up languages with different syllables."""
    syllables = {"aa": ["ka", "to", "mi", "ra", "su"], "bb": ["sch", "ung", "ber", "gen", "ich"]}
    rng = random.Random(2)
    words = lambda lang, k: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(k))
    model = learn_languages(documents([(i, words(lang, 80), lang, None) for i in range(30) for lang in syllables] + [(99, None, "cc", None)]))
    assert model.languages == ("aa", "bb")
    texts = [words("aa", 60), words("bb", 12), words("aa", 150) + " " + words("bb", 50), None, "", "12 34 !?"]
    got = {r.doc_id: r for r in identify_languages(documents(list(enumerate(texts))), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert [got[i].languages for i in range(4)] == [["aa"], ["bb"], ["aa", "bb"], []]
    assert abs(got[2].score - 0.7) < 0.15
    nothing = learn_languages(documents([]))
    assert identify_languages(documents([(1, "abc")]), nothing).first().lang_pred == "und"


def test_languages_of_mixtures_equal_a_search_of_all_sets():
    """N-grams drawn from known mixtures of four made-up languages, and the best of all 15 sets for each."""
    rng = np.random.default_rng(6)
    likelihoods = rng.dirichlet(np.full(60, 0.3), size=4) * 0.97 + 0.03 / 60
    mixtures = [(1, 0, 0, 0), (0, 0.5, 0.5, 0), (0.7, 0, 0, 0.3), (0.4, 0.3, 0.3, 0), (0.25, 0.25, 0.25, 0.25), (0, 0, 0.98, 0.02)]
    counts = np.stack([rng.multinomial(n, np.array(m) @ likelihoods) for m in mixtures for n in (40, 3000)])
    got = language_shares(counts, likelihoods.astype(np.float32), penalty=2.0)
    for text, found in zip(counts, got):
        best = None
        for size in range(1, 5):
            for chosen in combinations(range(4), size):
                shares = np.isin(range(4), chosen) / size
                for _ in range(400):
                    each = shares[:, None] * likelihoods
                    shares = (text * each / each.sum(axis=0)).sum(axis=1) / text.sum()
                # An n-gram of four bytes overlaps the next, so the penalty counts four times.
                value = text @ np.log(shares @ likelihoods) - size * 4 * 2.0 * np.log(text.sum() + 2)
                if best is None or value > best[0]:
                    best = value, shares
        assert np.array_equal(found > 0, best[1] > 0)
        assert np.abs(found - best[1]).max() < 0.02
