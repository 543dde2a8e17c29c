import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripfit.llm.packing import pack_documents, packing_plan
from tripfit.llm.token_store import stored_tokens, write_tokens
from tripfit.llm.tokens import TextEncoder, tokenizer_json


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name, drops_space", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_encoder_equals_the_tokenizer_on_whole_texts(tokenizer_folder, odd_texts, name, drops_space):
    plain = Tokenizer.from_file(os.path.join(tokenizer_folder, name))
    encode = TextEncoder(tokenizer_json(name), drops_space)
    for text in odd_texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == ids_of(plain, text)


@pytest.mark.parametrize("name, drops_space", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_words_are_encoded_once_for_all_marks_behind_them(tokenizer_folder, name, drops_space, monkeypatch):
    plain = Tokenizer.from_file(os.path.join(tokenizer_folder, name))
    letters = [chr(i) for i in range(0x20, 0x250)]
    odd = ["don't. dogs'. 's, a<|endoftext|> <|endoftext|>. x_ _x_ 3. e\u0301. \u0301. a.\u0338 \u0130.", *(f"Ab{x}. {x}b, {x}!{x}" for x in letters)]
    encode = TextEncoder(tokenizer_json(name), drops_space)
    for text in (*odd, " ".join(odd)):
        assert np.frombuffer(encode(text), "<u4").tolist() == ids_of(plain, text)

    seen, whole = [], TextEncoder._encode
    monkeypatch.setattr(TextEncoder, "_encode", lambda self, texts: seen.extend(texts) or whole(self, texts))
    encode = TextEncoder(tokenizer_json(name), drops_space)
    for text in ("a tramway", "a tramway, a tramway.", "a tramway!?"):
        assert np.frombuffer(encode(text), "<u4").tolist() == ids_of(plain, text)
    assert " ".join(seen).count("tramway") == 1


def test_stored_tokens_round_trip(spark, documents, odd_texts, tokenizer_folder, scratch):
    plain = Tokenizer.from_file(os.path.join(tokenizer_folder, "word_bpe_49k.json"))
    rows = [(3 * i, text) for i, text in enumerate(odd_texts)]
    docs = documents(random.Random(1).sample(rows, len(rows))).selectExpr("*", "1 AS ids", "2 AS part")
    write_tokens(docs.repartition(3), f"{scratch}/ids", tokenizer_json("word_bpe_49k.json"))
    stored = spark.read.orc(f"{scratch}/ids")
    assert stored.where("doc_id = 9").first().ids == ids_of(plain, odd_texts[3]) + [2]
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in stored_tokens(spark, f"{scratch}/ids").collect()}
    start = 0
    for doc_id, text in rows:
        ids = np.array(ids_of(plain, text) + [2], dtype="<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_stored_tokens_with_null_and_repeated_ids(spark, documents, tokenizer_folder, scratch):
    docs = documents([(None, "one two"), (4, "one"), (4, "one two three"), (2, None)])
    write_tokens(docs, f"{scratch}/ids", tokenizer_json("word_bpe_49k.json"))
    got = sorted((r.start, r.n_tokens, r.doc_id) for r in stored_tokens(spark, f"{scratch}/ids").collect())
    assert [r[0] for r in got] == [sum(r[1] for r in got[:i]) for i in range(4)]
    assert [r[2] for r in got] == [None, 2, 4, 4]
    write_tokens(documents([]), f"{scratch}/none", tokenizer_json("word_bpe_49k.json"))
    assert stored_tokens(spark, f"{scratch}/none").count() == 0


def test_plan_places_every_piece_without_gaps():
    rng = np.random.default_rng(2)
    for capacity, most in ((30, 30), (100, 60), (64, 9), (7, 7)):
        counts = np.zeros(capacity + 1, dtype=np.int64)
        counts[1 : most + 1] = rng.integers(0, 40, most)
        counts[1] = 0
        plan = packing_plan(counts, capacity)
        held = {}
        for length in range(1, capacity + 1):
            rows = plan[plan[:, 0] == length]
            for rank in range(counts[length]):
                _, first, sequence, offset = rows[rows[:, 1] <= rank][-1]
                held.setdefault(sequence + rank - first, []).append((offset, length))
        for places in held.values():
            places.sort()
            assert [p[0] for p in places] == [sum(x[1] for x in places[:i]) for i in range(len(places))]
            assert sum(p[1] for p in places) <= capacity
            assert sum(3 * p[1] > capacity for p in places) <= 2
        large = sum(counts[capacity // 2 + 1 :])
        assert len(held) <= 1.1 * max(large, (counts * np.arange(capacity + 1)).sum() / capacity) + 1


def test_packed_pieces(spark, documents, odd_texts, tokenizer_folder):
    plain = Tokenizer.from_file(os.path.join(tokenizer_folder, "byte_bpe_50k.json"))
    docs = documents(list(enumerate(odd_texts))).selectExpr("*", "1 AS start", "2 AS part")
    rows = pack_documents(spark, docs, tokenizer_json("byte_bpe_50k.json"), capacity=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in enumerate(odd_texts):
        ids = np.array(ids_of(plain, text) + [0], dtype="<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64)))
        assert all(r.length == 64 for r in own[1:])
        assert sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(x[1] for x in places[:i]) for i in range(len(places))]
        assert sum(p[1] for p in places) <= 64
    assert pack_documents(spark, documents([]), tokenizer_json("byte_bpe_50k.json")).count() == 0
