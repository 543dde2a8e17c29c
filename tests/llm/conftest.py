import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        full = [(*row, None, None)[:4] for row in rows]
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in full], COLUMNS)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, white space only, very long, Unicode, repeated."""
    rng = random.Random(3)
    words = ["tram", "Été", "straße", "№5", "a b", "x\x1cy", "don't", "12.5", "日本", "🙂", "--", " wide"]
    prose = [" ".join(rng.choices(words, k=k)) for k in (1, 3, 7, 40, 300)]
    spaced = ["a  b   c", "\n\n a\t\tb \r\n", " lead", "trail  ", "   ", "\x1c\x1d", "one\nline\n\none\nline"]
    return [None, "", " ", *prose, *spaced, "w" * 70_000, "ab " * 20_000, prose[2], prose[2]]


@pytest.fixture(scope="session")
def tokenizer_folder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return folder
