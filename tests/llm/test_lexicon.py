"""The lexicon and its merges against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from trawl.llm import lexicon
from trawl.llm.ordering import prepare
from trawl.llm.tokenization import read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    odd = [" ", "  ", "\n", "\t ", " ", " ", "\x1c", "\u0085", "é", "é", "数据", "🙂", "'s", "'LL", "12", "½", "<|endoftext|>", "<|endof", "!?", "ß", "a", "The", " of", "\x00", "　"]
    mixed = ["".join(rng.choice(odd) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    return [*mixed, None, "", "word " * 500, "x" * 5000, "ab" * 3000 + "'s", "<|endoftext|><|endoftext|> a <|endoftext|>", "text|> <|endof", "same text", "same text"]


def test_ids_and_decoded_texts_equal_the_library(spark, vocabulary, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(vocabulary)
    docs = prepare(spark).createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string").repartition(3)
    for size in (lexicon.LEXICON_WORDS, 3):
        rows = lexicon.encode_with_lexicon(docs, vocabulary, ["doc_id", "ids"], size).collect()
        assert len(rows) == len(texts)
        for r in rows:
            ids = library.encode(texts[r.row.doc_id] or "", add_special_tokens=False).ids
            assert r.ids == ids, texts[r.row.doc_id]
            assert r.decoded == library.decode(ids, skip_special_tokens=False) == (texts[r.row.doc_id] or "")


def test_parts_of_characters_decode_as_the_library_does(vocabulary):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_str(vocabulary), lexicon.Merger(vocabulary)
    rng = random.Random(0)
    lists = [[rng.randrange(256) for _ in range(rng.randint(0, 9))] for _ in range(300)]
    want = [library.decode(ids, skip_special_tokens=False) for ids in lists]
    assert own.decode(pa.array([*lists, None], pa.list_(pa.int32()))).to_pylist() == [*want, None]


def test_transducer_holds_its_words_and_shares_endings():
    words = sorted({f"{a}{b}{c}".encode() for a in ("walk", "talk", "", "jump") for b in ("", "er", "ing") for c in ("", "s")} - {b""})
    found = lexicon.Lexicon(lexicon.compile_lexicon(words, [[i, i] for i in range(len(words))]))
    asked = [*words, b"wal", b"walkss", b"", b"zebra"]
    data, at = np.frombuffer(b"".join(asked), np.uint8), np.cumsum([0, *map(len, asked)])
    assert found.numbers(data, at[:-1], at[1:]).tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert found.ids.to_pylist() == [[i, i] for i in range(len(words))]
    assert len(found.ends) < 25


def test_no_texts(spark, vocabulary):
    assert not lexicon.encode_with_lexicon(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary, ["doc_id"]).count()
