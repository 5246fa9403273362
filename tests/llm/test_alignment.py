"""Token alignment against a brute-force version, on small texts made up for the tests."""

from __future__ import annotations

import collections
import os
from pathlib import Path

import numpy as np
import pytest

from trawl.llm.alignment import align_texts, documents_of, postings
from trawl.llm.ordering import prepare
from trawl.llm.tokenization import read_vocabulary

TEXTS = ["Tokenizers disagree, often.", "tokenizers  disagree \n often", None, "", " ", "x", "a▁b", "naïve 数据 \x00\t🙂 ends ", "<s> and <|endoftext|> <0x41>",
         "  two spaces", "same " * 300, "same", "same", "a b c", "Ünï" * 2000, "don't 12345 !!! ...\r\n\r\n   end"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), Path(folder, "piece_bpe_32k.model").read_bytes()


def tokens(text: str, tokenizers) -> tuple[list, list]:
    """Ids and ends of the tokens, with each library used directly on the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_str(tokenizers[0])
    a.encode_special_tokens = True
    letters = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]), strict=True)}
    others = [b for b in range(256) if b not in letters.values()]
    letters |= {chr(256 + i): b for i, b in enumerate(others)}
    assert decoders.ByteLevel().decode(["Ġa"]) == " a"
    found_a = [(i, bytes(letters[c] for c in t)) for i, t in zip(*(lambda e: (e.ids, e.tokens))(a.encode(" " + text, add_special_tokens=False)), strict=True)]
    b = SentencePieceProcessor(model_proto=tokenizers[1])
    found_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    return found_a, found_b


def brute_force(texts: list, tokenizers) -> list[tuple]:
    linked, groups = [], []
    for text in texts:
        found_a, found_b = tokens(text, tokenizers) if text else ([], [])
        if any(b"".join(t for _, t in found) != (" " + (text or "")).encode() for found in (found_a, found_b)):
            found_a = found_b = []
        spans = []
        for found in (found_a, found_b):
            end, span = 0, []
            for i, t in found:
                span.append((i, end, end + len(t)))
                end += len(t)
            spans.append(span)
        linked.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        spelled = ["|".join(",".join(str(i) for i, _, e in span if low < e <= high) for span in spans) for low, high in zip([0, *ends], ends, strict=False)]
        groups.append((len(found_a), len(found_b), len(ends), ";".join(spelled)))
    count = collections.Counter(pair for links in linked for pair in links)
    most = collections.defaultdict(int)
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    return [(*g[:3], len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links), g[3]) for g, links in zip(groups, linked, strict=True)]


def test_alignment_equals_brute_force(spark, tokenizers):
    docs = prepare(spark).createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").selectExpr("*", "doc_id AS groups", "text AS place").repartition(3)
    found = align_texts(docs, *tokenizers, ["doc_id", "groups", "place"])
    rows = {r.row.doc_id: r for r in found.texts.join(found.scores, ["block", "place"], "left").collect()}
    expected = brute_force(TEXTS, tokenizers)
    assert len(rows) == len(TEXTS)
    for i, want in enumerate(expected):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best or 0, r.count_sum or 0, r.groups) == want, TEXTS[i]
        assert r.row.place == TEXTS[i]
    assert sum(r.links for r in found.pairs.collect()) == sum(want[3] for want in expected)


def test_documents_of_a_pair_are_counted_once(spark, tokenizers):
    docs = spark.createDataFrame([(i, "same same same") for i in range(7)] + [(9, "other")], "doc_id bigint, text string").repartition(2)
    found = align_texts(docs, *tokenizers, ["doc_id"])
    assert {(r.links, r.documents, r.best) for r in found.pairs.collect()} >= {(21, 7, True)}


def test_no_texts(spark, tokenizers):
    found = align_texts(spark.createDataFrame([], "doc_id bigint, text string"), *tokenizers, ["doc_id"])
    assert not found.texts.count() and not found.scores.count() and not found.pairs.count()


def test_bitmaps_keep_documents_and_counts():
    rng = np.random.default_rng(0)
    for n in (5, 1000, 65536):
        pair, place = rng.integers(0, 3, 4000), rng.integers(0, n, 4000)
        found = postings((pair.astype(np.uint64) << np.uint64(16)) | place.astype(np.uint64), n).to_pylist()
        for row in found:
            want = collections.Counter(place[pair == row["b"]].tolist())
            got = collections.Counter()
            for k, bitmap in enumerate(row["planes"]):
                got.update(dict.fromkeys(documents_of(bitmap).tolist(), 1 << k))
            assert got == want and row["documents"] == len(want) and row["links"] == sum(want.values())
