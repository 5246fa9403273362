"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from trawl.llm import fingerprints, licenses, line_runs, mixing, near_duplicates, quality, repeats, token_files, tokenization, toxicity
from trawl.llm.ordering import prepare

SCHEMA = "doc_id bigint, text string, lang string, source string, row int, size int, label int, place int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Ordinary texts, copies, edited copies and odd rows; some columns are named like the operators' own."""
    prepare(spark)
    base = [words(i, 120) for i in range(12)]
    near = [b.replace(b.split()[60], "changed") for b in base[:4]]
    lines = "\n".join(words(100 + i, 8) for i in range(5))
    texts = base + near + [base[5], base[5], None, "", "  \n ", "x", "ß é  \x1c tail", lines, words(50, 9) + "\n" + lines, "same " * 60, words(60, 4000)]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", i, i, i % 2, None) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, base[1], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenization.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_near_duplicates_equal_brute_force(corpus):
    rows = [(r.doc_id, r.text or "") for r in corpus.collect()]
    shingles = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.split()) else {t} for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    found = near_duplicates.near_duplicates(corpus).collect()
    assert collections.Counter((r.doc_id, r.class_id) for r in found) == collections.Counter(
        (doc_id, least[g]) for (doc_id, _), g in zip(rows, group, strict=True))
    kept = near_duplicates.keep_first(corpus)
    assert kept.columns == corpus.columns and kept.count() == len({r.class_id for r in found})


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(8)] + [tuple(rng.sample(range(100, 160), 2)) for _ in range(40)]
    label = {key: key for link in links for key in link}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {key: low if of == high else of for key, of in label.items()}
    found = near_duplicates.components(spark.createDataFrame(links, "a int, b int"))
    assert {r.key: r.label for r in found.collect()} == label


def test_probability_jaccard():
    a, b = np.array([1, 2, 3], np.uint64), np.array([2, 3, 4], np.uint64)
    one = np.ones(3, np.uint32)
    assert near_duplicates.similarity(a, one, b, one) == pytest.approx(0.5)
    w, v = {1: 2, 2: 1}, {1: 1, 2: 3}
    expected = sum(1 / sum(max(w[e] / w[d], v[e] / v[d]) for e in w) for d in w)
    found = near_duplicates.similarity(np.array([1, 2], np.uint64), np.array([2, 1]), np.array([1, 2], np.uint64), np.array([1, 3]))
    assert found == pytest.approx(expected)


def test_repeats_equal_brute_force(corpus):
    texts = [(r.text or "").encode() for r in corpus.collect()]
    seen = collections.Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = []
    for t in texts:
        gone = {k for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for k in range(i, i + 200)}
        expected.append((len(t), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(t) if k not in gone)))
    found = repeats.remove_repeats(corpus, ["doc_id"]).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)
    assert sum(e[1] for e in expected) > 5000


def test_line_runs(spark):
    prepare(spark)
    docs = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\nb\n\nc\nd\ny"), (3, "a\nb\nz"), (4, None), (4, None), (None, "b\nc\nd")], "doc_id int, text string")
    found = {(r.row.doc_id, r.row.text, r.n_removed) for r in line_runs.remove_line_runs(docs).collect()}
    assert found == {(1, "a\nb\nc\nd", 0), (2, "x\n\ny", 3), (3, "a\nb\nz", 0), (4, None, 0), (None, "", 3)}


def test_mix_meets_targets(spark):
    prepare(spark)
    rows = [(i, words(i, 1 + i % 9), "big" if i % 2 else f"s{i % 4}") for i in range(600)] + [(0, None, None), (0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    runs = [mixing.mix_sources(docs, mixing.word_count(docs.text)).select("row.doc_id", "row.source", "mixed.*").collect() for _ in range(2)]
    assert sorted(runs[0], key=str) == sorted(runs[1], key=str) and len(runs[0]) == len(rows)
    total = sum(r["size"] for r in runs[0])
    assert abs(sum(r["size"] * r.copies for r in runs[0]) - total) <= 30
    for source in ("big", "s0", "s2"):
        own = [r for r in runs[0] if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 20
        assert own[0].target <= 3 * own[0].source_size and max(r.copies for r in own) <= 3


def test_quality_counts_and_verdicts(spark):
    prepare(spark)
    clean = [" ".join(random.Random(i).choices("the of and to in is that was for it with house river green walking".split(), k=80)) for i in range(40)]
    phrase = "one two three four five six seven eight"
    rows = [(i, t, "en") for i, t in enumerate(clean)] + [(100, "A#%$ B&*<> " * 40, "en"), (101, f"{phrase} {phrase} nine", None), (102, None, "en"), (103, "a b\na b\n\n\n", "xx")]
    found = {r.row.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert all(found[i].kept for i in range(40)) and not any(found[i].kept for i in (100, 101, 102, 103))
    assert found[101].n_repeat_words == 16 and found[101].base_failed
    assert (found[102].n_words, found[103].n_dup_lines, found[103].word_chars) == (0, 1, 4)
    assert found[100].n_symbols == 40 * 7


def test_licenses(spark):
    docs = spark.createDataFrame([
        (1, "Released UNDER the MIT-license, under the mit license"), (2, "code: licensed under the\nGNU General Public License"), (3, None),
        (4, "x\nThis work is licensed under the GNU General Public License, version 3."), (5, "CC BY-NC CC BY NC")], "doc_id int, text string")
    found = {r.row.doc_id: r[1:] for r in licenses.scan_licenses(docs).collect()}
    assert found[1][:6] == (9, 2, 1, 5, "mit", "mit") and found[5][:5] == (6, 2, 0, 3, "cc-by-nc")
    assert found[3] == (0, 0, None, None, "", "", 0.0) and found[2][5] == "" and found[4][4:] == ("", "gpl-3", 1.0)


def test_tokens_equal_reference_encoding(corpus, vocabulary):
    import tiktoken

    from base64 import b64decode
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        reference = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={b64decode(a): int(b) for a, b in map(bytes.split, ranks)}, special_tokens={})
    found = tokenization.encode_texts(corpus, vocabulary, ["text"], offsets=True, decoded=True).collect()
    for r in found:
        text = r.text or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        assert len(r.starts) == r.n_tokens and all(a < b for a, b in zip(r.starts, r.ends, strict=True))
    again = tokenization.decode_ids(tokenization.encode_texts(corpus, vocabulary, ["doc_id", "text"]), vocabulary)
    assert again.where("decoded != coalesce(text, '')").isEmpty()


def test_token_files_round_trip(spark, corpus, vocabulary):
    folder = token_files.write_token_files(corpus, vocabulary, end_id=2, ids_per_file=500)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    codec = tokenization.codec(vocabulary)
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""), r.doc_id) for r in corpus.collect())
    start = 0
    for r, (key, doc_id) in zip(found, rows, strict=True):
        ids = codec.encode(pa.array([key[3]]))[0].as_py() + b"\2\0\0\0"
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (doc_id, start, len(ids) // 4, ids)
        start += r.n_tokens


@pytest.mark.parametrize("values", [[], [7], [3] * 600, [-5, 0, 2**60], sorted(random.Random(1).choices(range(90_000), k=3000))])
def test_elias_fano(values):
    packed = token_files.EliasFano.of(np.array(values, np.int64)).to_bytes()
    found = token_files.EliasFano.from_bytes(packed)
    assert found.values().tolist() == values == [found[i] for i in range(len(values))]


def test_fingerprints(corpus):
    rows = fingerprints.compare_edits(corpus).collect()
    ordered = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in corpus.collect())
    texts = [t for *_, t in ordered]
    edited = sorted(a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, texts[1:] + texts[:1], strict=True))
    assert sorted(r.edited for r in rows) == edited
    long = [r for r in rows if r.n_chars > 500 and r.doc_id is not None and r.doc_id < 11]
    assert min(r.near_edited for r in long) > 0.5 > 0.3 > max(r.near_next for r in long if r.doc_id != 2)
    own = {}
    for r in fingerprints.fingerprint_documents(corpus).collect():
        assert own.setdefault(r.text or "", r.fingerprint) == r.fingerprint


def test_toxicity_learns_meetings_of_terms(spark):
    """Neither made-up term is bad by itself; together they are."""
    prepare(spark)
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        pair = [w for w in ("zorgish", "blivet") if rng.random() < 0.5]
        rows.append((i, words(i, 12) + " " + " ".join(pair), int(len(pair) == 2)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int")
    scored = toxicity.score(docs.where("doc_id >= 1000").union(docs.limit(1).selectExpr("-1", "CAST(NULL AS string)", "0")),
                            toxicity.train(docs.where("doc_id < 1000"), docs)).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)


def test_empty_tables(spark, empty, vocabulary):
    assert near_duplicates.near_duplicates(empty).isEmpty()
    assert repeats.remove_repeats(empty, ["doc_id"]).isEmpty()
    assert line_runs.remove_line_runs(empty).isEmpty()
    assert mixing.mix_sources(empty, mixing.word_count(empty.text)).isEmpty()
    assert quality.judge_quality(empty).isEmpty()
    assert licenses.scan_licenses(empty).isEmpty()
    assert fingerprints.compare_edits(empty).isEmpty()
    assert tokenization.encode_texts(empty, vocabulary, ["doc_id"]).isEmpty()
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, vocabulary, 2)).isEmpty()
    assert toxicity.score(empty, toxicity.train(empty, empty)).isEmpty()


def test_pipeline_on_odd_rows(spark, corpus):
    import corpus_pipeline

    docs = corpus
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == corpus.columns
    assert "ids" in corpus_pipeline.STAGES[-1][1](spark, docs, "").columns
