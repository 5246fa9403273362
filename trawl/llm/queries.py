"""The operators applied to the tables of a folder: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.alignment import align_texts
from trawl.llm.fingerprints import compare_edits
from trawl.llm.lexicon import encode_with_lexicon
from trawl.llm.licenses import scan_licenses
from trawl.llm.line_runs import remove_line_runs
from trawl.llm.mixing import mix_sources, word_count
from trawl.llm.near_duplicates import near_duplicates
from trawl.llm.ordering import prepare
from trawl.llm.quality import judge_quality
from trawl.llm.repeats import remove_repeats
from trawl.llm.token_files import read_token_files, write_token_files
from trawl.llm.tokenization import encode_texts, read_vocabulary
from trawl.llm.toxicity import score, train


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/documents.parquet").select(*columns)


def _tokenizer(name: str) -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = scan_licenses(_documents(spark, folder, "doc_id", "text"))
    return found.select("row.doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.col("phrase_labels").alias("base_labels"), "labels", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix with source weights 1, 2, 3, repeating."""
    docs = _documents(spark, folder, "doc_id", "text", "source").withColumn("size", word_count(F.col("text")))
    mixed = mix_sources(docs.drop("text"), F.col("size"))
    return mixed.select("row.doc_id", "row.size", "mixed.source_size", "mixed.target",
                        (F.col("mixed.copies") * F.col("row.size")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether to keep it."""
    judged = judge_quality(_documents(spark, folder, "doc_id", "text", "lang"), keep=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "character_distance", "common_distance")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    docs = _documents(spark, folder, "doc_id", "text")
    tokens = encode_texts(docs, _tokenizer("byte_bpe_50k.tiktoken"), keep=["doc_id"], decoded=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of each document's ids in token files, as read back from them."""
    docs = _documents(spark, folder, "doc_id", "text")
    written = write_token_files(docs, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of the next document."""
    compared = compare_edits(_documents(spark, folder, "doc_id", "text"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document. A quarter of the documents, by a checksum of their id, is held out from training."""
    docs = _documents(spark, folder, "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label")).where(~held_out)
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, named by its least id."""
    return near_duplicates(_documents(spark, folder, "doc_id", "text")).select("doc_id", "class_id", "n_texts")


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur twice or more."""
    removed = remove_repeats(_documents(spark, folder, "doc_id", "text"), keep=["doc_id"])
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_run_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without runs of lines that an earlier document has."""
    left = remove_line_runs(_documents(spark, folder, "doc_id", "text"))
    return left.select("row.doc_id", "n_lines", "n_removed", "row.text")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are in the corpus."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = align_texts(_documents(spark, folder, "doc_id", "text"), _tokenizer("byte_bpe_50k.json"), model, ["doc_id"], groups=digest)
    return found.texts.join(found.scores, ["block", "place"], "left").select(
        "row.doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        F.col("groups").alias("groups_sha256"))


def lexicon_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids, found with a lexicon of frequent words, and of the text they decode to."""
    found = encode_with_lexicon(_documents(spark, folder, "doc_id", "text"), _tokenizer("byte_bpe_50k.json"), ["doc_id"])
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
