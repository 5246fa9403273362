"""A training corpus from raw documents: filter, de-duplicate, mix, tokenize.

``STAGES`` lists the steps in order. Each takes the documents that the one before
left, and ``run`` writes every result before the next step reads it. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.line_runs import remove_line_runs
from trawl.llm.mixing import mix_sources, word_count
from trawl.llm.near_duplicates import keep_first
from trawl.llm.ordering import prepare
from trawl.llm.quality import judge_quality
from trawl.llm.tokenization import encode_texts, read_vocabulary
from trawl.session import cut


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    prepare(spark)
    return judge_quality(docs).where("kept").select("row.*")


def drop_line_runs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without runs of lines that an earlier document has; documents left without a line go.

    ``n_chars`` follows the text.
    """
    prepare(spark)
    left = remove_line_runs(docs).where("n_removed = 0 OR n_removed < n_lines")
    row = F.col("row")
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("row.text").cast(docs.schema["n_chars"].dataType))
    return left.select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    prepare(spark)
    return keep_first(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order it does."""
    prepare(spark)
    mixed = mix_sources(docs, word_count(F.col("text"))).where("mixed.copies > 0")
    lap = F.col("mixed.lap")
    copies = mixed.select("row", F.explode(F.sequence(F.lit(0), F.col("mixed.copies") - 1)).alias("i"), F.col("mixed.finish").alias("first"), lap.alias("lap"))
    return copies.withColumn("finish", F.col("first") + F.col("i") * F.col("lap")).sort("finish").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    prepare(spark)
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(docs, vocabulary, keep=[c for c in ("doc_id", "source") if c in docs.columns])


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_line_runs),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
