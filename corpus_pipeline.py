"""Corpus preparation from raw documents to tokens.

Each stage works on what its predecessor kept and is written before the next starts,
so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm import byte_bpe, decontamination, language_id, near_duplicates, secrets
from grossnet.llm.common import read_corpus_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter in their text.  A null ``lang`` is set to the predicted
    language, and stays null if no document had one to learn from."""
    model = language_id.train(docs.where(~language_id.is_held_out()))
    found = language_id.identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), model)
    predicted = F.when(F.col("lang_pred") != language_id.UNDETERMINED, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; null and empty texts stay.  The ids to
    drop are written first, so a short list is sent to the documents instead of moving these."""
    dropped = stored(near_duplicates.near_duplicate_groups(docs).where("not kept")
                     .select(F.col("id").alias("doc_id")), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("benchmark_items") == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in the text."""
    found = secrets.scan_secrets(docs)
    return found.withColumns({"text": F.col("redacted"), "n_chars": F.length("redacted").cast("bigint")}) \
        .select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents; ``round_trip`` tells that they decode to the text."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.encode_texts(docs, rank_file).select(
        "doc_id", "lang", "source", "token_ids", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("round_trip"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
