"""From raw documents to token ids: the stages a training corpus goes through, in order.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; `run` writes it
as Parquet to the checkpoint folder and gives what it reads back to the next.
All stages but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import Tokenizer, encode_texts
from shoplake.llm.mixing import in_mixed_order, with_file_positions
from shoplake.llm.near_dedup import drop_near_duplicates
from shoplake.llm.quality import fit_quality, keep_good
from shoplake.llm.secret_scan import mask_secrets
from shoplake.llm.words import prepare, read_documents
from shoplake.session import cut_lineage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read like those labelled as bad."""
    return keep_good(docs, fit_quality(docs, read_documents(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by marks."""
    prepare(spark)
    return mask_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in an order that gives each source its target share at any time."""
    return in_mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by token ids, and append position: each document's place in the mix, from 0."""
    prepare(spark)
    return encode_texts(with_file_positions(docs), Tokenizer()).drop("text", "n_chars").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret masking", hide_secrets),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
