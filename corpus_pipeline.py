"""From raw documents to token ids: the corpus pipeline, stage by stage.

Documents of poor quality go, one document of each group of near copies
stays, secrets are masked, the sources are mixed to their target weights, and
the mix is encoded as tokens. Each stage reads what the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, mixing, quality, secret_scan, simhash
from tillroll.session import materialize


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, trained on the ``labels`` table."""
    return quality.keep_good_documents(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(documents, size=4, max_bits=4)


def mask_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secret_scan.mask_secrets(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The words that the mix takes, as one row per document and pass."""
    return mixing.mix_documents(documents)


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every row of the mix."""
    return bpe.tokenize_documents(documents, bpe.tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
