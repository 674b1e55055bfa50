"""From raw documents to packed training sequences: each stage is written in full before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.config import new_run_dir
from galeforce.llm import jobs
from galeforce.llm.exact_dedup import drop_exact_copies
from galeforce.llm.near_join import drop_near_copies
from galeforce.llm.packing import pack_documents
from galeforce.llm.quality import keep_good
from galeforce.llm.substring_dedup import remove_repeats


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts go by its score for them."""
    return keep_good(docs, jobs.quality_model(spark, tables_dir), jobs.GOOD_ENOUGH)


def drop_exact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return drop_exact_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_copies(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out word passages that an earlier document has; ``n_chars`` follows the text."""
    left = remove_repeats(docs)
    return left.withColumn("n_chars", F.char_length("text").cast(left.schema["n_chars"].dataType)) if "n_chars" in left.columns else left


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, jobs.word_encoder())


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact),
    ("near copies", drop_near),
    ("repeated passages", drop_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``; returns where each piece of a kept document goes."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables_dir)
        result.write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/stage-{number}")
    return docs
