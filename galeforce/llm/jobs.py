"""Named corpus jobs ``(spark, tables_dir) -> DataFrame`` over a folder of ``<table>.parquet`` inputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.llm.bpe import WordEncoder, encode_documents
from galeforce.llm.exact_dedup import deduplicate
from galeforce.llm.language import fit_languages, identify_languages
from galeforce.llm.lattice_lm import score_documents, vocabulary_pieces
from galeforce.llm.near_join import near_copies
from galeforce.llm.neighbours import nearest
from galeforce.llm.packing import pack_documents
from galeforce.llm.periodic_runs import collapse_runs
from galeforce.llm.personal_data import KINDS, find_personal_data
from galeforce.llm.quality import QualityModel, fit_quality, score_quality
from galeforce.llm.substring_dedup import measure_repeats

# The least score of a document that counts as good.
GOOD_ENOUGH = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_encoder(path: str | None = None) -> WordEncoder:
    """The encoder of a tokenizers file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return WordEncoder(f.read())


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number and digest of its token ids, and the digest of the text they decode to."""
    coded = encode_documents(_table(spark, tables_dir, "documents"), word_encoder())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document its place in a training sequence of at most 4096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), word_encoder())


def _share(divisor: int, remainder: int) -> Column:
    """Whether a document falls into one of ``divisor`` equal shares, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """The classifier fitted on labelled documents outside the held-out fifth."""
    labels = _table(spark, tables_dir, "labels").where(~_share(5, 0))
    return fit_quality(_table(spark, tables_dir, "documents"), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its quality score and class, and whether it was held out of the training."""
    scored = score_quality(_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    return scored.select("doc_id", _share(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the one that stays for its text, white space aside, and how many share that text."""
    return deduplicate(_table(spark, tables_dir, "documents")).select("doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the class of near copies it belongs to and the number of its links."""
    return near_copies(_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links", "n_linked_texts")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many of its words an earlier document already has in a run of 13, and a digest of the rest."""
    found = measure_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its log10 probability under a subword lattice and a plain word model, a tenth held out of both."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = vocabulary_pieces(f.read())
    scored = score_documents(_table(spark, tables_dir, "documents"), ~_share(10, 0), pieces)
    return scored.select("doc_id", _share(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its language, learned from documents outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~_share(4, 2))))
    return found.select("doc_id", _share(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "outlier")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product."""
    return nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def periodic_digests(docs: DataFrame) -> DataFrame:
    """Per document its periodic runs of words, the one that repeats most, and a digest of the text without the repeats."""
    found = collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    most = F.reduce("runs", F.get("runs", 0), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    exponent = F.expr("1000 * most.length div most.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period", exponent, "runs_sha256", "collapsed_sha256")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of exact places of each kind of personal data, their digest, and all places found."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    exact, counts = F.filter("spans", lambda s: s["exact"]), [count(k.name) for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
