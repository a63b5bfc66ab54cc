"""The operators over the whole tables of a folder; each takes (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bpe, html_text, infill, jaccard, licenses, likelihood, mixing, packing, quality, repeats, spots,
)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited text's and the next document's."""
    return spots.fingerprint_stability(documents(spark, sf_dir))


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under the subword lattice model and a plain word model."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return likelihood.score_texts(documents(spark, sf_dir), model)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License mentions of every document."""
    return licenses.scan_licenses(documents(spark, sf_dir))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return quality.quality_rules(documents(spark, sf_dir))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encoding_digests(documents(spark, sf_dir), ranks)


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    copies = mixing.sampled_copies(documents(spark, sf_dir))
    return copies.select("doc_id", "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"), "source")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard.near_duplicate_groups(documents(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that every document loses because an earlier document has the same passage."""
    return repeats.repeat_digests(documents(spark, sf_dir))


def fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text rebuilt from it."""
    filled = infill.fill_in_middle(documents(spark, sf_dir))
    original = infill.original_text(F.col("output"), F.col("form"))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                         F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = packing.pack_documents(documents(spark, sf_dir), ranks)
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
