"""Corpus jobs of ``(spark, tables_dir)`` over the ``documents`` table and its companions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, fill_in_middle, jaccard_join, lexical_search, mixing, personal_data, toxicity, vector_links
from vitrine.llm.storage import keep
from vitrine.llm.suffix_dedup import remove_repeats
from vitrine.llm.token_counts import count_tokens


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with their best place and similarity."""
    return decontamination.find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones.

    The rest, chosen by a checksum of the id, is held out for measuring accuracy.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, _table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90 % common three-word shingles."""
    linked = jaccard_join.link_documents(_table(spark, tables_dir, "documents"), n=3, percent=90)
    return linked.select("doc_id", "n_shingles", "component_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    ``base_sha256`` digests the plainly written findings alone; ``spans`` and
    the counts also have the disguised ones.
    """
    found = _table(spark, tables_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    counts = [F.expr(f"cast(size(filter(found, f -> f.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in personal_data.KINDS]
    written = "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
    plain = F.expr(written.format("filter(found, f -> f.plain)"))
    return found.select("doc_id", *counts, F.sha2(plain, 256).alias("base_sha256"), F.expr(written.format("found")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    documents = _table(spark, tables_dir, "documents")
    sized = keep(documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")))
    return mixing.mix(sized, F.col("words")).select("doc_id", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by the SentencePiece model in ``TOKENIZER_DIR``, and whether they exceed 4,096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(_table(spark, tables_dir, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in strings of 100 bytes that came earlier, and a digest of the rest."""
    left = remove_repeats(_table(spark, tables_dir, "documents"))
    removed = F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]), F.lit(0))
    return left.select(
        "doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def filled_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle.rearrange(_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of at least 0.98, with the one of each group to keep."""
    return vector_links.link_vectors(_table(spark, tables_dir, "embeddings"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by an exact lexical score."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
