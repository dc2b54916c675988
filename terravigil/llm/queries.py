"""Named queries: each operator with its production settings over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terravigil.llm import (exact_dedup, language_id, language_model, lexical_search, mixing, near_dedup,
                            neighbours, packing, repeats, sharding, token_planes, toxicity, whitening)
from terravigil.llm.shared import read_table
from terravigil.session import work_dir


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the one that stays for its text."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"), exact_dedup.new_index(spark))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids; report each one's place and checksum from the files."""
    path = work_dir(spark, "token-planes")
    token_planes.write_tokens(read_table(spark, folder, "documents"), path)
    return token_planes.token_checksums(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that a weighted mix of the sources takes."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity by its nearest labelled examples."""
    return toxicity.score_documents(read_table(spark, folder, "documents"),
                                    read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; a row for each piece."""
    return packing.pack(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near copies and whether it stays."""
    return near_dedup.near_copies(read_table(spark, folder, "documents"), shingle_words=2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the twenty with the largest inner product."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in shards of bounded size; report each one's shard from the files."""
    path = work_dir(spark, "document-shards")
    sharding.write_shards(read_table(spark, folder, "documents"), path)
    return sharding.read_shards(spark, path)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a language model of four fifths of them."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without the passages that occur more than once."""
    cut = repeats.cut_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight leading principal components, scaled to variance one."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item, the fifty documents whose words match it best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of them."""
    return language_id.predict_languages(read_table(spark, folder, "documents"))
