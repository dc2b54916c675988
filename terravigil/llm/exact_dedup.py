"""Exact duplicates, found through a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of documents is
reduced to one row per distinct digest, a sort-merge anti-join finds the digests
that the index lacks, and these are appended.  Later batches are thus compared
with everything seen before without reading any earlier text again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terravigil.llm.shared import materialise, text_or_empty
from terravigil.session import work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest() -> Column:
    """The SHA-256 of a text, with white space runs as one space."""
    return F.sha2(F.regexp_replace(text_or_empty(), WHITE_SPACE, " "), 256)


def open_index(spark: SparkSession, name: str, path: str, buckets: int) -> None:
    """Make the index stored under ``path`` known to this session as table ``name``."""
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
        f"LOCATION '{location}'")


def new_index(spark: SparkSession, buckets: int | None = None) -> str:
    """An empty index in the shared checkpoint folder; returns its table name."""
    name = f"text_digests_{uuid.uuid4().hex[:12]}"
    open_index(spark, name, work_dir(spark, name),
               buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return name


def find_copies(docs: DataFrame, index: str) -> DataFrame:
    """Compare documents with the index and with each other, and extend the index.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document that
    stays for this text), ``group_size`` (rows of this batch with the text),
    ``kept`` and ``text_sha256``.  The smallest ``doc_id`` of a text stays, or
    the one that the index already holds, so that repeating a batch gives the
    same answer.  Null texts count as empty ones; repeated rows of one
    ``doc_id`` share their answer; rows without a ``doc_id`` never stand for a
    text that another row has.  Other columns are ignored.
    """
    spark = docs.sparkSession
    digests = materialise(docs.select("doc_id", text_digest().alias("text_sha256")), "text-digests")
    groups = materialise(
        digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                           F.count(F.lit(1)).alias("group_size")),
        "digest-groups")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}")
                  .where("col_name = 'Num Buckets'").first()["data_type"])
    (groups.join(spark.table(index), "text_sha256", "left_anti")
     .select("text_sha256", "keep_id")
     .repartition(buckets, "text_sha256")
     .write.bucketBy(buckets, "text_sha256").sortBy("text_sha256")
     .mode("append").format("parquet").saveAsTable(index))
    # Written out, so that the last join shuffles both sides and adaptive
    # execution can split a digest that very many rows share.
    known = materialise(groups.drop("keep_id").join(spark.table(index), "text_sha256"),
                        "known-digests")
    return digests.join(known, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, index: str) -> DataFrame:
    """One document for each text that the index lacked, with all its columns.

    Documents are told apart by ``doc_id`` and text together, so those without an id
    and those that share one stay if their text is new.  Of rows that repeat both, one
    stays.
    """
    kept = materialise(find_copies(docs, index).where("kept").groupBy("doc_id", "text_sha256")
                       .agg(F.count(F.lit(1)).alias("n_rows")), "kept-texts")
    documents = docs.select(F.struct("*").alias("document"), "doc_id", text_digest().alias("text_sha256"))
    same = documents["doc_id"].eqNullSafe(kept["doc_id"]) & (documents["text_sha256"] == kept["text_sha256"])
    stay = documents.join(kept, same, "left_semi")
    if not kept.where("n_rows > 1").isEmpty():  # else the texts need no further shuffle
        stay = stay.dropDuplicates(["doc_id", "text_sha256"])
    return stay.select("document.*")
