"""Shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a document's hash.  The directory starts with
one shard for everything, and only shards over the byte limit split on their next
bit, so that it is deep where the data is heavy and shallow elsewhere.  Sizes are
summed once per cell of sixteen more bits, and the splits are worked out on those
sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terravigil.llm.shared import materialise, text_or_empty

LIMIT_BYTES = 64 * 1024 * 1024
#: Bits that one pass over the documents can split on.
STEP_BITS = 16


def _prefix(value: str | Column, drop: Column) -> Column:
    """``value`` without its lowest ``drop`` bits; 64 bits leave nothing."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(drop >= 64, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", value, drop.cast("int")))


def split_shards(sizes: DataFrame, limit_bytes: int) -> list[DataFrame]:
    """The shards' directory for rows of ``hash`` and ``n_bytes``: a table for each STEP_BITS.

    Each has ``cell``, the first bits of a hash, with the ``depth`` and ``node`` of its shard
    and the shard's totals.  They are null where the next table splits further.
    """
    pending, directory = sizes, []
    for base in range(0, 64, STEP_BITS):
        depth = base + STEP_BITS
        cells = (pending.groupBy(_prefix("hash", F.lit(64 - depth)).alias("cell"))
                 .agg(F.sum("n_bytes").alias("cell_bytes"), F.count(F.lit(1)).alias("cell_docs")))
        # A cell lies in one shard candidate for each depth; those of the last pass are split already.
        nodes = cells.withColumn("depth", F.explode(F.sequence(F.lit(base + (base > 0)), F.lit(depth))))
        nodes = nodes.withColumn("node", _prefix("cell", depth - F.col("depth")))
        totals = nodes.groupBy("depth", "node").agg(F.sum("cell_bytes").alias("shard_bytes"),
                                                    F.sum("cell_docs").alias("shard_docs"))
        fits = (F.col("shard_bytes") <= limit_bytes) | (F.col("shard_docs") == 1) | (F.col("depth") == 64)
        # Of the candidates that fit, the shallowest is the cell's shard.
        directory.append(materialise(
            nodes.join(totals, ["depth", "node"]).groupBy("cell").agg(
                F.min(F.when(fits, F.struct("depth", "node", "shard_bytes", "shard_docs"))).alias("s"))
            .select("cell", "s.*"), "shard-directory"))
        deeper = directory[-1].where("depth is null")
        if deeper.isEmpty():
            break
        pending = materialise(pending.withColumn("cell", _prefix("hash", F.lit(64 - depth)))
                              .join(deeper.select("cell"), "cell", "left_semi").drop("cell"), "shard-sizes")
    return directory


def find_shards(rows: DataFrame, directory: list[DataFrame]) -> DataFrame:
    """Add ``shard``, ``shard_bytes`` and ``shard_docs`` to rows with a ``hash``."""
    found = rows.withColumn("found", F.lit(None).cast("struct<shard:string,shard_bytes:bigint,shard_docs:bigint>"))
    for step, table in enumerate(directory, 1):
        bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(node), depth, '0')"))
        table = table.where("depth is not null").select(
            "cell", F.struct(bits.alias("shard"), "shard_bytes", "shard_docs").alias("now"))
        found = (found.withColumn("cell", _prefix("hash", F.lit(64 - step * STEP_BITS))).join(table, "cell", "left")
                 .withColumn("found", F.coalesce("found", "now")).drop("cell", "now"))
    return found.select(*rows.columns, "found.*")


def document_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("hash")


def text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long").alias("n_bytes")


def assign_shards(docs: DataFrame, limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """Per row ``doc_id``, ``n_bytes`` of its text in UTF-8, and its shard.

    ``shard`` is the bit prefix as text (empty for the only one), ``shard_bytes`` and
    ``shard_docs`` are its totals.  A shard exceeds the limit only if it is a single
    document, or rows equal in ``doc_id`` and text, which no hash can separate.
    Null texts have no bytes.  Other columns are ignored.
    """
    sizes = materialise(docs.select("doc_id", text_bytes(), document_hash()), "shard-sizes")
    return find_shards(sizes, split_shards(sizes, limit_bytes)).drop("hash")


def write_shards(docs: DataFrame, path: str, limit_bytes: int = LIMIT_BYTES) -> None:
    """Write all documents with all their columns below ``path``, one folder for each shard.

    The folders are named ``shard=s`` and the shard's bits.  Each row is written
    once, also a repeated one or one without a ``doc_id``.  A column of the documents
    named ``shard`` gets underscores after its name.
    """
    names = {name.lower() for name in docs.columns}
    for name in docs.columns:
        if name.lower() == "shard":
            free = f"{name}_"
            while free.lower() in names:
                free += "_"
            docs = docs.withColumnRenamed(name, free)
    sizes = materialise(docs.select(text_bytes(), document_hash()), "shard-sizes")
    rows = find_shards(docs.select(F.struct("*").alias("document"), document_hash()),
                       split_shards(sizes, limit_bytes))
    # Rebalanced, so that a shard is few files, and one that is too large for a task is split among several.
    (rows.select("document.*", F.concat(F.lit("s"), "shard").alias("shard")).hint("rebalance", "shard")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """What ``assign_shards`` returns, taken from the documents written below ``path``."""
    rows = (spark.read.schema("doc_id long, text string, shard string").parquet(path)
            .select("doc_id", text_bytes(), F.expr("substring(shard, 2)").alias("shard")))
    totals = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_docs"))
    return rows.join(totals, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs")
