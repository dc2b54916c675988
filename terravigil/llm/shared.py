"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terravigil.session import work_dir

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words whose hashes one Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Spark removes a query's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: if an executor is lost, later steps read the files
    again instead of repeating the work that made them.  The shuffle files of that
    work are of no more use and are removed, which otherwise waits for the driver's
    garbage collection.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    table._written_to = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``materialise`` returned, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table._written_to)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def id_fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id, as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8 with A-Z lower-cased.

    ``bytes`` methods touch ASCII letters and ASCII white space only, which is
    exactly how these operators define words.
    """
    return text.encode().lower().split() if text else []


class WordHashes(dict):
    """64-bit word hashes, remembered for as many words as memory allows."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Iterable[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64)
