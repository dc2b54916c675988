"""Alert rates from a stream that is stopped and started again."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from terravigil.functions.schemas import MESSAGE_SCHEMA
from terravigil.plans import alert_queries, tables
from terravigil.sources import lake
from terravigil.streaming import rates
from tests.oracle import assert_same, duckdb_over


@pytest.mark.parametrize("parts", [1, 7])
def test_counts_don_t_depend_on_batches_or_restarts(spark, data_root, tmp_path, parts):
    folder = os.path.join(data_root, "sf0.001")
    messages = tables.load(spark, folder, tables.ALERT_MESSAGES).withColumn(
        "part", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    for part in range(1, parts + 1):
        own = messages.where(F.col("part") == part).drop("part")
        # The last part comes twice, as if it had been sent again.
        (own.union(own) if part == parts else own).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        if part in (2, parts):
            stream = (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in")))
            rates.publish_rates(stream, str(tmp_path), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    assert len(lake.complete_runs(spark, str(tmp_path), rates.DATASET)) >= parts
    assert_same(rates.read_rates(spark, str(tmp_path)), duckdb_over(folder), alert_queries.ALERT_RATE_WINDOWS_SQL)

