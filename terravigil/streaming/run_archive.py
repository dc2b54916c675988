"""Archive the alert topic until stopped.

    spark-submit --packages <the Kafka connector of your Spark version> \\
        terravigil/streaming/run_archive.py --brokers broker:9092 \\
        --archive /lake/alerts --checkpoints /lake/_checkpoints/alerts
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from terravigil.streaming import alerts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--brokers", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--archive", required=True, help="folder of the Parquet archive")
    parser.add_argument("--checkpoints", required=True, help="folder of the queries' checkpoints")
    parser.add_argument("--topic", default=alerts.TOPIC)
    parser.add_argument("--starting-offsets", default="latest", help="where the first run starts")
    parser.add_argument("--console", action="store_true", help="also print each batch")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("terravigil-alerts").getOrCreate()
    stream = alerts.read_alert_stream(spark, args.brokers, args.topic, args.starting_offsets)
    alerts.run_alert_archive(spark, stream, args.archive, args.checkpoints, console=args.console)


if __name__ == "__main__":
    main()
