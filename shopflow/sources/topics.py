"""Message topics: Kafka when the connector is on the classpath, folders otherwise.

A message is unkeyed JSON text.  The Kafka forms read and write the
connector's ``value`` column; the folder forms keep one folder per topic
(see :mod:`shopflow.streaming.ingest`), which serves replays and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Messages of ``topic`` as ``topic, value, ingest_ts, seq``; ``seq`` is the partition offset order."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_ts"),
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
    )


def write_kafka(messages: DataFrame, servers: str, checkpoint: str):
    """Publish a stream of ``topic, value`` rows, each to the topic it names."""
    return (
        messages.select("topic", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def write_topic_folders(messages: DataFrame, path: str) -> None:
    """Write a batch of ``topic, value, ...`` rows into one folder per topic."""
    messages.write.mode("append").partitionBy("topic").parquet(path)
