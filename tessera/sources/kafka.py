"""Kafka transport.  Decoding and encoding of payloads live in
:mod:`tessera.plans.tracks`, so they also run on stored records (any table
with Kafka's ``key``, ``value``, ``topic``, ``partition``, ``offset`` and
``timestamp`` columns).  Broker settings always come from the caller, and
the Spark Kafka connector must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def subscribe_options(servers: str, topic: str, starting_offsets: str = "latest",
                      extra: dict | None = None) -> dict[str, str]:
    """Options for reading one topic; ``extra`` may add security settings."""
    if not servers or not topic:
        raise ValueError("servers and topic are required")
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    options.update({str(k): str(v) for k, v in (extra or {}).items()})
    return options


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 extra: dict | None = None) -> DataFrame:
    """Subscribe to a topic as a streaming DataFrame of Kafka records."""
    return spark.readStream.format("kafka").options(**subscribe_options(servers, topic, starting_offsets,
                                                                         extra)).load()


def publish_options(servers: str, topic: str, extra: dict | None = None) -> dict[str, str]:
    """Options for writing messages with ``key`` and ``value`` columns to a topic."""
    if not servers or not topic:
        raise ValueError("servers and topic are required")
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    options.update({str(k): str(v) for k, v in (extra or {}).items()})
    return options


def write_kafka(messages: DataFrame, servers: str, topic: str, extra: dict | None = None) -> None:
    """Publish a table of messages (a batch write: every row, no throttling)."""
    messages.select("key", "value").write.format("kafka").options(**publish_options(servers, topic, extra)).save()


def write_kafka_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                       extra: dict | None = None) -> StreamingQuery:
    """Publish a stream of messages with a checkpoint for restarts."""
    return (messages.select("key", "value").writeStream.format("kafka")
            .options(**publish_options(servers, topic, extra)).option("checkpointLocation", checkpoint).start())
