"""Reading a message topic, as a batch or as a stream.

With ``format="kafka"`` the topic is read through Spark's Kafka source
(which needs the ``spark-sql-kafka-0-10`` package on the classpath).  Any
other format reads landed records from files with the same columns as the
Kafka source (``partition``, ``offset``, ``topic``, ``key``, ``value``,
``timestamp``, ``timestamp_type``), which is how topics are kept offline
and in tests.  Either way the schema is fixed, not inferred, and reading
starts from the earliest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.operators.messages import of_topic
from tickline.schema import TICK_TOPIC, TOPIC_RECORD_SCHEMA

KAFKA_COLUMNS = ["partition", "offset", "topic", "key", "value", "timestamp", "timestampType"]

#: Schema of offline topic files: the record columns plus the write sequence
#: folder (``seq=<n>``), declared so that a stream started on an empty topic
#: reads later writes with the same schema.
FILE_TOPIC_SCHEMA = T.StructType([*TOPIC_RECORD_SCHEMA.fields, T.StructField("seq", T.IntegerType(), True)])


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(*KAFKA_COLUMNS[:-1], F.col("timestampType").alias("timestamp_type"))


def read_topic(spark: SparkSession, path_or_servers: str, topic: str | None = TICK_TOPIC,
               format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of every record of ``topic`` (all topics when None), from the earliest offset."""
    opts = dict(options or {})
    if format == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", path_or_servers)
        reader = reader.option("subscribe" if topic else "subscribePattern", topic or ".*")
        reader = reader.option("startingOffsets", "earliest").options(**opts)
        return _from_kafka(reader.load())
    df = spark.read.schema(FILE_TOPIC_SCHEMA).options(**opts).format(format).load(path_or_servers)
    df = df.select(*TOPIC_RECORD_SCHEMA.fieldNames())
    return of_topic(df, topic) if topic else df


def subscribe(spark: SparkSession, path_or_servers: str, topic: str | None = TICK_TOPIC,
              format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Streaming read of ``topic`` (all topics when None) starting from its earliest offset.

    Rate limits pass through ``options``: ``maxOffsetsPerTrigger`` for Kafka,
    ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` for files.
    """
    opts = dict(options or {})
    if format == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", path_or_servers)
        reader = reader.option("subscribe" if topic else "subscribePattern", topic or ".*")
        reader = reader.option("startingOffsets", "earliest").option("failOnDataLoss", "true").options(**opts)
        return _from_kafka(reader.load())
    df = spark.readStream.schema(FILE_TOPIC_SCHEMA).options(**opts).format(format).load(path_or_servers)
    df = df.select(*TOPIC_RECORD_SCHEMA.fieldNames())
    return of_topic(df, topic) if topic else df
