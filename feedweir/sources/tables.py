"""Plain Parquet tables. Each raw table is a ``<name>.parquet`` file or directory in ``data_dir``."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedweir.feeds import FEEDS, POLLUTION, SENSOR, WEATHER, Feed

_UPLOAD_METADATA_SCHEMA = "source_key string, uploaded_at timestamp"

SCHEMAS = {
    "weather_readings": f"{WEATHER.schema}, {_UPLOAD_METADATA_SCHEMA}",
    "pollution_readings": f"{POLLUTION.schema}, {_UPLOAD_METADATA_SCHEMA}",
    "sensor_readings": f"{SENSOR.schema}, {_UPLOAD_METADATA_SCHEMA}",
    "lake_objects": (
        "object_key string, bucket_name string, last_modified timestamp, content binary"
    ),
    "archive_tasks": (
        "task_id bigint, loader string, source_bucket string, dest_bucket string,"
        " city_prefix string, dest_prefix string, min_day int, max_day int"
    ),
    "arrival_messages": "message_id bigint, batch_id bigint, received_at timestamp, body string",
    "relay_events": (
        "event_id bigint, received_at timestamp, records array<struct<event_name: string,"
        " s3: struct<bucket: struct<name: string>, object: struct<key: string>>>>"
    ),
    "order_requests": "seq bigint, received_at timestamp, body string",
    "estimate_responses": (
        "call_id bigint, service_id bigint, request_date date, fetched_at timestamp,"
        " http_status int, body string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw records, each with its source file's ``source_key`` and ``uploaded_at``."""
    return read_table(spark, data_dir, f"{feed.name}_readings")


def read_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_feed(spark, data_dir, feed) for feed in FEEDS.values()}


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int = 10_000
) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of its age.

    A backlog is split into micro-batches, so only the last one is reprocessed after a failure.
    """
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using the schema of table ``name``."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table's files as a stream."""
    # File streams treat a plain path as a directory. Braces make it a glob, which can match a file.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", name)


def spread(df: DataFrame, tasks_per_split: int = 8) -> DataFrame:
    """Repartition a scan only if it would leave most cores idle during expensive parsing."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if not 0 < splits <= cores // 2:
        return df
    return df.repartition(min(cores, splits * tasks_per_split))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).filter(lit(False))


def build_isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that won't commit output left in the same directory by a killed write.

    Hadoop commits all finished tasks under ``_temporary/<attempt>``, and Spark's attempt ID is
    always 0. A random attempt ID ensures that a write commits only its own tasks' output.
    """
    return df.write.option("mapreduce.job.application.attempt.id", secrets.randbits(31))


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a plain Parquet table, creating it if it does not exist."""
    build_isolated_writer(df).mode("append").parquet(path)
