"""Read messages, orders and events from JSON Lines files, mapping object fields to columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, trim, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedweir.functions.numbers import INTEGER, parse_as
from feedweir.operators.json_documents import json_string, with_json_object
from feedweir.sources.csv_lines import file_uri
from feedweir.sources.keyed_table import KeyedTable
from feedweir.sources.tables import SCHEMAS, build_file_stream_reader
from feedweir.streaming.batches import start_batches

_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_TIME = rf"\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}"


def rejected_lines_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of distinct rejected lines per file, with reasons, under a job's folder."""
    schema = "uri string, line string, reason string"
    return KeyedTable(
        spark, f"{folder}/_rejected_lines", schema, keys=["uri", "line"], order_by=[]
    )


def _parse_json_lines(
    lines_df: DataFrame, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Parse text lines with a raw table's schema and return the valid rows and rejected lines.

    A valid row has an integer ID in the table's first column and an ISO 8601 ``received_at``, which
    defaults to UTC if it has no offset. A body that is a non-string JSON value is serialized.
    """
    id_field, *other_fields = schema = StructType.fromDDL(SCHEMAS[table_name])
    lines_df = lines_df.select(file_uri(), col("value").alias("line")).filter(
        trim("line") != ""
    )
    members = col("members")
    raw_ts = json_string(members["received_at"])
    zoned_ts = when(raw_ts.rlike(f"{_ZONE}$"), raw_ts).otherwise(
        concat(raw_ts, lit("Z"))
    )
    parsed_df = with_json_object(
        lines_df, "members", col("line"), schema.names
    ).withColumns(
        {
            **{
                field.name: members[field.name].try_cast(field.dataType)
                for field in other_fields
            },
            id_field.name: parse_as(
                members[id_field.name].cast("string"), INTEGER, "bigint"
            ),
            "received_at": parse_as(zoned_ts, _ISO_TIME, "timestamp"),
        }
    )
    reason = (
        when(members.isNull(), "not_an_object")
        .when(isnull(id_field.name), "no_id")
        .when(isnull("received_at"), "no_time")
    )
    rejected_df = parsed_df.select("uri", "line", reason.alias("reason")).dropna(
        subset="reason"
    )
    return parsed_df.filter(reason.isNull()).select(*schema.names), rejected_df


def read_json_lines(path: str, table_name: str, rejects: KeyedTable) -> DataFrame:
    """Read JSON Lines files as a raw table, upserting invalid lines into ``rejects``."""
    valid_df, rejected_df = _parse_json_lines(rejects.spark.read.text(path), table_name)
    rejects.upsert(rejected_df)
    return valid_df


def stream_json_lines(
    path: str,
    table_name: str,
    rejects: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> tuple[DataFrame, StreamingQuery]:
    """Return a stream of valid JSON Lines rows and the running query that writes to ``rejects``."""
    valid_df, rejected_df = _parse_json_lines(
        build_file_stream_reader(rejects.spark).text(path), table_name
    )
    return valid_df, start_batches(
        rejected_df, rejects.upsert, checkpoint, trigger_interval
    )
