"""Schema enforcement that keeps column types consistent across a date-partitioned table's files."""

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from feedweir.sources.folders import Folder

# Lossless widening casts. Casting any type to string is also allowed.
_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class ColumnTypeError(ValueError):
    """Raised when a column's type is incompatible with the table's stored schema."""


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the table's merged schema, or an empty schema if the table doesn't exist."""
    table = Folder(spark, path)
    if versions := (table / "_columns").names("*.json"):
        return StructType.fromJson(
            json.loads((table / "_columns").read_text(versions[-1]))
        )
    if table.names("date=*"):
        return spark.read.option("mergeSchema", True).parquet(path).schema
    return StructType()


def record_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    schema_folder = Folder(spark, path) / "_columns"
    filename = f"{len(schema_folder.names('*.json')):06}-{uuid4().hex[:12]}.json"
    schema_folder.write_text(filename, schema.toNullable().json())


def conform_to_stored_schema(df: DataFrame, path: str) -> DataFrame:
    """Align ``df`` with the table's column name casing and types, and record any new columns.

    Raises ``ColumnTypeError`` before anything is written if a cast could change a value.
    """
    existing = {
        field.name.lower(): field for field in read_stored_schema(df.sparkSession, path)
    }
    target_fields = [existing.get(field.name.lower(), field) for field in df.schema]
    for source, target in zip(df.schema, target_fields):
        type_pair = source.dataType.simpleString(), target.dataType.simpleString()
        if type_pair[1] not in (type_pair[0], "string") and type_pair not in _WIDENINGS:
            raise ColumnTypeError(
                f"{source.name} is {type_pair[0]} here but {type_pair[1]} in {path}; give a schema"
            )
    if new_fields := [
        field for field in target_fields if field.name.lower() not in existing
    ]:
        record_schema(
            df.sparkSession, path, StructType([*existing.values(), *new_fields])
        )
    return df.to(
        StructType([StructField(field.name, field.dataType) for field in target_fields])
    )
