"""Read nested folders of CSV files with headers as one table, using Spark's built-in CSV source."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from feedweir.feeds import Feed
from feedweir.functions.keys import relative_key
from feedweir.sources.csv_lines import file_uri
from feedweir.sources.folders import Folder
from feedweir.sources.tables import build_file_stream_reader

# Placeholder bucket name for manifests of plain folders.
TREE_BUCKET = "source"

_OPTIONS = {"header": True, "recursiveFileLookup": True, "escape": '"'}


def csv_infer_schema(
    spark: SparkSession, root: str, string_columns: Collection[str] = (), **options
) -> StructType:
    """Infer the schema in one pass over all files under ``root``.

    List timestamp columns in ``string_columns``. Otherwise a single malformed row could change
    their inferred type, and with it the date derived from a timestamp with a UTC offset.
    """
    inferred_schema = (
        spark.read.options(**(_OPTIONS | options)).csv(root, inferSchema=True).schema
    )
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name.lower() in string_columns
                else field
            )
            for field in inferred_schema
        ]
    )


def csv_scan_recursive(
    spark: SparkSession,
    root: str,
    schema: StructType | str | None = None,
    check_headers: bool = True,
    **options,
) -> DataFrame:
    """Read all non-hidden files under ``root``, passing ``options`` to the CSV reader.

    Columns are matched by position, so a file with reordered columns fails the read unless
    ``check_headers`` is disabled. Providing a schema skips the inference pass.
    """
    schema = schema or csv_infer_schema(spark, root, **options)
    reader = spark.read.schema(schema).options(**(_OPTIONS | options))
    return reader.csv(root, enforceSchema=not check_headers)


def read_feed_csv(
    spark: SparkSession, bucket_root: str, feed: Feed, **options
) -> DataFrame:
    """Read a feed's files from a bucket as the raw table used for reports and quarantine.

    Adds the source file's key as ``source_key`` and its modification time as ``uploaded_at``.
    """
    raw_df = csv_scan_recursive(
        spark, f"{bucket_root}/{feed.prefix}", feed.schema, **options
    )
    return raw_df.withColumns(
        {
            "source_key": _relative_file_key(spark, bucket_root),
            "uploaded_at": col("_metadata.file_modification_time"),
        }
    )


def _relative_file_key(spark: SparkSession, root: str) -> Column:
    return relative_key(file_uri(), lit(f"{Folder(spark, root).uri.rstrip('/')}/"))


def stream_file_manifest(
    spark: SparkSession, root: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a ``FolderStore`` manifest of the files under ``root`` without opening them."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = (
        build_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(schema)
    )
    return reader.load(root, recursiveFileLookup=True).select(
        lit(TREE_BUCKET).alias("bucket_name"),
        _relative_file_key(spark, root).alias("object_key"),
    )
