"""Build a manifest of all files in object storage, with checksums."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedweir.functions.keys import is_hidden
from feedweir.operators.manifests import skip_folder_markers
from feedweir.sources.object_store import ObjectStore
from feedweir.sources.objects import checksum_objects, list_objects


def build_inventory(store: ObjectStore, buckets: DataFrame) -> DataFrame:
    """List every file in the buckets named by ``bucket_name``, including empty and hidden files.

    Returns the manifest expected by ``reports.storage``, plus ``hidden`` and an ``error`` for
    unreadable files. Files are read lazily on each evaluation, so materialize the result to reuse it.
    """
    listing = list_objects(store, buckets.withColumn("prefix", lit("")))
    files = checksum_objects(store, skip_folder_markers(listing).drop("prefix"))
    return files.withColumn("hidden", is_hidden(col("object_key")))
