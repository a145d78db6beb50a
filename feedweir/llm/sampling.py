"""Size-limited sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, struct, xxhash64


def sample_training_rows(
    df: DataFrame, max_rows: int, *key_cols: Column | str
) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically by hashing ``key_cols``.

    Rows are deduplicated by key. A pre-filter reduces the input to slightly more than the sample
    size to avoid sorting a large table.
    """
    key_hash = xxhash64(*key_cols)
    distinct_count = df.agg(approx_count_distinct(key_hash, 0.02)).first()[0]
    fraction = (1.2 * max_rows + 100) / max(distinct_count, 1)
    candidates = df.select(struct("*").alias("row"), key_hash.alias("rank"))
    candidates = candidates.filter(col("rank") / 2.0**64 + 0.5 <= fraction)
    deduplicated = candidates.groupBy("rank").agg(F.min("row").alias("row"))
    return deduplicated.orderBy("rank").limit(max_rows).select("row.*")
