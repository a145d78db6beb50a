"""A date-partitioned table for streaming deduplication, whose cost scales with the batch size.

Files are sorted by 15-minute bucket and key. Each batch's keys and time ranges are pushed down to
the scan, which uses Parquet statistics to skip files and pages that can't match.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from feedweir.functions.times import HOUR, slot
from feedweir.scratch import materialize
from feedweir.sources.column_types import read_stored_schema
from feedweir.sources.dated_table import (
    read_dated,
    rebalanced,
    rewrite_dates,
    list_partition_dates,
    list_interrupted_rewrites,
    write_by_date,
)
from feedweir.sources.folders import Folder
from feedweir.sources.tables import empty_table

_MAX_PUSHED_KEYS = 1000
_MAX_PUSHED_RANGES = 100
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_EPOCH = date(1970, 1, 1)
_TEXT_UP_TO_HOUR = len("yyyy-MM-dd HH")
# Allow a partition one extra file per this many bytes, to bound the amortized compaction cost.
_BYTES_PER_SPARE_FILE = 4 << 20


def _any_of(conditions: list[Column]) -> Column:
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def _is_null_or_in(column: str, keys: list[int] | list[str]) -> Column:
    """Match nulls or ``keys``. Uses SQL ``IN`` because ``isin`` makes several JVM calls per key."""
    literals = (
        f"string(X'{k.encode().hex()}')" if isinstance(k, str) else f"{k:d}"
        for k in keys
    )
    in_keys = expr(f"`{column}` IN ({', '.join(literals)})") if keys else lit(False)
    return in_keys | isnull(column)


@dataclass(frozen=True)
class DistinctTable:
    """A deduplicated table with an integer or string ``key`` and a ``time`` that falls on ``date``.

    ``time`` is a timestamp column or, with ``time_is_text``, the string that the date was parsed
    from. Duplicate rows share that string, so string ranges match them in any time format, but
    ``reach_hours`` does not widen those ranges.
    """

    spark: SparkSession
    path: str
    key: str
    time: str
    time_is_text: bool = False
    spare_files: int = 32

    def __post_init__(self) -> None:
        # Spark's default Parquet timestamp type, INT96, has no min/max statistics.
        self.spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

    def near(self, df: DataFrame, reach_hours: int = 0) -> DataFrame:
        """Read all stored rows that match a key in ``df`` within ``reach_hours`` of its time.

        The result may also include some non-matching rows.
        """
        if list_interrupted_rewrites(self.spark, self.path):
            self._rewrite([])
        dates = list_partition_dates(self.spark, self.path)
        if not dates:
            return empty_table(self.spark, df.schema)
        margin = reach_hours * _MICROS_PER_HOUR
        time_ranges = self._ranges(df)
        epoch_days = {
            day
            for span in time_ranges
            for day in range(
                (span.first - margin) // _MICROS_PER_DAY,
                (span.last + margin) // _MICROS_PER_DAY + 1,
            )
        }
        scan_dates = {day for day in dates if (day - _EPOCH).days in epoch_days}
        existing_df = read_dated(self.spark, self.path, df.schema, scan_dates).select(
            *df.columns
        )
        return existing_df.filter(
            _any_of([self._within(span, margin) for span in time_ranges])
        )

    def unseen(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that are not in ``existing_df``."""
        # Intersect first so Spark can broadcast a small batch instead of shuffling existing rows.
        return df.subtract(existing_df.intersect(df))

    def append(self, new_df: DataFrame) -> None:
        """Append rows known to be new, and compact affected partitions that have too many files."""
        table_existed = Folder(self.spark, self.path).exists()
        stats = write_by_date(new_df, self.path, layout=self._sorted)
        dates_to_compact = []
        for day in list_partition_dates(self.spark, self.path) if table_existed else []:
            if day.isoformat() in stats.dates:
                file_count, size_bytes = (
                    Folder(self.spark, self.path) / f"date={day}"
                ).usage()
                if file_count > self.spare_files + size_bytes // _BYTES_PER_SPARE_FILE:
                    dates_to_compact.append(day)
        if dates_to_compact:
            self._rewrite(dates_to_compact)

    def add(self, df: DataFrame) -> None:
        """Insert distinct rows not already in the table. Null equals null and NaN equals NaN."""
        if not Folder(self.spark, self.path).exists():
            return self.append(df.distinct())
        df = materialize(df.distinct(), "incoming")
        self.append(self.unseen(df, self.near(df)))

    def _period(self, length: int) -> Column:
        """Return the time bucket: a ``length`` interval for timestamps, or the hour for strings."""
        time = col(self.time)
        return (
            time.substr(1, _TEXT_UP_TO_HOUR)
            if self.time_is_text
            else slot(time, length)
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return rebalanced(df).sortWithinPartitions(
            "date", self._period(HOUR // 4), self.key
        )

    def _rewrite(self, dates: list[date]) -> None:
        schema = read_stored_schema(self.spark, self.path)
        rewrite_dates(
            self.spark, self.path, schema, dates, lambda df: df.distinct(), self._sorted
        )

    def _ranges(self, df: DataFrame) -> list[Row]:
        """Collect time ranges covering ``df`` for predicate pushdown.

        Returns daily ranges with their keys. If there are too many keys, omits them and returns
        hourly ranges, or daily ranges if there are also too many hours.
        """
        midnight = unix_date("date") * _MICROS_PER_DAY
        time = col(self.time)
        micros = midnight if self.time_is_text else unix_micros(time)
        bounds = [F.min(micros).alias("first"), F.max(micros).alias("last")]
        if self.time_is_text:
            # Invalid UTF-8 doesn't round-trip through Python, so it can't be used as a bound.
            all_valid_utf8 = bool_and(is_valid_utf8(time))
            bounds.append(
                when(all_valid_utf8, array(F.min(time), F.max(time))).alias("texts")
            )
        distinct_keys = df.select("date", self.key).distinct()
        if distinct_keys.limit(_MAX_PUSHED_KEYS + 1).count() <= _MAX_PUSHED_KEYS:
            return (
                df.groupBy("date")
                .agg(*bounds, collect_set(self.key).alias("keys"))
                .collect()
            )
        hourly_df = df.groupBy("date", self._period(HOUR)).agg(*bounds)
        if (
            len(hourly_ranges := hourly_df.take(_MAX_PUSHED_RANGES + 1))
            <= _MAX_PUSHED_RANGES
        ):
            return hourly_ranges
        return df.groupBy("date").agg(*bounds).collect()

    def _within(self, span: Row, margin: int) -> Column:
        ts_bounds = [
            timestamp_micros(lit(t)) for t in (span.first - margin, span.last + margin)
        ]
        bounds = span.texts if self.time_is_text else ts_bounds
        in_range = col(self.time).between(*bounds) if bounds else lit(True)
        return (
            in_range & _is_null_or_in(self.key, span["keys"])
            if "keys" in span
            else in_range
        )
