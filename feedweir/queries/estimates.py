"""Queries that derive visitor estimates from the service call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir.operators.estimates import find_backfill_gaps
from feedweir.plans.estimates import estimates_table, fetch_estimates, upsert_estimates
from feedweir.queries import sql_parts as sql
from feedweir.scratch import scratch_path
from feedweir.sources.estimate_service import recorded_source
from feedweir.sources.tables import read_table, spread


def tourist_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the call log's full date range and flatten each response into one row per place."""
    calls = read_table(spark, data_dir, "estimate_responses")
    start, end = calls.agg(F.min("request_date"), F.max("request_date")).first()
    source = recorded_source(spread(calls))
    entries = fetch_estimates(
        spark, source, start, end, scratch_path(spark, "failed-calls")
    )
    return entries.select(
        "call_id", "pos", "request_date", "for_date", "name", "estimated_no_people"
    )


TOURIST_ESTIMATES_SQL = f"SELECT * FROM {sql.ESTIMATE_ENTRIES}"


def tourist_estimates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert estimates from the call log, keeping the latest revision per date and place."""
    table = estimates_table(spark, scratch_path(spark, "estimates"))
    upsert_estimates(spread(read_table(spark, data_dir, "estimate_responses")), table)
    return table.read()


TOURIST_ESTIMATES_UPSERT_SQL = f"SELECT * FROM {sql.CURRENT_ESTIMATES}"


def estimate_backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates that need a backfill for each service."""
    return find_backfill_gaps(read_table(spark, data_dir, "estimate_responses"))


ESTIMATE_BACKFILL_GAPS_SQL = f"""
WITH due AS (
    SELECT service_id, unnest((
        SELECT generate_series(min(request_date), max(request_date), INTERVAL 1 DAY)
        FROM estimate_responses))::DATE AS request_date
    FROM (SELECT DISTINCT service_id FROM estimate_responses))
SELECT service_id, request_date, count(call_id) AS calls,
       CASE WHEN count(call_id) = 0 THEN 'never_asked' WHEN bool_or(good) THEN 'wrong_date'
            ELSE 'failed' END AS reason,
       arg_max_null(http_status, call_id) AS last_status
FROM due LEFT JOIN {sql.CALLS} USING (service_id, request_date)
GROUP BY service_id, request_date
HAVING count(*) FILTER (good AND for_date = request_date::VARCHAR) = 0
"""
