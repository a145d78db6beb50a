"""Track the inputs processed by earlier runs so that each is loaded exactly once.

Keys from completed runs are stored in a keyed table, and only the latest run can be incomplete. A
run therefore accesses only a few dozen files, regardless of how many runs preceded it.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedweir.sources.batch_log import BatchLog
from feedweir.sources.keyed_table import KeyedTable


class Run(NamedTuple):
    """A run's number, its claimed inputs, and whether it resumes an earlier attempt."""

    number: int
    claimed: DataFrame
    resumed: bool


def load_once(
    journal_path: str,
    input_df: DataFrame,
    keys: Sequence[str],
    load: Callable[[Run], DataFrame | None],
    run_no: int | None = None,
    ready: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Call ``load`` on the rows of ``input_df`` whose ``keys`` no earlier run has claimed.

    A run persists its claim before loading. The claim is the result of applying ``ready`` to the
    new inputs, which may defer some to a later run. If a run is interrupted, the next call first
    resumes it with the same claim, even if the inputs have changed. Repeating a completed
    ``run_no`` is a no-op; if omitted, the next available number is used. ``load`` may return
    claimed inputs that it could not process, which releases them for a later run.

    Returns the rows of ``input_df`` that remain unclaimed.
    """
    spark = input_df.sparkSession
    key_schema = input_df.select(*keys).schema.toNullable().toDDL()
    claim_log = BatchLog(spark, journal_path, ready(input_df).schema)
    processed_keys = KeyedTable(
        spark,
        f"{journal_path}/_finished",
        key_schema,
        keys,
        order_by=[],
        count_versions_once=True,
    )
    # File n records the number of the n-th run started and the highest run number so far.
    starts_folder = claim_log.folder / "_starts"
    num_starts = starts_folder.last_number()
    if not num_starts and claim_log.names():
        raise ValueError(
            f"{journal_path} has claims, but no record of the runs that made them"
        )
    last_run, max_run = (
        starts_folder.read_text(str(num_starts)).split() if num_starts else ("0", "0")
    )
    current_run = str(int(max_run) + 1 if run_no is None else run_no)

    def get_unclaimed_inputs() -> DataFrame:
        return input_df.join(processed_keys.history(), list(keys), "left_anti")

    def process_claim(run_id: str, resumed: bool) -> None:
        claimed_df = claim_log.read_batch(run_id)
        released_df = load(Run(int(run_id), claimed_df, resumed))
        keys_df = claimed_df.select(*keys)
        if released_df is not None:
            keys_df = keys_df.subtract(released_df.select(*keys))
        processed_keys.upsert(keys_df, run_id)

    if processed_keys.holds(current_run):
        return get_unclaimed_inputs()
    if claim_log.holds(last_run) and not processed_keys.holds(last_run):
        process_claim(last_run, resumed=True)
    if not claim_log.holds(current_run):
        starts_folder.write_text(
            str(num_starts + 1), f"{current_run} {max(current_run, max_run, key=int)}"
        )
        claim_log.write(current_run, ready(get_unclaimed_inputs()))
        process_claim(current_run, resumed=False)
    return get_unclaimed_inputs()
