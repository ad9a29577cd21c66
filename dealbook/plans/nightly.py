"""The nightly run: extract, load, combine, snapshot, report.

1. Freshness gate: which branches' lead records landed on the run date.
2. Extract each branch into its wide export table (retried on failure, and
   redone once when the written extract is not from the day of the run).
3. Load the exports as typed tables and replace the combined table.
4. Replace the report day's rows of the snapshot history.
5. Render the day's scorecards into the outbox.

Every step writes its own table under the run folder, so a failed step can be
re-run from the tables of the steps before it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.dates import to_day
from dealbook.operators import audits, kpi
from dealbook.plans import history as history_table
from dealbook.plans import load as load_plan
from dealbook.plans import outbox
from dealbook.sources.sinks import replace_table

log = logging.getLogger(__name__)


def extract_with_retry(build, path: str, attempts: int = 2) -> DataFrame:
    """Write the table `build()` returns to `path`, trying again on failure."""
    for attempt in range(1, attempts + 1):
        try:
            return replace_table(build(), path)
        except Exception:
            if attempt == attempts:
                raise
            log.warning("extract to %s failed, attempt %d of %d", path, attempt, attempts)
    raise RuntimeError("unreachable")


def run(
    spark: SparkSession,
    leads: DataFrame,
    extract_branch,
    roster: DataFrame,
    history_path: str,
    run_dir: str,
    day,
    run_date,
    branches=("east", "west"),
    written_on=None,
) -> DataFrame:
    """Run the chain; `extract_branch(branch)` builds a branch's wide export.
    Returns the outbox table; the freshness report is written next to it."""
    day, run_date = to_day(day), to_day(run_date)
    freshness = audits.source_freshness(leads, branches, run_date)
    freshness.write.mode("overwrite").parquet(f"{run_dir}/freshness")
    for row in spark.read.parquet(f"{run_dir}/freshness").filter(~F.col("fresh")).collect():
        log.warning("branch %s has no landing on %s (last %s)", row["branch"], run_date, row["last_landed_at"])

    exports = {}
    paths = {b: f"{run_dir}/exports/export_{b}" for b in branches}
    for b in branches:
        exports[b] = extract_with_retry(lambda b=b: extract_branch(b), paths[b])
    if written_on is not None:
        # Gate before loading: an extract not written on `written_on` is redone once.
        gate = audits.extract_freshness(spark, paths, to_day(written_on))
        gate.write.mode("overwrite").parquet(f"{run_dir}/extract_gate")
        for row in spark.read.parquet(f"{run_dir}/extract_gate").filter(~F.col("fresh")).collect():
            log.warning("extract of %s is stale, extracting again", row["branch"])
            b = row["branch"]
            exports[b] = extract_with_retry(lambda b=b: extract_branch(b), paths[b] + "_retry")
    load_plan.combined_table_refresh(spark, {f"export_{b}": df for b, df in exports.items()}, f"{run_dir}/combined")

    rows = kpi.range_snapshot(kpi.stacked_rows(exports), roster, day, day)
    history = history_table.append_days(spark, rows, history_path, day, day)
    return outbox.daily_report_outbox(history, roster, day, f"{run_dir}/outbox")
