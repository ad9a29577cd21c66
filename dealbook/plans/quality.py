"""Quarantine of leads that fail reference checks."""

from pyspark.sql import DataFrame

from dealbook.operators import audits
from dealbook.sources.sinks import write_quarantine

FLAG_OUTPUT = ["branch", "id", "owner_missing", "pipeline_missing", "status_missing", "after_cutoff", "missing_contacts"]


def split_by_reference_checks(flags: DataFrame, quarantine_path: str, passed_path: str):
    """Write flagged leads (with their flags) to the quarantine table and the
    unflagged leads, unchanged, to `passed_path`. Returns (flagged, passed)."""
    flagged_rows = flags.filter(audits.is_flagged())
    passed = flags.filter(~audits.is_flagged()).drop(
        "owner_missing", "pipeline_missing", "status_missing", "after_cutoff", "missing_contacts"
    )
    quarantined = write_quarantine(flagged_rows, quarantine_path)
    passed.write.mode("overwrite").parquet(passed_path)
    return quarantined, flags.sparkSession.read.parquet(passed_path)
