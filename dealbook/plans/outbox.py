"""The daily report outbox: one rendered message per clinic and manager."""

from pyspark.sql import DataFrame

from dealbook.functions.dates import to_day
from dealbook.operators import report


def daily_report_outbox(history: DataFrame, roster: DataFrame, day, path: str) -> DataFrame:
    """Render day D's scorecards and replace that day's partition of the
    outbox table at `path` (date, clinic, chat_id, owner, message)."""
    day = to_day(day)
    messages = report.render_messages(report.scorecard(history, roster, day), day)
    messages.drop("date").write.mode("overwrite").parquet(f"{path.rstrip('/')}/date={day.isoformat()}")
    return history.sparkSession.read.parquet(path)
