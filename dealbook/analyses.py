"""Named queries on patients, stages, owners, drift and stored summaries. Like
those in `dealbook.jobs`, each takes (spark, data_dir) and returns a DataFrame."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook import jobs
from dealbook.functions.dates import business_date, month_of
from dealbook.operators import custom_fields as cf
from dealbook.operators import debts, extract, history, kpi, lead_kpi, patients, versions
from dealbook.operators.current import DEFAULT_CUTOFF, latest_versions, lead_scope
from dealbook.operators.report import all_daily_totals, corrected_scorecards
from dealbook.plans import extracts, sketches, totals
from dealbook.session import new_run_dir, stored, table_exists
from dealbook.sources import pages, sinks
from dealbook.sources.tables import read_export, read_table

CLINIC_LABEL = "Клиника Речная"
CLINIC_COLUMN = "lead_Klinika"
# 2024-04-05 00:00 UTC, once the update runs after the first landing are complete.
UPDATES_CUTOFF = 1712275200
# Branches spell the source's field in either way; the first that is filled counts.
SOURCE_COLUMNS = ("lead_utm_source", "lead_UTM_SOURCE")


def _all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed version of every lead, of the first run and later ones."""
    return read_table(spark, data_dir, "leads").unionByName(read_table(spark, data_dir, "lead_updates"))


def _first_contact() -> F.Column:
    return F.get(F.col("_embedded.contacts.id"), F.lit(0))


def lead_extract_filled(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = DEFAULT_CUTOFF,
    pipelines: dict | None = None,
    branch_labels: dict | None = None,
) -> DataFrame:
    """The extract of each branch's chosen pipelines (see `extract_pipelines`), one
    row per lead and column, with its clinic label, blanks in all-number columns
    filled with 0, and the column's type."""
    leads = _chosen_leads(spark, data_dir, read_table(spark, data_dir, "leads"), cutoff, pipelines)
    return extract.filled(_extract_cells(spark, data_dir, leads, branch_labels))


def _chosen_leads(spark, data_dir, records, cutoff, pipelines=None):
    """The current version of each lead in the extract's pipelines."""
    stages = read_table(spark, data_dir, "pipelines")
    chosen = extract.extract_pipelines(stages, pipelines)
    return lead_scope(records, stages, cutoff).join(chosen, ["branch", "pipeline_id"], "left_semi")


def _extract_cells(spark, data_dir, leads, branch_labels=None):
    return _extract_entries(spark, data_dir, leads, branch_labels).select("branch", "id", F.inline("entries"))


def _extract_entries(spark, data_dir, leads, branch_labels=None):
    label = F.lit(CLINIC_LABEL)
    for branch, text in (branch_labels or {}).items():
        label = F.when(F.col("branch") == branch, F.lit(text)).otherwise(label)
    users, stages, catalogue = (read_table(spark, data_dir, t) for t in ("crm_users", "pipelines", "field_catalogue"))
    return extract.extract_entries(leads, users, stages, catalogue, label)


def lead_extract_changes(spark: SparkSession, data_dir: str, cutoff: int = UPDATES_CUTOFF, store: str | None = None) -> DataFrame:
    """Every cell of the branch extracts that later update runs changed, up to the
    cutoff. The extracts are kept in the folder `store`, by default a new one, where
    an extract of the first landing is stored before."""
    store = store or new_run_dir(spark, "branch-extracts") + "/table"
    cells = lambda leads: _extract_entries(spark, data_dir, leads)
    if not table_exists(spark, store):
        first = lambda records: _chosen_leads(spark, data_dir, records, DEFAULT_CUTOFF)
        extracts.store_extract(read_table(spark, data_dir, "leads"), first, cells, store)
    later = lambda records: _chosen_leads(spark, data_dir, records, cutoff)
    return extracts.refresh_extract(_all_versions(spark, data_dir), later, cells, store)


def _patient_tables(spark, data_dir):
    """Contacts, their phones, each lead's first contact, and the payments."""
    catalogue, contacts = read_table(spark, data_dir, "field_catalogue"), read_table(spark, data_dir, "contacts")
    leads = latest_versions(read_table(spark, data_dir, "leads"))
    records = contacts.select("branch", "id", "custom_fields_values").distinct()
    return (
        contacts.select("branch", "id"),
        cf.phone_digits({"contacts": records}, catalogue),
        leads.select("branch", "id", _first_contact().alias("contact_id")),
        jobs.lead_payment_ledger(spark, data_dir),
    )


def patient_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts and branches joined into patients by shared phones, with each
    patient's leads and paid revenue."""
    return patients.patient_revenue(*_patient_tables(spark, data_dir))


def patient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the patients who first paid in a month pay again in later months,
    and how much."""
    return patients.retention(*_patient_tables(spark, data_dir))


def overdue_payment_plans(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """The leads whose planned payments up to the day are not covered by payments,
    with the amount and age of the debt."""
    return debts.overdue_plans(jobs._ledger(spark, data_dir), day)


def source_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, advertising source and month of creation: the leads, how many of
    them paid, and how much. Spelling of a source counts without letter case and
    surrounding white space; leads without one form the source null."""
    catalogue = read_table(spark, data_dir, "field_catalogue")
    leads = latest_versions(read_table(spark, data_dir, "leads"))
    records = leads.select("branch", "id", F.trunc(business_date(F.col("created_at")), "month").alias("created_month"), "custom_fields_values")
    fields = cf.last_field_per_name(catalogue, "leads").filter(F.col("column").isin(*SOURCE_COLUMNS))
    named = lambda c: F.nullif(F.regexp_replace(F.try_element_at("custom", F.lit(c)), r"(?U)^\s+|\s+$", ""), F.lit(""))
    sources = cf.with_cell_map(records, fields, "column").select(
        "branch", "id", "created_month", F.lower(F.coalesce(*[named(c) for c in SOURCE_COLUMNS])).alias("source")
    )
    amount = F.coalesce("amount", F.lit(0))
    paid = jobs.lead_payment_ledger(spark, data_dir).filter("kind = 'paid'").groupBy("branch", "id").agg(
        F.sum(amount).alias("paid"), F.bool_or(amount > 0).alias("pays")
    )
    return sources.join(paid, ["branch", "id"], "left").groupBy("branch", "source", "created_month").agg(
        F.count("*").alias("leads"),
        F.count_if("pays").alias("paying_leads"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def scorecard_corrected(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """Each clinic manager's scorecard for the day with every payment counted once,
    also for managers who were paid but got no new lead."""
    roster = read_table(spark, data_dir, "roster")
    exports = kpi.stacked_rows({b: read_export(spark, data_dir, b) for b in jobs.BRANCHES})
    return corrected_scorecards(kpi.range_totals_corrected(exports, roster, *month_of(day)), roster, day)


def history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days, managers and segments whose snapshot history differs from the
    current exports."""
    snapshots, roster = read_table(spark, data_dir, "snapshot_history"), read_table(spark, data_dir, "roster")
    first, last = snapshots.agg(F.min("date"), F.max("date")).first()
    exports = kpi.stacked_rows({b: read_export(spark, data_dir, b) for b in jobs.BRANCHES})
    # An empty history has no days to compare.
    day = datetime.date(1970, 1, 1)
    current = kpi.range_totals(exports, roster, first or day, last or day)
    return history.drift(all_daily_totals(snapshots, roster), current if first else current.limit(0))


def payment_owner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with the owner its lead had on the day it was paid."""
    landed = _all_versions(spark, data_dir)
    current = latest_versions(landed).select("branch", "id", "custom_fields_values")
    ledger = cf.payment_ledger(current, read_table(spark, data_dir, "field_catalogue"))
    return versions.owners_as_of(ledger.filter("kind = 'paid' and pay_date is not null"), landed)


def stage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage sequences leads go through, how common each is and how long its
    steps take. Each lead's stays are written to a table of their own first."""
    stays = versions.stage_stays(_all_versions(spark, data_dir), read_table(spark, data_dir, "pipelines"))
    return versions.stage_paths(stored(spark, stays, "stage-stays"))


def history_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's daily totals, stored for the landed history and brought up to
    date after a backfill: only days whose rows changed are aggregated again."""
    store, roster = new_run_dir(spark, "totals") + "/table", read_table(spark, data_dir, "roster")
    totals.refresh_totals(read_table(spark, data_dir, "snapshot_history"), roster, store)
    totals.refresh_totals(jobs.history_backfill_full(spark, data_dir), roster, store)
    return totals.read_totals(spark, store)


def payment_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, revenue, payers and typical amounts of each clinic and period, from
    stored summaries per clinic and day."""
    catalogue = read_table(spark, data_dir, "field_catalogue")
    leads = latest_versions(read_table(spark, data_dir, "leads"))
    records = leads.select("branch", "id", "custom_fields_values", F.struct("branch", _first_contact().alias("id")).alias("payer"))
    fields = cf.last_field_per_name(catalogue, "leads").filter(F.col("column") == CLINIC_COLUMN)
    clinics = cf.with_cell_map(records, fields, "column").select(
        "branch", "id", F.when(F.col("payer.id").isNotNull(), F.col("payer")).alias("payer"), F.try_element_at("custom", F.lit(CLINIC_COLUMN)).alias("clinic")
    )
    ledger = jobs.lead_payment_ledger(spark, data_dir).filter("kind = 'paid' and amount > 0 and pay_date is not null")
    summaries = stored(spark, sketches.summarise(ledger.join(clinics, ["branch", "id"])), "payment-summaries")
    return sketches.by_period(summaries)


def report_from_files(spark: SparkSession, folder: str, day=kpi.DEFAULT_DAY, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Each clinic manager's scorecard for the day from landed files alone.

    folder holds JSON pages, one on each line, in `leads`, `users`, `pipelines` and
    `custom_fields`, and the roster as `roster.csv`. A malformed page fails the run."""
    leads = pages.read_lead_pages(spark, f"{folder}/leads", one_per_line=True)
    users = pages.read_user_pages(spark, f"{folder}/users", one_per_line=True)
    stages = pages.read_pipeline_pages(spark, f"{folder}/pipelines", one_per_line=True)
    catalogue = pages.read_catalogue_pages(spark, f"{folder}/custom_fields", one_per_line=True)
    roster = sinks.read_roster_csv(spark, f"{folder}/roster.csv")
    return lead_kpi.scorecards_from_leads(lead_scope(leads, stages, cutoff), users, catalogue, roster, day)
