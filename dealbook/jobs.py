"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding one Parquet table per name (leads, contacts,
companies, crm_users, pipelines, field_catalogue, roster, export_east,
export_west, snapshot_history). Parameters such as the report day have
defaults and can be passed as keywords.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.functions.dates import business_date
from dealbook.operators import attach, audits, current, enrich, exports, flatten, lookups
from dealbook.operators import custom_fields as cf
from dealbook.operators import history as _history
from dealbook.operators import kpi, lead_kpi, ledger, report, schema
from dealbook.plans import history as history_table
from dealbook.plans import load as load_plan
from dealbook.plans import nightly, outbox, quality
from dealbook.sources import sinks
from dealbook.streaming import merge as lead_merge
from dealbook.session import new_run_dir, stored
from dealbook.sources.tables import read_export, read_table

BRANCHES = ("east", "west")


def _exports(spark: SparkSession, data_dir: str) -> dict:
    return {b: read_export(spark, data_dir, b) for b in BRANCHES}


def _rows(spark, data_dir):
    return kpi.stacked_rows(_exports(spark, data_dir))


# ---- daily KPIs from the wide exports -------------------------------------


def daily_cohort(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """Leads each roster manager created on the day, per segment, with the
    manager's lead count for that day and segment."""
    return kpi.daily_cohort(_rows(spark, data_dir), read_table(spark, data_dir, "roster"), day)


def daily_payments(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """Leads with a payment dated the day: paid, planned, payment count, price."""
    return kpi.daily_payments(_rows(spark, data_dir), day)


def daily_snapshot(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """The day's snapshot rows as the history table stores them."""
    return kpi.daily_snapshot(_rows(spark, data_dir), read_table(spark, data_dir, "roster"), day)


def daily_snapshot_corrected(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """The day's snapshot with each paying lead counted once."""
    return kpi.daily_snapshot_corrected(_rows(spark, data_dir), read_table(spark, data_dir, "roster"), day)


def daily_totals_direct(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """Parity daily totals per manager and segment, in closed form."""
    return kpi.daily_totals_direct(_rows(spark, data_dir), read_table(spark, data_dir, "roster"), day)


def daily_totals_corrected(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """Daily totals with every payment counted once."""
    return kpi.daily_totals_corrected(_rows(spark, data_dir), read_table(spark, data_dir, "roster"), day)


def month_to_date_totals(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """Parity daily totals for every day of the month up to the day."""
    return kpi.month_to_date_totals(_rows(spark, data_dir), read_table(spark, data_dir, "roster"), day)


# ---- report from the snapshot history ---------------------------------------



def _history_and_roster(spark, data_dir):
    return read_table(spark, data_dir, "snapshot_history"), read_table(spark, data_dir, "roster")


def daily_totals(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """Each roster manager's figures per segment for the report day."""
    return report.daily_totals(*_history_and_roster(spark, data_dir), day)


def month_revenue(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """Each roster manager's revenue for the report day's calendar month."""
    return report.month_revenue(*_history_and_roster(spark, data_dir), day)


def roster_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chat per clinic and one monthly plan per clinic and manager."""
    return report.resolve_roster(read_table(spark, data_dir, "roster"))


def scorecard(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """Each clinic manager's scorecard for the report day."""
    return report.scorecard(*_history_and_roster(spark, data_dir), day)


def render_messages(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """The report messages, one per clinic and manager."""
    return report.render_messages(report.scorecard(*_history_and_roster(spark, data_dir), day), day)


def history_daily_totals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's daily figures for every day in the history."""
    return report.all_daily_totals(*_history_and_roster(spark, data_dir))


def history_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month revenue per manager for every month in the history."""
    return report.monthly_revenue(*_history_and_roster(spark, data_dir))


def history_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated indexes and gaps in the history's running index."""
    return _history.index_audit(read_table(spark, data_dir, "snapshot_history"))


def roster_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster lines with unknown names, repeats, no plan or no history."""
    hist, roster = _history_and_roster(spark, data_dir)
    return report.roster_check(roster, read_table(spark, data_dir, "crm_users"), hist)


# ---- landed CRM records -------------------------------------------------------



def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _current_leads(spark, data_dir):
    return current.latest_versions(_t(spark, data_dir, "leads"))


def _records(spark, data_dir):
    """Records whose custom values are read: current leads, distinct contacts
    and companies. Contacts and companies that differ in any column are records
    of their own, which a hash of the whole record keeps apart."""
    keep = ["branch", "id", "custom_fields_values"]

    def distinct(name):
        table = _t(spark, data_dir, name)
        return cf.distinct_records(table.select(*keep, F.xxhash64(*table.columns).alias("record")))

    return {
        "leads": _current_leads(spark, data_dir).select(*keep),
        "contacts": distinct("contacts"),
        "companies": distinct("companies"),
    }


def lead_scope(spark: SparkSession, data_dir: str, cutoff: int = current.DEFAULT_CUTOFF, pipelines=None) -> DataFrame:
    """Leads the daily extract covers: current version, in the branch's
    pipelines, created and updated by the run start."""
    scoped = current.lead_scope(_t(spark, data_dir, "leads"), _t(spark, data_dir, "pipelines"), cutoff, pipelines)
    return scoped.select("branch", "id", "updated_at", "landed_at", "page", "pipeline_id")


def lead_projection(
    spark: SparkSession, data_dir: str, cutoff: int = current.DEFAULT_CUTOFF, branch_labels: dict | None = None
) -> DataFrame:
    """Core fields of each in-scope lead with business dates, tag list and
    branch label: the first columns of the wide export."""
    scoped = current.lead_scope(_t(spark, data_dir, "leads"), _t(spark, data_dir, "pipelines"), cutoff)
    labels = branch_labels or {}
    label = F.lit(None).cast("string")
    for b, text in labels.items():
        label = F.when(F.col("branch") == b, F.lit(text)).otherwise(label)
    tags = F.transform(F.coalesce(F.col("_embedded.tags"), F.array()), lambda t: t["name"])
    return scoped.select(
        "branch",
        "id",
        "name",
        "price",
        "responsible_user_id",
        business_date(F.col("created_at")).alias("created_date"),
        business_date(F.col("updated_at")).alias("updated_date"),
        business_date(F.col("closed_at")).alias("closed_date"),
        "pipeline_id",
        "status_id",
        F.when(F.size(tags) > 0, F.array_join(tags, ", ", "")).alias("tags"),
        F.transform(F.coalesce(F.col("_embedded.contacts"), F.array()), lambda c: c["id"]).alias("contact_ids"),
        F.transform(F.coalesce(F.col("_embedded.companies"), F.array()), lambda c: c["id"]).alias("company_ids"),
        label.alias("branch_label"),
    )


def user_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner, creator and updater display names of each current lead."""
    leads = _current_leads(spark, data_dir).select("branch", "id", "responsible_user_id", "created_by", "updated_by")
    named = lookups.user_names(
        leads,
        _t(spark, data_dir, "crm_users"),
        {"responsible_user_id": "owner_name", "created_by": "creator_name", "updated_by": "updater_name"},
    )
    return named.select("branch", "id", "owner_name", "creator_name", "updater_name")


def stage_lookup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pipeline and embedded status."""
    return lookups.stage_lookup(_t(spark, data_dir, "pipelines"))


def stage_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline and deal-stage names of each current lead."""
    leads = _current_leads(spark, data_dir).select("branch", "id", "pipeline_id", "status_id")
    return lookups.resolve_stages(leads, _t(spark, data_dir, "pipelines")).select("branch", "id", "pipeline", "stage")


def lead_contacts_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current lead's contacts in list order, with placeholders."""
    return attach.attach_children(
        _current_leads(spark, data_dir).select("branch", "id", "_embedded"),
        ["branch", "id"],
        "_embedded.contacts",
        _t(spark, data_dir, "contacts").select("branch", "id", "name", "responsible_user_id", "custom_fields_values", "_embedded"),
        _t(spark, data_dir, "crm_users"),
        "contact",
    )


def lead_companies_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current lead's own companies in list order, with placeholders."""
    return attach.attach_children(
        _current_leads(spark, data_dir).select("branch", "id", "_embedded"),
        ["branch", "id"],
        "_embedded.companies",
        _t(spark, data_dir, "companies"),
        _t(spark, data_dir, "crm_users"),
        "company",
    )


def contact_companies_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct contact's companies in list order, each position its own."""
    contacts = _t(spark, data_dir, "contacts").distinct().select(
        "branch", F.col("id").alias("contact_id"), "_embedded"
    )
    return attach.attach_children(
        contacts,
        ["branch", "contact_id"],
        "_embedded.companies",
        _t(spark, data_dir, "companies"),
        _t(spark, data_dir, "crm_users"),
        "company",
    )


def field_catalogue_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue fields with prefixed name, upper-cased type and position."""
    return cf.catalogue_scan(_t(spark, data_dir, "field_catalogue"))


def identifier_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latin column identifier of every catalogue field."""
    return cf.identifiers(_t(spark, data_dir, "field_catalogue"))


def custom_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept custom value of leads, contacts and companies, in source order."""
    return cf.custom_values_long(_records(spark, data_dir), _t(spark, data_dir, "field_catalogue"))


def phone_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone values reduced to their digits."""
    return cf.phone_digits(_records(spark, data_dir), _t(spark, data_dir, "field_catalogue"))


def custom_value_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's text cell of every record and custom field."""
    return cf.coerced_cells(_records(spark, data_dir), _t(spark, data_dir, "field_catalogue"))


def custom_field_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cell per current lead and catalogue field name of its branch."""
    cells = cf.pivot_cells(
        _current_leads(spark, data_dir).select("branch", "id", "custom_fields_values"),
        _t(spark, data_dir, "field_catalogue"),
        "leads",
    )
    return cells.select("branch", "id", "column", "cell")


def contact_phone_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's phone (digits) and e-mail cells."""
    fields = cf.last_field_per_name(_t(spark, data_dir, "field_catalogue"), "contacts")
    wanted = fields.filter(F.col("field_name").isin("Телефон", "Email"))
    cells = cf.with_cell_map(cf.distinct_records(_t(spark, data_dir, "contacts")), wanted, "field_name")
    return cells.select(
        "branch",
        "id",
        "name",
        F.try_element_at("custom", F.lit("Телефон")).alias("phone"),
        F.try_element_at("custom", F.lit("Email")).alias("email"),
    )


def _ledger(spark, data_dir):
    leads = _current_leads(spark, data_dir).select("branch", "id", "responsible_user_id", "custom_fields_values")
    return cf.payment_ledger(leads, _t(spark, data_dir, "field_catalogue"))


def lead_payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and planned payment slots of every current lead, from its raw
    custom values."""
    return _ledger(spark, data_dir).select("branch", "id", "kind", "slot", "pay_date", "amount")


def owner_month_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and planned amounts per branch, owner and month, each payment once."""
    led = _ledger(spark, data_dir).filter(F.col("pay_date").isNotNull())
    paid = F.col("kind") == "paid"
    return led.groupBy("branch", "responsible_user_id", F.trunc("pay_date", "month").alias("month")).agg(
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("paid"),
        F.coalesce(F.sum(F.when(~paid, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("planned"),
        F.countDistinct(F.when(paid & (F.col("amount") > 0), F.col("id"))).cast("long").alias("paying_leads"),
    )


def payment_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of paid amounts per clinic and
    month (relative rank error at most 1/accuracy)."""
    leads = _current_leads(spark, data_dir).select("branch", "id", "responsible_user_id", "custom_fields_values")
    catalogue = _t(spark, data_dir, "field_catalogue")
    led = cf.payment_ledger(leads, catalogue).filter(
        (F.col("kind") == "paid") & (F.col("amount") > 0) & F.col("pay_date").isNotNull()
    )
    field = cf.last_field_per_name(catalogue, "leads").filter(F.col("field_name") == "Клиника")
    clinic = cf.with_cell_map(leads, field, "field_name").select(
        "branch", "id", F.try_element_at("custom", F.lit("Клиника")).alias("clinic")
    )
    rows = led.join(clinic, ["branch", "id"], "left")
    amount = F.col("amount").cast("double")
    return rows.groupBy("clinic", F.trunc("pay_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx(amount, 0.5, accuracy).alias("median_amount"),
        F.percentile_approx(amount, 0.9, accuracy).alias("p90_amount"),
    )


def approx_distinct_contacts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct contacts reached per branch and owner."""
    leads = _current_leads(spark, data_dir)
    ids = leads.select("branch", "responsible_user_id", F.explode_outer(F.col("_embedded.contacts.id")).alias("contact_id"))
    return ids.groupBy("branch", "responsible_user_id").agg(
        F.approx_count_distinct("contact_id", rsd).cast("double").alias("contacts_estimate")
    )


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads landed more than once: exact repeats versus changed versions."""
    return audits.landing_duplicates(_t(spark, data_dir, "leads"))


def namesake_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names shared by several users."""
    return audits.namesake_managers(_t(spark, data_dir, "crm_users"))


def source_freshness_audit(
    spark: SparkSession, data_dir: str, expected=("east", "west"), run_date=datetime.date(2024, 4, 1)
) -> DataFrame:
    """Whether each expected branch's extract landed on the run date."""
    return audits.source_freshness(_t(spark, data_dir, "leads"), expected, run_date)


def lead_reference_flags(spark: SparkSession, data_dir: str, cutoff: int = current.DEFAULT_CUTOFF) -> DataFrame:
    """Current leads with their reference flags (all of them)."""
    return audits.lead_reference_flags(
        _t(spark, data_dir, "leads"),
        _t(spark, data_dir, "crm_users"),
        _t(spark, data_dir, "pipelines"),
        _t(spark, data_dir, "contacts"),
        cutoff,
    )


# ---- wide exports: typing, alignment, normalisation ---------------------------


def _export_tables(spark, data_dir):
    """{table name: wide text table}."""
    return {f"export_{b}": read_export(spark, data_dir, b) for b in BRANCHES}


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export column's type inferred from every cell."""
    return schema.infer_types(_export_tables(spark, data_dir))


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export column name and which branch lacks it."""
    return schema.column_coverage(_exports(spark, data_dir))


def combined_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined table's columns: output name, sources and Spark type."""
    return schema.combined_schema(_export_tables(spark, data_dir))


def schema_aligned_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both typed branch tables unioned by column name."""
    return schema.aligned_union(_export_tables(spark, data_dir))


def numeric_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding only numbers and blanks, with blank counts."""
    return schema.numeric_column_fill(_export_tables(spark, data_dir))


def cell_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cells that date and number normalisation changes."""
    return schema.cell_normalization(_export_tables(spark, data_dir))


def typed_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that do not fit their column's inferred type, written to a
    quarantine table (in a new folder) and read back."""
    path = new_run_dir(spark, "quarantine") + "/typed_load_rejects"
    return load_plan.quarantine_rejects(spark, _export_tables(spark, data_dir), path)


def slots_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exports' numbered payment columns as a long ledger."""
    return ledger.slots_to_ledger(_exports(spark, data_dir))


# ---- snapshot history writes ----------------------------------------------------


def _writable_history(spark, data_dir, path) -> str:
    """The folder of a history that can be written: the given one, or a new one.
    Either starts with the landed history if it holds nothing yet."""
    return history_table.open_history(read_table(spark, data_dir, "snapshot_history"), path or new_run_dir(spark, "history") + "/table")


def daily_snapshot_append(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY, history_path: str | None = None) -> DataFrame:
    """The history after appending the day's snapshot: the day's rows are
    replaced by its snapshot, numbered after the rows kept. Pass the same
    `history_path` every day to keep one history instead of starting a new one."""
    path = _writable_history(spark, data_dir, history_path)
    roster = read_table(spark, data_dir, "roster")
    rows = kpi.range_snapshot(_rows(spark, data_dir), roster, day, day)
    return history_table.append_days(spark, rows, path, day, day)


def history_backfill_full(
    spark: SparkSession,
    data_dir: str,
    first=datetime.date(2024, 3, 1),
    last=kpi.DEFAULT_DAY,
    run_dir: str | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """The whole history, with every column, rebuilt for every day from `first` to `last` as if the
    daily run had happened on each, earlier days numbered first.

    Pass the `run_dir` of a stopped backfill to resume it: its history table
    and progress are kept, and days already written are skipped. `history_path`
    names a history to rebuild in place, as `daily_snapshot_append` keeps it."""
    run = run_dir or new_run_dir(spark, "backfill")
    path = _writable_history(spark, data_dir, history_path or run + "/table")
    roster = read_table(spark, data_dir, "roster")
    rows = kpi.range_snapshot(_rows(spark, data_dir), roster, first, last)
    return history_table.append_days(spark, rows, path, first, last, progress_path=run + "/progress")


def history_backfill(
    spark: SparkSession, data_dir: str, first=datetime.date(2024, 3, 1), last=kpi.DEFAULT_DAY, run_dir: str | None = None
) -> DataFrame:
    """`history_backfill_full` with the columns the report reads."""
    return history_backfill_full(spark, data_dir, first, last, run_dir).select(
        "index",
        "date",
        "oplata_summa",
        "oplata_credit_summa",
        "id",
        "responsible_user",
        "lead_PervichkaVtorichka",
        "price",
        "leads_with_summa",
        "leads_count",
        "conversion",
    )


# ---- loads, exports, quarantines -----------------------------------------------


def _each_branch(write, branch: str | None) -> DataFrame:
    """What write(branch) returns for the one branch, or for every branch stacked
    by column name, letter case aside, with a branch column. Where they differ in a
    column's type, the stack has text (double for whole numbers with fractions)."""
    if branch:
        return write(branch)
    tables = {b: write(b) for b in BRANCHES}
    types = {}
    for table in tables.values():
        for name, kind in table.dtypes:
            types.setdefault(name.lower(), set()).add(kind)
    settled = {n: "double" if kinds == {"bigint", "double"} else "string" for n, kinds in types.items() if len(kinds) > 1}

    def settle(table: DataFrame) -> DataFrame:
        cells = [(c, F.col(f"`{c}`")) for c in table.columns]
        return table.select(*[x.cast(settled[c.lower()]).alias(c) if c.lower() in settled else x for c, x in cells])

    return exports.stack({b: settle(table) for b, table in tables.items()})


def branch_table_load(spark: SparkSession, data_dir: str, branch: str | None = None) -> DataFrame:
    """Each branch's export, or that of one, loaded as a typed table of its own
    (written to a new folder)."""
    folder = new_run_dir(spark, "branch-table")

    def load(branch: str) -> DataFrame:
        return load_plan.branch_table_load(spark, f"export_{branch}", read_export(spark, data_dir, branch), f"{folder}/{branch}")

    return _each_branch(load, branch)


def combined_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both typed branch tables unioned by name into a new combined table."""
    path = new_run_dir(spark, "combined") + "/table"
    return load_plan.combined_table_refresh(spark, _export_tables(spark, data_dir), path)


def wide_csv_export(spark: SparkSession, data_dir: str, branch: str | None = None) -> DataFrame:
    """Each branch's wide table, or that of one, written as a delimited export of
    its own, read back."""
    folder = new_run_dir(spark, "csv-export")

    def export(branch: str) -> DataFrame:
        sinks.export_csv(read_export(spark, data_dir, branch), f"{folder}/{branch}")
        return sinks.load_csv(spark, f"{folder}/{branch}")

    return _each_branch(export, branch)


def lead_reference_check(spark: SparkSession, data_dir: str, cutoff: int = current.DEFAULT_CUTOFF) -> DataFrame:
    """Current leads failing reference checks, written to a quarantine table;
    the others pass on unchanged to their own table."""
    run = new_run_dir(spark, "lead-reference-check")
    flags = lead_reference_flags(spark, data_dir, cutoff)
    quarantined, _passed = quality.split_by_reference_checks(flags, run + "/quarantine", run + "/passed")
    return quarantined.select(*quality.FLAG_OUTPUT)


def daily_report_outbox(spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY) -> DataFrame:
    """The day's report messages written to an outbox table."""
    path = new_run_dir(spark, "outbox") + "/messages"
    hist, roster = _history_and_roster(spark, data_dir)
    return outbox.daily_report_outbox(hist, roster, day, path)


# ---- branch extract: enriched tree, flatten, export table -------------------------


def _of_branches(df, branches):
    return df.filter(F.col("branch").isin(*branches))


def _tree(spark, data_dir, branches, cutoff, pipelines, branch_labels):
    users, catalogue = _t(spark, data_dir, "crm_users"), _t(spark, data_dir, "field_catalogue")
    stages = _t(spark, data_dir, "pipelines")
    scoped = current.lead_scope(_of_branches(_t(spark, data_dir, "leads"), branches), stages, cutoff, pipelines)
    companies = enrich.company_records(_of_branches(_t(spark, data_dir, "companies"), branches), users, catalogue)
    # Leads and contacts both attach companies, so these are built only once.
    companies = stored(spark, companies, "tree-companies")
    contacts = enrich.contact_records(_of_branches(_t(spark, data_dir, "contacts"), branches), companies, users, catalogue)
    return enrich.lead_tree(scoped, contacts, companies, users, stages, catalogue, branch_labels)


def enriched_lead_tree(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = current.DEFAULT_CUTOFF,
    pipelines: dict | None = None,
    branch_labels: dict | None = None,
) -> DataFrame:
    """Each in-scope lead as one nested record with names, stage, custom
    cells, contacts with their companies, and its own companies. `pipelines`
    limits the scope to the given ids per branch; `branch_labels` gives the
    text of each branch in `klinika`."""
    return _tree(spark, data_dir, BRANCHES, cutoff, pipelines, branch_labels)


def _flat_branches(spark, data_dir, branches, cutoff, pipelines, branch_labels):
    """{branch: its wide text rows}, from one stored tree."""
    tree = stored(spark, _tree(spark, data_dir, branches, cutoff, pipelines, branch_labels), "lead-tree")
    widths, fields = flatten.list_widths(tree), flatten.field_columns(_t(spark, data_dir, "field_catalogue"))
    flat = {}
    for b in branches:
        own = fields.get(b, {entity: {} for entity in cf.ENTITY_PREFIX})
        wide = flatten.flatten(tree.filter(F.col("branch") == b), widths.get(b, flatten.NO_WIDTHS), own)
        # Stored, so that testing a few columns for numbers doesn't build all of them.
        flat[b] = flatten.numbers_filled(stored(spark, wide, "wide-rows"), own)
    return flat


def positional_flatten(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = current.DEFAULT_CUTOFF,
    pipelines: dict | None = None,
    branch_labels: dict | None = None,
) -> DataFrame:
    """Both branches' trees flattened into wide text rows and aligned by
    column name (case-only twins kept apart, missing columns null)."""
    wide = _flat_branches(spark, data_dir, BRANCHES, cutoff, pipelines, branch_labels)
    flat = {f"export_{b}": df for b, df in wide.items()}
    types = {(t, c): "String" for t, df in flat.items() for c in df.columns}
    return schema.aligned_union(flat, types)


def branch_lead_extract(
    spark: SparkSession,
    data_dir: str,
    branch: str = "east",
    cutoff: int = current.DEFAULT_CUTOFF,
    pipelines: dict | None = None,
    branch_labels: dict | None = None,
) -> DataFrame:
    """One branch's wide, enriched, flattened rows written as its export
    table (Parquet, all text) in a new folder, read back."""
    path = new_run_dir(spark, "extract") + f"/export_{branch}"
    return sinks.replace_table(_flat_branches(spark, data_dir, [branch], cutoff, pipelines, branch_labels)[branch], path)


# ---- incremental merge ------------------------------------------------------------


def lead_upsert_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Replay the landed lead rows in landed_at order as `batches` upserts
    into a new current-lead table; one row per lead, its latest version."""
    leads = _t(spark, data_dir, "leads")
    path = new_run_dir(spark, "current-leads") + "/table"
    for batch in lead_merge.landing_batches(leads, batches):
        lead_merge.merge_batch(spark, path, batch)
    return lead_merge.read_current(spark, path).select(
        "branch", "id", "updated_at", "landed_at", "page", "responsible_user_id", "pipeline_id", "status_id", "price", "closed_at"
    )


def daily_totals_from_leads(
    spark: SparkSession, data_dir: str, day=kpi.DEFAULT_DAY, cutoff: int = current.DEFAULT_CUTOFF
) -> DataFrame:
    """Parity daily totals per manager and segment from the raw lead records."""
    scoped = current.lead_scope(_t(spark, data_dir, "leads"), _t(spark, data_dir, "pipelines"), cutoff)
    return lead_kpi.daily_totals_from_leads(
        scoped, _t(spark, data_dir, "crm_users"), _t(spark, data_dir, "field_catalogue"), _t(spark, data_dir, "roster"), day
    )


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    day=kpi.DEFAULT_DAY,
    run_date=datetime.date(2024, 4, 1),
    cutoff: int = current.DEFAULT_CUTOFF,
    pipelines: dict | None = None,
    branch_labels: dict | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """The whole daily run over the landed records: freshness gate, branch
    extracts, typed and combined tables, the day's snapshot appended to the
    history (see `daily_snapshot_append`), and the report outbox (returned)."""
    run = new_run_dir(spark, "nightly")
    return nightly.run(
        spark,
        _t(spark, data_dir, "leads"),
        lambda b: _flat_branches(spark, data_dir, [b], cutoff, pipelines, branch_labels)[b],
        _t(spark, data_dir, "roster"),
        _writable_history(spark, data_dir, history_path),
        run,
        day,
        run_date,
        BRANCHES,
        written_on=(datetime.datetime.now(datetime.timezone.utc) + datetime.timedelta(hours=3)).date(),
    )


def snapshot_range(spark: SparkSession, data_dir: str, first=datetime.date(2024, 3, 1), last=kpi.DEFAULT_DAY) -> DataFrame:
    """Parity snapshot rows of every day from `first` to `last`, computed in
    one pass over the exports (what a backfill writes, before numbering)."""
    return kpi.range_snapshot(_rows(spark, data_dir), read_table(spark, data_dir, "roster"), first, last)
