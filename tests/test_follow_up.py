"""Debts, patients who come back, and extracts brought up to date."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealbook import analyses, jobs
from dealbook.operators import debts, extract, patients
from dealbook.plans import extracts
from dealbook.session import new_run_dir
from dealbook.sources.tables import read_table

DAY = datetime.date(2024, 3, 20)
LEDGER = "branch string, id long, responsible_user_id long, kind string, pay_date date, amount decimal(18,2)"


def _debts(spark, entries):
    rows = [("east", lead, 7, kind, day and datetime.date(2024, 3, day), amount) for lead, kind, day, amount in entries]
    return {r.id: (int(r.due), int(r.paid), int(r.overdue), r.overdue_since.day, r.days_overdue) for r in debts.overdue_plans(spark.createDataFrame(rows, LEDGER), DAY).collect()}


def test_payments_cover_plans_in_order_of_their_dates(spark):
    entries = [
        (1, "planned", 12, 50), (1, "planned", 10, 100), (1, "paid", 1, 100),  # the second plan is open
        (2, "planned", 10, 100), (2, "paid", 11, 60), (2, "paid", 12, 40),  # covered in two payments
        (3, "planned", 20, 5), (3, "planned", 21, 500), (3, "paid", 21, 5),  # due today; later entries don't count
        (4, "planned", 10, 10), (4, "paid", 9, -30),  # a refund alone is no debt
        (5, "planned", 10, None), (5, "planned", None, 9), (6, "paid", 10, 9),
    ]
    entries = [(*e[:3], None if e[3] is None else Decimal(e[3])) for e in entries]
    assert _debts(spark, entries) == {1: (150, 100, 50, 12, 8), 3: (5, 0, 5, 20, 0), 4: (10, 0, 10, 10, 10)}
    assert _debts(spark, entries[::-1]) == _debts(spark, entries)


def test_patients_who_come_back(spark):
    contacts = spark.createDataFrame([("east", 1), ("west", 2), ("east", 3)], "branch string, id long")
    # Made-up phones: the contacts 1 and 2 are one patient.
    phones = spark.createDataFrame([("east", 1, "79001112233"), ("west", 2, "89001112233")], "branch string, entity_id long, digits string")
    leads = spark.createDataFrame([("east", 10, 1), ("west", 10, 2), ("east", 11, 3), ("east", 12, None)], "branch string, id long, contact_id long")
    month = lambda m: datetime.date(2024, m, 5)
    paid = [
        ("east", 10, "paid", month(1), -3), ("east", 10, "paid", month(2), 10), ("west", 10, "paid", month(4), 5), ("west", 10, "paid", month(4), -7),
        ("east", 11, "paid", month(2), 1), ("east", 11, "paid", month(3), -1), ("east", 11, "planned", month(4), 9), ("east", 11, "paid", month(4), None),
        ("east", 12, "paid", month(1), 9), ("east", 11, "paid", None, 9),
    ]
    ledger = spark.createDataFrame(paid, "branch string, id long, kind string, pay_date date, amount int")
    got = patients.retention(contacts, phones, leads, ledger)
    first = datetime.date(2024, 2, 1)
    assert sorted(map(tuple, got.collect())) == [(first, 0, 2, 2, 11), (first, 2, 2, 1, -2)]


def test_retention_matches_a_plain_count(spark, sf001):
    contacts, phones, leads, ledger = analyses._patient_tables(spark, sf001)
    patient_of = {tuple(r.contact): tuple(r.patient) for r in patients.patients(contacts, phones, leads).collect()}
    contact_of = {(r.branch, r.id): r.contact_id for r in leads.collect()}
    months = {}
    for r in ledger.filter("kind = 'paid' and pay_date is not null").collect():
        if contact_of[r.branch, r.id] is not None:
            own = months.setdefault(patient_of[r.branch, contact_of[r.branch, r.id]], {})
            own.setdefault(r.pay_date.replace(day=1), []).append(r.amount or 0)
    want = {}
    for own in months.values():
        first = min((m for m, amounts in own.items() if max(amounts) > 0), default=None)
        for m, amounts in own.items():
            if first and m >= first:
                n, total = want.get((first, m), (0, 0))
                want[first, m] = (n + (max(amounts) > 0), total + sum(amounts))
    want = {(a, (b.year - a.year) * 12 + b.month - a.month): (want[a, a][0], *v) for (a, b), v in want.items() if v[0]}
    got = {(r.first_month, r.months_later): (r.patients, r.paying_patients, r.revenue) for r in analyses.patient_retention(spark, sf001).collect()}
    assert got == want and len(got) > 10


def test_a_refresh_extracts_changed_leads_only_and_refills_columns(spark):
    schema = "branch string, id long, updated_at long, landed_at timestamp, page long, price string, mark string"
    column = lambda c: F.struct(F.lit(c).alias("column"), F.col(c).alias("cell"))
    cells = lambda leads: leads.select("branch", "id", F.inline(F.array(column("price"), column("mark"))))
    asked = []

    def scope(records):
        return jobs.current.latest_versions(records).filter("mark is null or mark <> 'gone'")

    def seen_cells(leads):
        asked.append({r.id for r in leads.select("id").collect()})
        return cells(leads)

    store = new_run_dir(spark, "extract-test") + "/table"
    first = [("east", 1, 1, None, 1, "5", "7"), ("east", 2, 1, None, 1, None, None), ("east", 3, 1, None, 1, "6", None), ("west", 2, 1, None, 1, "1", None)]
    refresh = lambda rows: sorted(map(tuple, extracts.refresh_extract(spark.createDataFrame(rows, schema), scope, seen_cells, store).collect()))
    assert len(refresh(first)) == 8 and refresh(first * 2) == []
    later = first + [("east", 1, 2, None, 1, "5", "good"), ("east", 3, 2, None, 1, "6", "gone"), ("east", 4, 2, None, 1, None, "1")]
    assert refresh(later) == [
        ("east", 1, "mark", "changed", "7", "good"), ("east", 2, "mark", "changed", "0", None),
        ("east", 3, "mark", "removed", "0", None), ("east", 3, "price", "removed", "6", None),
        ("east", 4, "mark", "added", None, "1"), ("east", 4, "price", "added", None, "0"),
    ]
    assert refresh(later) == [] and asked[-1] == {1, 4}
    gone = [(*row[:2], 9, None, 1, None, "gone") for row in later]
    assert {r[3] for r in refresh(gone)} == {"removed"} and refresh(gone) == []


def test_an_extract_stored_first_is_compared_only_where_it_can_change(spark):
    # Made-up leads; the text in lead 1 also blanks the filled mark of lead 2.
    schema = "branch string, id bigint, updated_at bigint, landed_at timestamp, page bigint, price string, mark string"
    column = lambda c: F.struct(F.lit(c).alias("column"), F.col(c).alias("cell"))
    cells = lambda leads: leads.select("branch", "id", F.array(column("price"), column("mark")).alias("entries"))
    store = new_run_dir(spark, "extract-test") + "/table"
    first = [("east", 1, 1, None, 1, "5", "7"), ("east", 2, 1, None, 1, None, None)]
    extracts.store_extract(spark.createDataFrame(first * 2, schema), jobs.current.latest_versions, cells, store)
    later = spark.createDataFrame(first + [("east", 1, 2, None, 1, "5", "good")], schema)
    changes = extracts.refresh_extract(later, jobs.current.latest_versions, cells, store)
    assert sorted(map(tuple, changes.collect())) == [("east", 1, "mark", "changed", "7", "good"), ("east", 2, "mark", "changed", "0", None)]


def test_changes_turn_the_old_extract_into_the_new_one(spark, sf001):
    store = new_run_dir(spark, "extract-test") + "/table"
    changes = analyses.lead_extract_changes(spark, sf001, store=store).cache()
    leads = analyses._chosen_leads(spark, sf001, analyses._all_versions(spark, sf001), analyses.UPDATES_CUTOFF)
    new = extract.filled(analyses._extract_cells(spark, sf001, leads)).cache()
    key = ["branch", "id", "column"]
    old = analyses.lead_extract_filled(spark, sf001).select(*key, "cell")
    applied = old.join(changes, key, "left_anti").union(changes.filter("state <> 'removed'").select(*key, "new_cell"))
    want = new.select(*key, "cell")
    assert applied.exceptAll(want).count() == 0 and want.exceptAll(applied).count() == 0
    assert changes.filter("state = 'changed' and old_cell <=> new_cell").count() == 0
    assert {r.state for r in changes.select("state").distinct().collect()} >= {"added", "changed"}
    kept = extracts.read_extract(spark, store).select(*new.columns)
    assert kept.exceptAll(new).count() == 0 and new.exceptAll(kept).count() == 0
    assert analyses.lead_extract_changes(spark, sf001, store=store).count() == 0
