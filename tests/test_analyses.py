"""Patients, stages, owners, drift and stored summaries, against plain statements
of their rules on made-up rows and on the given tables."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from dealbook import analyses, expected_sql, jobs
from dealbook.operators import extract, history, patients, versions
from dealbook.session import new_run_dir
from dealbook.sources.tables import SCHEMAS, read_table
from dealbook.streaming import leads as lead_stream
from dealbook.streaming import revenue
from tests.compare import assert_same_rows

NOON = 1710406800  # 2024-03-14 12:00 at UTC+3


def test_blanks_become_zero_only_in_columns_of_numbers(spark):
    cells = [
        ("east", 1, "price", "5"), ("east", 2, "price", None), ("east", 1, "share", "0.25"), ("east", 2, "share", None),
        ("east", 1, "phone", None), ("east", 2, "phone", None), ("east", 1, "mark", "7"), ("east", 2, "mark", "good"),
        ("east", 3, "mark", None), ("west", 1, "mark", "8"), ("west", 2, "mark", None), ("west", 1, "lead_Data_oplaty_1", "5"),
    ]
    got = extract.filled(spark.createDataFrame(cells, "branch string, id long, column string, cell string")).collect()
    found = {(r.branch, r.id, r.column): (r.cell, r.inferred_type) for r in got}
    assert found["east", 2, "price"] == ("0", "Int64") and found["east", 1, "share"] == ("0.25", "Float64")
    assert found["east", 2, "share"] == ("0", "Float64") and found["east", 1, "phone"] == (None, "String")
    assert found["east", 3, "mark"] == (None, "String") and found["west", 2, "mark"] == ("0", "Int64")
    assert found["west", 1, "lead_Data_oplaty_1"] == ("5", "Date") and len(got) == len(cells)


def test_extract_has_every_chosen_lead_and_column_once(spark, sf001):
    got = analyses.lead_extract_filled(spark, sf001).cache()
    assert got.groupBy("branch", "id", "column").count().filter("count > 1").count() == 0
    main = read_table(spark, sf001, "pipelines").filter("branch <> 'east' or is_main").select("branch", F.col("id").alias("pipeline_id"))
    leads = jobs.lead_scope(spark, sf001).join(main, ["branch", "pipeline_id"], "left_semi")
    pivot = jobs.custom_field_pivot(spark, sf001).select("branch", "column").distinct().groupBy("branch").agg((F.count("*") + 13).alias("n"))
    counted = got.groupBy("branch", "id").count()
    assert counted.join(pivot, "branch").filter("count <> n").count() == 0 and counted.count() == leads.count()
    prices = got.filter("column = 'price'")
    assert prices.filter("cell is null or inferred_type <> 'Int64'").count() == 0


def test_contacts_linked_by_a_chain_of_phones_are_one_patient(spark):
    # Made-up phones: 1-2 share one, 2-3 another across branches, 5's are too short.
    phones = [("west", 1, "8 (900) 111-22-33"), ("west", 2, "79001112233"), ("west", 2, "4951112233"), ("east", 3, "495 111 22 33"), ("west", 5, "112233"), ("east", 6, "112233")]
    contacts = spark.createDataFrame([("west", 1), ("west", 2), ("west", 2), ("east", 3), ("west", 5), ("east", 6)], "branch string, id long")
    leads = [("west", 10, 1), ("east", 10, 3), ("west", 11, 2), ("west", 12, 77), ("west", 13, None)]
    ledger = [("west", 10, "paid", 5), ("west", 10, "paid", None), ("east", 10, "planned", 9), ("west", 11, "paid", -2), ("west", 12, "paid", 1)]
    got = patients.patient_revenue(
        contacts,
        spark.createDataFrame(phones, "branch string, entity_id long, digits string"),
        spark.createDataFrame(leads, "branch string, id long, contact_id long"),
        spark.createDataFrame(ledger, "branch string, id long, kind string, amount int"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("east", 3, 3, 3, 1, decimal.Decimal("3.00")), ("east", 6, 1, 0, 0, 0), ("west", 5, 1, 0, 0, 0), ("west", 77, 1, 1, 1, 1),
    ]


def test_patients_match_union_find(spark, sf001):
    phones = jobs.phone_digits(spark, sf001).filter("entity = 'contacts'").select("branch", "entity_id", "digits").collect()
    group = {}

    def root(x):
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    for branch, contact, digits in phones:
        digits = "".join(c for c in digits or "" if c.isdecimal())
        if len(digits) >= 10:
            phone = "7" + digits[1:] if len(digits) == 11 and digits[0] == "8" else digits
            group[root((branch, contact))] = root(phone)
    everyone = {(r.branch, r.id) for r in read_table(spark, sf001, "contacts").select("branch", "id").collect()}
    leads = {(r.branch, r.contact) for r in jobs._current_leads(spark, sf001).select("branch", F.get("_embedded.contacts.id", F.lit(0)).alias("contact")).collect() if r.contact}
    want = {}
    for contact in everyone | leads:
        want.setdefault(root(contact), []).append(contact)
    got = {(r.patient_branch, r.patient_id): r.contacts for r in analyses.patient_revenue(spark, sf001).collect()}
    assert got == {min(own): len(own) for own in want.values()}


def test_payments_go_to_the_owner_of_their_day(spark):
    day = datetime.date(2024, 3, 14)
    end = NOON + 12 * 3600
    owned = [("east", 1, NOON - 86400, 1, 7), ("east", 1, NOON, 1, 8), ("east", 1, end, 1, 9), ("east", 1, NOON, 1, 8), ("west", 1, end, 1, 5)]
    landed = spark.createDataFrame(owned, "branch string, id long, updated_at long, page long, responsible_user_id long").withColumn("landed_at", F.lit(None).cast("timestamp"))
    payments = [("east", 1, slot, day + datetime.timedelta(slot), None) for slot in (-3, -1, 0, 1)] + [("west", 1, 1, day, None)]
    got = versions.owners_as_of(spark.createDataFrame(payments, "branch string, id long, slot int, pay_date date, amount double"), landed)
    assert {(r.branch, r.slot): (r.owner_on_day, r.current_owner) for r in got.collect()} == {
        ("east", -3): (7, 9), ("east", -1): (7, 9), ("east", 0): (8, 9), ("east", 1): (9, 9), ("west", 1): (5, 5),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stage_paths_match_their_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(analyses.stage_paths(spark, data_dir), data_dir, expected_sql.text("stage_paths"))


def test_drift_names_each_kind_of_difference(spark):
    day = datetime.date(2024, 3, 1)
    schema = "date date, responsible_user string, segment string, leads long, revenue double, planned double"
    old = [(day, "a", None, 1, 5.0, None), (day, "b", "x", 1, 5.0, 0.0), (day, "c", "x", 1, 5.0, 0.0), (day, "e", "x", 2, None, 0.0)]
    new = [(day, "a", None, 1, 5.004, 0.0), (day, "b", "x", 1, 5.1, 0.0), (day, "d", "x", 1, 5.0, 0.0), (day, "e", "x", 3, 0.0, 0.0)]
    got = history.drift(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {(r.responsible_user, r.state) for r in got} == {("b", "changed"), ("c", "history_only"), ("d", "export_only"), ("e", "changed")}


def test_merged_summaries_are_close_to_exact_figures(spark, sf001):
    leads = jobs._current_leads(spark, sf001).select("branch", "id", F.get("_embedded.contacts.id", F.lit(0)).alias("contact"))
    clinics = jobs.custom_field_pivot(spark, sf001).filter("column = 'lead_Klinika'").select("branch", "id", F.col("cell").alias("clinic"))
    paid = jobs.lead_payment_ledger(spark, sf001).filter("kind = 'paid' and amount > 0 and pay_date is not null")
    rows = paid.join(leads, ["branch", "id"]).join(clinics, ["branch", "id"], "left").collect()
    groups = {}
    for r in rows:
        starts = {
            "week": r.pay_date - datetime.timedelta(r.pay_date.weekday()),
            "month": r.pay_date.replace(day=1),
            "quarter": r.pay_date.replace(month=(r.pay_date.month - 1) // 3 * 3 + 1, day=1),
        }
        for period, start in starts.items():
            groups.setdefault((r.clinic, period, start), []).append(r)
    got = {(r.clinic, r.period, r.period_start): r for r in analyses.payment_sketches(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, own in groups.items():
        r, amounts = got[key], sorted(x.amount for x in own)
        assert (r.payments, r.revenue) == (len(own), sum(amounts))
        payers = len({(x.branch, x.contact) for x in own if x.contact})
        assert abs(r.contacts_estimate - payers) <= 0.05 * payers
        for value, share in ((r.median_amount, 0.5), (r.p90_amount, 0.9)):
            ranks = [i for i, a in enumerate(amounts, 1) if a == value]
            assert min(abs(i - share * len(own)) for i in ranks) <= 1 + 0.02 * len(own)


def _land(spark, df, pieces):
    folder = new_run_dir(spark, "landing-test")
    for n, part in enumerate(df.randomSplit([1.0] * pieces, seed=3)):
        part.coalesce(1).write.parquet(f"{folder}/part={n}")
    return folder


def test_landing_changes_do_not_depend_on_batches_or_restarts(spark, sf0001):
    first, later = read_table(spark, sf0001, "leads"), read_table(spark, sf0001, "lead_updates")
    catalogue = read_table(spark, sf0001, "field_catalogue")
    whole = revenue.stream_revenue_changes(spark, [_land(spark, first, 1), _land(spark, later, 1)], catalogue, new_run_dir(spark, "changes-test"))
    want = sorted(map(tuple, whole.collect()))
    # Late and split landings: files in random order, two at a time, and a restart in between.
    folder, run = _land(spark, later, 3), new_run_dir(spark, "changes-test")
    revenue.stream_revenue_changes(spark, [folder], catalogue, run)
    first.write.parquet(f"{folder}/part=9")
    again = revenue.stream_revenue_changes(spark, [folder], catalogue, run, max_files_per_trigger=2)
    assert sorted(map(tuple, again.collect())) == want and len(want) > 50
    everything = first.unionByName(later)
    landings = sorted(r[0] for r in everything.select("landed_at").distinct().collect())
    for landing in (landings[0], landings[len(landings) // 2], landings[-1]):
        summed = whole.filter(F.col("landed_at") <= landing).groupBy("branch", "pay_date", "responsible_user_id").agg(
            F.sum("revenue_change").cast("decimal(18,2)"), F.sum("payments_change"), F.sum("leads_change").alias("n")
        )
        state = jobs.current.latest_versions(everything.filter(F.col("landed_at") <= landing))
        assert sorted(map(str, summed.filter("n > 0").collect())) != []
        expected = sorted(map(tuple, lead_stream.paid_revenue(state, catalogue).collect()), key=str)
        assert sorted(map(tuple, summed.filter("n > 0").collect()), key=str) == expected


def test_records_that_differ_in_any_column_each_give_their_values(spark, sf001, tmp_path_factory):
    # Made up: two contacts of one id that differ only by name, one of them landed twice.
    folder = str(tmp_path_factory.mktemp("custom"))
    field = [(1, "Телефон", "PHONE", [('"+7 900 111 22 33"', 1)])]
    rows = [(5, "east", name, 1, field, None) for name in ("Anna", "ANNA", "Anna")]
    for name in ("leads", "companies"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(rows, SCHEMAS["contacts"]).write.parquet(f"{folder}/contacts.parquet")
    spark.createDataFrame([(1, "east", "contacts", "Телефон", "multitext", "PHONE", 1)], SCHEMAS["field_catalogue"]).write.parquet(f"{folder}/field_catalogue.parquet")
    assert jobs.custom_values_long(spark, folder).count() == 2
    assert [r.cell for r in jobs.custom_value_coercion(spark, folder).collect()] == ["79001112233"] * 2


def test_sources_cover_every_lead_and_payment_once(spark, sf001):
    got = analyses.source_cohort_revenue(spark, sf001).collect()
    leads = {(r.branch, r.id): r.created_at for r in jobs._current_leads(spark, sf001).select("branch", "id", "created_at").collect()}
    cells = {}
    for r in jobs.custom_field_pivot(spark, sf001).filter("column in ('lead_utm_source', 'lead_UTM_SOURCE')").collect():
        cells[r.branch, r.id, r.column] = (r.cell or "").strip().lower() or None
    paid = {}
    for r in jobs.lead_payment_ledger(spark, sf001).filter("kind = 'paid'").collect():
        paid.setdefault((r.branch, r.id), []).append(r.amount or 0)
    want = {}
    for (branch, lead), created in leads.items():
        source = cells.get((branch, lead, "lead_utm_source")) or cells.get((branch, lead, "lead_UTM_SOURCE"))
        month = (datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=created + 3 * 3600)).date().replace(day=1)
        own, amounts = want.setdefault((branch, source, month), [0, 0, 0]), paid.get((branch, lead), [])
        own[0] += 1
        own[1] += any(a > 0 for a in amounts)
        own[2] += sum(amounts)
    assert {(r.branch, r.source, r.created_month): [r.leads, r.paying_leads, r.revenue] for r in got} == want
    assert len({r.source for r in got}) > 2


def test_corrected_scorecards_match_the_daily_totals(spark, sf001):
    days = {day: {(r.responsible_user, r.segment): r for r in jobs.daily_totals_corrected(spark, sf001, day).collect()} for day in ("2024-03-28", "2024-03-29")}
    cards = {day: analyses.scorecard_corrected(spark, sf001, day).collect() for day in days}
    plans = {(r.clinic, r.user): (r.chat_id, r.monthly_plan) for r in jobs.roster_resolution(spark, sf001).collect()}
    for day, totals_of in days.items():
        users = {user for user, _ in totals_of}
        assert {(r.clinic, r.owner) for r in cards[day]} == {key for key in plans if key[1] in users} and cards[day]
        for r in cards[day]:
            first, second = totals_of.get((r.owner, "Первичка")), totals_of.get((r.owner, "Вторичка"))
            assert (r.primary_leads, r.primary_sales, r.primary_revenue) == ((first.leads, first.sales, first.revenue) if first else (0, 0, 0))
            assert (r.secondary_leads, r.secondary_sales, r.secondary_revenue) == ((second.leads, second.sales, second.revenue) if second else (0, 0, 0))
            assert r.planned_amount == sum(x.planned for x in (first, second) if x)
            assert (r.chat_id, r.monthly_plan) == plans[r.clinic, r.owner]
    # The month's revenue is the same on any of its days.
    month = {r.owner: r.month_revenue for r in cards["2024-03-28"]}
    assert all(month.get(r.owner, r.month_revenue) == r.month_revenue for r in cards["2024-03-29"])
