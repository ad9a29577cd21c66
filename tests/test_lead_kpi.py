import datetime
import math
from decimal import Decimal

from pyspark.sql import functions as F

from dealbook import jobs
from dealbook.operators import lead_kpi
from dealbook.operators.current import lead_scope
from dealbook.sources.tables import read_table

DAY = datetime.date(2024, 3, 29)
SEGMENTS = ("Первичка", "Вторичка")


def test_totals_from_leads_match_their_parts(spark, sf001):
    """Recompute the totals in plain Python from the scope, owner names,
    segment cells and payment ledger (each checked on its own elsewhere)."""
    scope = {(r["branch"], r["id"]) for r in jobs.lead_scope(spark, sf001).collect()}
    owners = {(r["branch"], r["id"]): r["owner_name"] for r in jobs.user_name_resolution(spark, sf001).collect()}
    seg = {
        (r["branch"], r["id"]): r["cell"]
        for r in jobs.custom_field_pivot(spark, sf001).filter("column = 'lead_PervichkaVtorichka'").collect()
    }
    created = {(r["branch"], r["id"]): r["created_date"] for r in jobs.lead_projection(spark, sf001).collect()}
    managers = {r["user"] for r in read_table(spark, sf001, "roster").collect()}
    ledger = {}
    for r in jobs.lead_payment_ledger(spark, sf001).collect():
        ledger.setdefault((r["branch"], r["id"]), []).append(r)
    groups = {}
    for key in scope:
        owner, segment = owners.get(key), seg.get(key)
        if owner not in managers or segment not in SEGMENTS:
            continue
        g = groups.setdefault((owner, segment), {"n": 0, "paid": Decimal(0), "planned": Decimal(0), "max": None})
        if created.get(key) == DAY:
            g["n"] += 1
        entries = [e for e in ledger.get(key, []) if e["pay_date"] == DAY]
        paid = [e for e in entries if e["kind"] == "paid"]
        if paid:
            g["paid"] += sum((e["amount"] or Decimal(0)) for e in paid)
            g["planned"] += sum((e["amount"] or Decimal(0)) for e in entries if e["kind"] == "planned")
            cnt = sum(1 for e in paid if e["amount"] is not None and e["amount"] != 0)
            g["max"] = cnt if g["max"] is None else max(g["max"], cnt)
    want = {}
    for (owner, segment), g in groups.items():
        if g["n"] == 0:
            continue
        sales = g["max"] or 0
        want[(owner, segment)] = (
            g["n"], sales, math.floor(sales / g["n"] * 1000) / 10, g["paid"] * g["n"], g["planned"] * g["n"]
        )
    got = {
        (r["responsible_user"], r["segment"]): (r["leads"], r["sales"], r["conversion"], r["revenue"], r["planned"])
        for r in jobs.daily_totals_from_leads(spark, sf001).collect()
    }
    assert got == want


def test_a_range_of_days_equals_single_days(spark, sf001):
    read = lambda name: read_table(spark, sf001, name)
    inputs = (lead_scope(read("leads"), read("pipelines")), read("crm_users"), read("field_catalogue"), read("roster"))
    days = [datetime.date(2024, 3, n) for n in (27, 28, 29)]
    whole = lead_kpi.range_totals_from_leads(*inputs, days[0], days[-1]).cache()
    for day in days:
        one = lead_kpi.daily_totals_from_leads(*inputs, day)
        same = whole.filter(F.col("date") == F.lit(day)).select(*one.columns)
        assert one.count() > 0 and same.exceptAll(one).count() == 0 and one.exceptAll(same).count() == 0
    assert whole.filter("max_planned * leads > planned").count() == 0
