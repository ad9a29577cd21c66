from pyspark.sql import functions as F

from dealbook import jobs


def test_distinct_contacts_within_five_percent(spark, sf001):
    est = {(r["branch"], r["responsible_user_id"]): r["contacts_estimate"] for r in jobs.approx_distinct_contacts(spark, sf001).collect()}
    leads = jobs._current_leads(spark, sf001)
    exact = leads.select("branch", "responsible_user_id", F.explode_outer("_embedded.contacts.id").alias("c")).groupBy(
        "branch", "responsible_user_id"
    ).agg(F.countDistinct("c").alias("n"))
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        e = est[(r["branch"], r["responsible_user_id"])]
        if r["n"] == 0:
            assert e == 0
        else:
            assert abs(e - r["n"]) <= 0.05 * r["n"]


def test_quantiles_have_rank_within_one_percent(spark, sf001):
    got = jobs.payment_amount_quantiles(spark, sf001).collect()
    led = jobs.lead_payment_ledger(spark, sf001).filter(
        (F.col("kind") == "paid") & (F.col("amount") > 0) & F.col("pay_date").isNotNull()
    )
    clinic = jobs.custom_field_pivot(spark, sf001).filter("column = 'lead_Klinika'").select("branch", "id", F.col("cell").alias("clinic"))
    rows = led.join(clinic, ["branch", "id"], "left").select("clinic", F.trunc("pay_date", "month").alias("month"), "amount").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["clinic"], r["month"]), []).append(float(r["amount"]))
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["clinic"], r["month"])])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "median_amount"), (0.9, "p90_amount")):
            v = r[col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank of v (ties span lo+1..hi) lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
