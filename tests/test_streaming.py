import datetime


from dealbook.operators.current import latest_versions
from dealbook.session import new_run_dir
from dealbook.sources.tables import SCHEMAS
from dealbook.streaming import leads as lead_stream
from dealbook.streaming import merge as lead_merge

T0 = datetime.datetime(2024, 4, 1, 2, 0, 0)


def _lead(branch, lead_id, updated, landed_s, page, status):
    # Made-up landed lead rows; only the version fields and status matter here.
    return (
        lead_id, branch, f"lead {lead_id}", 100, 7, 1, 1, 1700000000, updated, None, 10, status,
        None, (None, [], []), page, T0 + datetime.timedelta(seconds=landed_s),
    )


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["leads"])


BATCHES = [
    [_lead("east", 1, 100, 0, 1, 11), _lead("east", 2, 100, 0, 1, 21), _lead("west", 1, 100, 0, 1, 31)],
    [_lead("east", 1, 200, 5, 2, 12), _lead("east", 2, 100, 5, 2, 22)],
    # A late, older version of east 1 and an exact repeat of west 1.
    [_lead("east", 1, 150, 9, 3, 13), _lead("west", 1, 100, 0, 1, 31)],
]


def _expected(spark):
    rows = [r for b in BATCHES for r in b]
    return {(r["branch"], r["id"]): r["status_id"] for r in latest_versions(_frame(spark, rows)).collect()}


def test_stream_keeps_latest_version_and_survives_restart(spark):
    landing = new_run_dir(spark, "landing-test")
    run = new_run_dir(spark, "stream-test")
    for i, batch in enumerate(BATCHES):
        _frame(spark, batch).coalesce(1).write.mode("overwrite").parquet(f"{landing}/landing={i:04d}")
        if i == 1:
            # Stop after two landings, then restart from the same checkpoint.
            lead_stream.stream_current_state(spark, landing, run + "/checkpoint", run + "/changes", max_files_per_trigger=1)
    out = lead_stream.stream_current_state(spark, landing, run + "/checkpoint", run + "/changes", max_files_per_trigger=1)
    got = {(r["branch"], r["id"]): r["status_id"] for r in out.collect()}
    assert got == _expected(spark) == {("east", 1): 12, ("east", 2): 22, ("west", 1): 31}
    assert out.count() == 3


def test_merge_is_order_and_split_independent(spark):
    one = new_run_dir(spark, "merge-test") + "/t"
    lead_merge.merge_batch(spark, one, _frame(spark, [r for b in BATCHES for r in b]), buckets=4)
    other = new_run_dir(spark, "merge-test") + "/t"
    for batch in reversed(BATCHES):
        lead_merge.merge_batch(spark, other, _frame(spark, batch), buckets=4)
    lead_merge.merge_batch(spark, other, _frame(spark, BATCHES[1]), buckets=4)  # re-run of a batch
    a = lead_merge.read_current(spark, one)
    b = lead_merge.read_current(spark, other)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert {(r["branch"], r["id"]): r["status_id"] for r in a.collect()} == _expected(spark)


def test_merge_matches_batch_latest_versions(spark, sf001):
    from dealbook import jobs

    merged = jobs.lead_upsert_merge(spark, sf001)
    cols = merged.columns
    batch = latest_versions(spark.read.parquet(sf001 + "/leads.parquet")).select(*cols)
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0


def test_revenue_stream_retracts_earlier_versions(spark):
    def cfv_paid(amount, stamp):
        return [
            (1, "Дата оплаты 1", None, [(str(stamp), None)]),
            (2, "Сумма оплаты 1", None, [(f'"{amount}"', None)]),
        ]
    day1, day2 = 1710450000, 1710536400
    rows = [
        # Made-up landings: version 1 pays 100 on day 1; version 2 moves it to 250 on day 2
        # under another owner; a late stale copy of version 1 arrives last.
        [_lead_cfv("east", 1, 100, 0, 1, 7, cfv_paid(100, day1))],
        [_lead_cfv("east", 1, 200, 5, 2, 8, cfv_paid(250, day2))],
        [_lead_cfv("east", 1, 100, 0, 1, 7, cfv_paid(100, day1))],
    ]
    catalogue = spark.createDataFrame(
        [(1, "east", "leads", "Дата оплаты 1", "date", None, 1), (2, "east", "leads", "Сумма оплаты 1", "numeric", None, 2)],
        "id bigint, branch string, entity string, name string, type string, code string, sort bigint",
    )
    landing = new_run_dir(spark, "landing-test")
    run = new_run_dir(spark, "revenue-test")
    for i, batch in enumerate(rows):
        _frame(spark, batch).coalesce(1).write.mode("overwrite").parquet(f"{landing}/landing={i:04d}")
        out = lead_stream.stream_paid_revenue(
            spark, landing, catalogue, run + "/checkpoint", run + "/changes", run + "/deltas"
        )
    got = {(r["pay_date"].isoformat(), r["responsible_user_id"]): (float(r["revenue"]), r["payments"], r["leads"]) for r in out.collect()}
    assert got == {("2024-03-16", 8): (250.0, 1, 1)}


def _lead_cfv(branch, lead_id, updated, landed_s, page, owner, cfv):
    row = list(_lead(branch, lead_id, updated, landed_s, page, 1))
    row[4] = owner
    row[12] = cfv
    return tuple(row)
