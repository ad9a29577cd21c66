import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealbook import jobs
from dealbook.operators import custom_fields as cf
from dealbook.sources.tables import CUSTOM, read_table
from tests import brute_force
from tests.conftest import data_root


def _catalogue(spark, data_dir):
    rows = read_table(spark, data_dir, "field_catalogue").collect()
    out = {}
    for r in rows:
        out.setdefault((r["branch"], r["entity"]), {})[r["id"]] = (r["name"], r["type"].upper())
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coercion_matches_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = Counter(
        (r["entity"], r["branch"], r["entity_id"], r["field_id"], r["cell"])
        for r in jobs.custom_value_coercion(spark, data_dir).collect()
    )
    cats = _catalogue(spark, data_dir)
    want = Counter()
    records = {
        "leads": jobs._current_leads(spark, data_dir),
        "contacts": read_table(spark, data_dir, "contacts").distinct(),
        "companies": read_table(spark, data_dir, "companies").distinct(),
    }
    for entity, df in records.items():
        for r in df.select("branch", "id", "custom_fields_values").collect():
            cat = cats.get((r["branch"], entity), {})
            for fid, c in brute_force.record_cells(r["custom_fields_values"], cat).items():
                want[(entity, r["branch"], r["id"], fid, c)] += 1
    assert not (got - want) and not (want - got), (list(got - want)[:5], list(want - got)[:5])


def test_hand_made_values(spark):
    # Made-up custom values covering the coercion rules.
    cfv = (
        "array<struct<field_id: bigint, field_name: string, field_code: string, "
        "values: array<struct<value: string, enum_id: bigint>>>>"
    )
    rows = [
        ("east", 1, [
            (10, "Телефон", "PHONE", [("\"+7 (900) 000-00-01\"", 1), ("\"8 900 000 00 02\"", 1)]),
            (11, "Тип", None, [("\"b\"", 5), ("\"a\"", 6)]),
            (12, "Балл", None, [("\"n/a\"", None)]),
            (13, "Сумма", None, [("\"n/a\"", None)]),
            (14, "Дата визита", None, [("1710449999", None), ("1710450000", None)]),
            (15, "Флаг", None, [("true", None)]),
            (16, "Пусто", None, [("0", None), ("false", None), ("\"\"", None), ("null", None), ("\"0\"", None)]),
            (17, "Число", None, [("12.7", None)]),
            (18, "Число2", None, [("\"12.70\"", None)]),
            (19, "Телефон2", None, [("123", 7)]),
            (20, "Телефон3", None, [("123", None)]),
            (21, "Текст", None, [("12.50", None)]),
            (22, "Сумма2", None, [("0.123456789012", None)]),
            (23, "Дата звонка", None, [("1711929600.0", None)]),
            (24, "Число3", None, [("\"+007.250\"", None)]),
            (25, "Сумма3", None, [("1.5e3", None)]),
            (99, "Нет в каталоге", None, [("\"x\"", None)]),
        ]),
    ]
    data = [
        (b, i, [(fid, n, c, [(v, e) for v, e in vals]) for fid, n, c, vals in entries])
        for b, i, entries in rows
    ]
    records = spark.createDataFrame(data, f"branch string, id bigint, custom_fields_values {cfv}")
    cat_rows = [
        ("east", "contacts", 10, "Телефон", "multitext"),
        ("east", "contacts", 11, "Тип", "multiselect"),
        ("east", "contacts", 12, "Балл", "numeric"),
        ("east", "contacts", 13, "Сумма", "numeric"),
        ("east", "contacts", 14, "Дата визита", "tracking_data"),
        ("east", "contacts", 15, "Флаг", "checkbox"),
        ("east", "contacts", 16, "Пусто", "text"),
        ("east", "contacts", 17, "Число", "numeric"),
        ("east", "contacts", 18, "Число2", "numeric"),
        ("east", "contacts", 19, "Телефон2", "multitext"),
        ("east", "contacts", 20, "Телефон3", "multitext"),
        ("east", "contacts", 21, "Текст", "text"),
        ("east", "contacts", 22, "Сумма2", "monetary"),
        ("east", "contacts", 23, "Дата звонка", "date"),
        ("east", "contacts", 24, "Число3", "numeric"),
        ("east", "contacts", 25, "Сумма3", "monetary"),
    ]
    catalogue = spark.createDataFrame(
        [(fid, b, e, n, t, None, fid) for b, e, fid, n, t in cat_rows],
        "id bigint, branch string, entity string, name string, type string, code string, sort bigint",
    )
    cells = {r["field_id"]: r["cell"] for r in cf.coerced_cells({"contacts": records}, catalogue).collect()}
    assert cells[10] == "79000000001"
    assert cells[11] == "b, a"
    assert cells[12] == "n/a"
    assert cells[13] is None
    assert cells[14] == "2024-03-14, 2024-03-15"
    assert cells[15] == "True"
    assert cells[16] == "0"
    assert cells[17] == "12"
    assert cells[18] == "12.7"
    assert cells[19] == ""
    assert cells[20] == "123"
    assert cells[21] == "12.5"
    assert cells[22] == "0.123456789012"
    assert cells[23] == "2024-04-01"
    assert cells[24] == "7.25"
    assert cells[25] == "1500"
    assert 99 not in cells


def test_contacts_that_differ_only_by_owner_stay_apart(spark):
    # Made-up contacts: the first two differ by owner, the last two are equal.
    rows = spark.createDataFrame(
        [("east", 1, "A", 5), ("east", 1, "A", 6), ("east", 2, "B", 5), ("east", 2, "B", 5)],
        "branch string, id bigint, name string, responsible_user_id bigint",
    ).withColumn("custom_fields_values", F.expr(f"CAST(array() AS {CUSTOM})"))
    fields = spark.createDataFrame([("east", 10, "Email", "TEXT")], "branch string, field_id bigint, field_name string, field_type string")
    assert cf.with_cell_map(cf.distinct_records(rows), fields, "field_name").count() == 3


def _last_fields(spark, data_dir, entity):
    """(branch, name) -> field id of the last catalogue field of that name."""
    best = {}
    for r in read_table(spark, data_dir, "field_catalogue").collect():
        if r["entity"] != entity:
            continue
        key = (r["branch"], r["name"])
        if key not in best or (r["sort"], r["id"]) > best[key][0]:
            best[key] = ((r["sort"], r["id"]), r["id"])
    return {k: v[1] for k, v in best.items()}


def test_pivot_matches_brute_force(spark, sf001):
    cats = _catalogue(spark, sf001)
    last = _last_fields(spark, sf001, "leads")
    ids = {(r["branch"], r["field_id"]): r["column_name"] for r in jobs.identifier_normalization(spark, sf001).filter("entity = 'leads'").collect()}
    want = Counter()
    for r in jobs._current_leads(spark, sf001).select("branch", "id", "custom_fields_values").collect():
        cells = brute_force.record_cells(r["custom_fields_values"], cats.get((r["branch"], "leads"), {}))
        for (branch, _name), fid in last.items():
            if branch == r["branch"]:
                want[(branch, r["id"], ids[(branch, fid)], cells.get(fid))] += 1
    got = Counter(tuple(row) for row in jobs.custom_field_pivot(spark, sf001).collect())
    assert not (got - want) and not (want - got), (list(got - want)[:5], list(want - got)[:5])


def test_contact_phone_cells_match_brute_force(spark, sf001):
    cats = _catalogue(spark, sf001)
    last = _last_fields(spark, sf001, "contacts")
    want = Counter()
    for r in read_table(spark, sf001, "contacts").distinct().collect():
        cells = brute_force.record_cells(r["custom_fields_values"], cats.get((r["branch"], "contacts"), {}))
        phone = cells.get(last.get((r["branch"], "Телефон")))
        email = cells.get(last.get((r["branch"], "Email")))
        want[(r["branch"], r["id"], r["name"], phone, email)] += 1
    got = Counter(tuple(row) for row in jobs.contact_phone_cells(spark, sf001).collect())
    assert not (got - want) and not (want - got), (list(got - want)[:5], list(want - got)[:5])
