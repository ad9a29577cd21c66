import json
import os

import pytest

from dealbook.plans import load as load_plan
from dealbook.session import new_run_dir
from dealbook.sources import pages, sinks
from dealbook.sources.tables import SCHEMAS


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_lead_pages_unnest_and_fail_fast(spark):
    folder = new_run_dir(spark, "pages-test")
    # Made-up API pages of two leads.
    page = {
        "_embedded": {
            "leads": [
                {"id": 1, "name": "a", "price": 10, "responsible_user_id": 7, "created_by": 0, "updated_by": 0,
                 "created_at": 1710450000, "updated_at": 1710450000, "closed_at": None, "pipeline_id": 5,
                 "status_id": 142, "custom_fields_values": [{"field_id": 3, "field_name": "Клиника", "field_code": None,
                 "values": [{"value": "\"Клиника Лесная\"", "enum_id": 1}]}],
                 "_embedded": {"tags": [{"name": "x"}], "contacts": [{"id": 9}], "companies": []}},
                {"id": 2, "name": "b", "price": None, "responsible_user_id": 0, "created_by": 0, "updated_by": 0,
                 "created_at": 1710450000, "updated_at": 1710450001, "closed_at": 0, "pipeline_id": 5,
                 "status_id": 1, "custom_fields_values": None, "_embedded": {"tags": [], "contacts": [], "companies": []}},
            ]
        }
    }
    _write(f"{folder}/ok/page-0001.json", json.dumps(page))
    rows = pages.read_lead_pages(spark, f"{folder}/ok", "east").collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["id"])] == [1, 2]
    assert rows[0]["branch"] == "east"
    _write(f"{folder}/bad/page-0001.json", '{"_embedded": {"leads": [{"id": "not a number"')
    with pytest.raises(Exception):
        pages.read_lead_pages(spark, f"{folder}/bad", "east").collect()


def test_pages_carry_their_number_and_landing_time(spark):
    folder = new_run_dir(spark, "pages-test")
    # Made-up pages, one on each line.
    lead = {"id": 1, "name": "a", "pipeline_id": 5, "_embedded": {"contacts": [{"id": 9}]}}
    envelope = {"branch": "west", "page": 3, "landed_at": "2024-04-01T03:00:00.000001+03:00"}
    _write(f"{folder}/leads/pages.json", "\n".join(json.dumps(envelope | {"_embedded": {"leads": [lead] * n}}) for n in (1, 2, 0)))
    leads = pages.read_lead_pages(spark, f"{folder}/leads", one_per_line=True)
    assert leads.columns == spark.createDataFrame([], SCHEMAS["leads"]).columns
    rows = leads.selectExpr("branch", "page", "unix_micros(landed_at) % 1000000 as micros", "_embedded.contacts[0].id as contact").collect()
    assert [tuple(r) for r in rows] == [("west", 3, 1, 9)] * 3
    _write(f"{folder}/users/pages.json", json.dumps({"_embedded": {"users": [{"id": 7, "name": "Anna"}]}}))
    assert pages.read_user_pages(spark, f"{folder}/users", "east").first().asDict() == {"id": 7, "branch": "east", "name": "Anna"}
    for broken in ('{"branch": "west"}', '{"_embedded": {"leads": [{"id": 1}', '{"_embedded": {"users": []}}'):
        _write(f"{folder}/leads/pages.json", json.dumps(envelope | {"_embedded": {"leads": [lead]}}) + "\n" + broken)
        with pytest.raises(Exception):
            pages.read_lead_pages(spark, f"{folder}/leads", one_per_line=True).collect()


def test_catalogue_pages_name_their_entity(spark):
    folder = new_run_dir(spark, "pages-test")
    field = {"id": 4, "name": "Phone", "type": "multitext", "code": "PHONE", "sort": 2}
    _write(f"{folder}/page.json", json.dumps({"branch": "east", "entity": "contacts", "_embedded": {"custom_fields": [field]}}, indent=1))
    own = pages.read_catalogue_pages(spark, folder).first()
    assert own.asDict() == field | {"branch": "east", "entity": "contacts"}
    assert pages.read_catalogue_pages(spark, folder, "west", "leads").first()[:3] == (4, "west", "leads")


def test_csv_export_keeps_quotes_breaks_and_empty_tables(spark):
    folder = new_run_dir(spark, "csv-text-test")
    # Made-up cells with the export's own marks.
    rows = spark.createDataFrame([("a;b", 'say "x"'), ("two\nlines", None)] * 5, "id string, `na;me` string").repartition(3)
    for name, df in {"some": rows, "none": rows.limit(0)}.items():
        sinks.export_csv(df, f"{folder}/{name}")
        back = sinks.load_csv(spark, f"{folder}/{name}")
        assert back.columns == df.columns
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_typed_load_from_csv(spark, sf001):
    export = spark.read.parquet(os.path.join(sf001, "export_east.parquet"))
    folder = new_run_dir(spark, "csv-load-test")
    sinks.export_csv(export, folder + "/csv")
    typed = load_plan.load_branch_csv(spark, "export_east", folder + "/csv", folder + "/typed")
    direct = load_plan.branch_table_load(spark, "export_east", export, folder + "/direct")
    assert typed.schema == direct.schema
    assert typed.exceptAll(direct).count() == 0 and direct.exceptAll(typed).count() == 0
