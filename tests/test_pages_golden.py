"""Hand-made landed pages covering the chain rules: end of chain, failures,
empty pages, missing pages, bodies that are not JSON and offset strides.

All pages here are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from dealflow.sources import pages as P
from dealflow.sources import records as R

PAGES = [
    ("clean", "deals", 0, None, '{"success":true,"data":[{"id":1},{"id":2}],"additional_data":{"next_cursor":"c1"}}'),
    ("clean", "deals", 1, "c1", '{"success":true,"data":[{"id":3}],"additional_data":{"next_cursor":""}}'),
    ("clean", "deals", 2, "c2", '{"success":true,"data":[{"id":9}]}'),
    ("error", "deals", 0, None, '{"success":true,"data":[{"id":1}],"additional_data":{"next_cursor":"c1"}}'),
    ("error", "deals", 1, "c1", '{"success":false,"error":"rate limit","data":[{"id":9}]}'),
    ("empty", "deals", 0, None, '{"success":true,"data":[],"additional_data":{"next_cursor":"c1"}}'),
    ("empty", "deals", 1, "c1", '{"success":true,"data":[{"id":9}]}'),
    ("gap", "deals", 0, None, '{"success":true,"data":[{"id":1}],"additional_data":{"next_cursor":"c1"}}'),
    ("gap", "deals", 2, "c2", '{"success":true,"data":[{"id":9}]}'),
    ("garbled", "deals", 0, None, "<html>"),
    ("stride", "leads", 0, "0",
     '{"success":true,"data":[{"id":1}],"additional_data":{"pagination":{"more_items_in_collection":true}}}'),
    ("stride", "leads", 1, "100",
     '{"success":true,"data":[{"id":2}],"additional_data":{"pagination":'
     '{"more_items_in_collection":true,"next_start":150}}}'),
    ("stride", "leads", 2, "150",
     '{"success":true,"data":[{"id":3}],"additional_data":{"pagination":{"more_items_in_collection":false}}}'),
    ("single", "users", 0, "0", '{"success":true,"data":[{"id":1},{"id":2}]}'),
    ("nostart", "deals", 1, None, '{"success":true,"data":[{"id":5}]}'),
]

EXPECTED = {
    "clean": (["1", "2", "3"], "complete"),
    "error": (["1"], "failed"),
    "empty": ([], "complete"),
    "gap": (["1"], "incomplete"),
    "garbled": ([], "failed"),
    "stride": (["1", "2", "3"], "complete"),
    "single": (["1", "2"], "complete"),
    "nostart": ([], "incomplete"),
}


def _pages(spark):
    return spark.createDataFrame(PAGES, "run_id string, entity string, page_no bigint, request_token string, body string")


def test_reached_records_and_status(spark):
    pages = _pages(spark)
    recs = P.scan_cursor_pages(pages).unionByName(P.scan_offset_pages(pages))
    got = {}
    for r in recs.orderBy("run_id", "page_no", "record_no").collect():
        got.setdefault(r["run_id"], []).append(r["record_id"])
    status = {r["run_id"]: r for r in P.extraction_status(pages).collect()}
    for run, (ids, st) in EXPECTED.items():
        assert got.get(run, []) == ids, run
        assert status[run]["status"] == st, run
    assert status["error"]["error"] == "rate limit"
    assert status["gap"]["pages_reached"] == 1 and status["clean"]["records"] == 3
    assert status["nostart"]["pages_reached"] == 0 and status["nostart"]["error"] is None


def test_envelope_defaults(spark):
    env = {(r["run_id"], r["page_no"]): r for r in P.page_envelope_fields(_pages(spark)).collect()}
    g = env[("garbled", 0)]
    assert (g["is_json"], g["success"], g["error"], g["record_count"], g["more_items"]) == (False, False, None, 0, False)
    assert env[("clean", 1)]["next_cursor"] == "" and env[("stride", 1)]["next_start"] == 150
    assert env[("error", 1)]["error"] == "rate limit"


def test_typed_ingest_is_strict(spark):
    # Made-up records with values of the wrong JSON type, nested owners and escaped text.
    body = (
        '{"success":true,"data":['
        '{"id":1,"done":true,"org_id":{"id":7,"name":"X"},"owner_id":3,"due_date":"2024-01-31T23:30:00-03:00"},'
        '{"id":2,"done":1,"org_id":"7","owner_id":3.5,"deal_id":null},'
        '{"id":"3","done":"true","type":5},'
        '{"id":4,"done":0,"subject":"caf\\u00e9"}],'
        '"additional_data":{"next_cursor":null}}'
    )
    pages = spark.createDataFrame([("r", "activities", 0, None, body)], "run_id string, entity string, page_no bigint, request_token string, body string")
    rows = {r["record_no"]: r for r in R.ingest_activities(pages).collect()}
    assert rows[0]["done"] is True and rows[0]["org_id"] == 7 and str(rows[0]["due_date"]) == "2024-02-01 02:30:00"
    assert rows[1]["done"] is True and rows[1]["org_id"] is None and rows[1]["owner_id"] is None
    assert rows[2]["id"] is None and rows[2]["done"] is None and rows[2]["type"] is None
    assert rows[3]["done"] is False and rows[3]["subject"] == "café"


def test_lead_and_note_fields(spark):
    # Made-up leads and notes.
    leads = (
        '{"success":true,"data":[{"id":"a","value":{"amount":10.5,"currency":"USD"},"label_ids":[]},'
        '{"id":"b","value":null},{"id":"c","label_ids":["x","y"],"value":{"amount":null,"currency":"ARS"}}]}'
    )
    notes = '{"success":true,"data":[{"id":1,"content":"l\\u00ednea 1\\n  <b>dos</b> 😀"},{"id":2,"content":"línea 1\\n  <b>dos</b> 😀"}]}'
    pages = spark.createDataFrame(
        [("r", "leads", 0, "0", leads), ("r", "notes", 0, "0", notes)],
        "run_id string, entity string, page_no bigint, request_token string, body string",
    )
    lead = {r["id"]: r for r in R.ingest_leads(pages).collect()}
    assert lead["a"]["value_amount"] == 10.5 and lead["a"]["label_ids"] == []
    assert lead["b"]["value_amount"] is None and lead["b"]["label_ids"] is None
    assert lead["c"]["value_currency"] == "ARS" and lead["c"]["label_ids"] == ["x", "y"]
    contents = [r["content"] for r in R.ingest_notes(pages).orderBy("record_no").collect()]
    assert contents[0] == contents[1] == "línea 1\n  <b>dos</b> 😀"


def test_records_to_table_unions_keys(spark):
    # Made-up ragged records.
    body = '{"success":true,"data":[{"id":1,"a":"x"},{"id":2,"b":{"c":1}},{"id":3,"a":5}]}'
    pages = spark.createDataFrame([("r", "deals", 0, None, body)], "run_id string, entity string, page_no bigint, request_token string, body string")
    table = R.entity_records_table(pages, "deals")
    assert {"id", "a", "b"} <= set(table.columns)
    rows = {r["id"]: r for r in table.collect()}
    assert rows[2]["b"]["c"] == 1 and rows[1]["b"] is None


def test_records_of_all_entities_share_a_table(spark):
    # Made-up records, one page per entity.
    bodies = {e: f'{{"success":true,"data":[{{"id":{n},"of_{e}":"x"}}]}}' for n, e in enumerate(P.CURSOR_ENTITIES + P.OFFSET_ENTITIES)}
    rows = [("r", e, 0, "0" if e in P.OFFSET_ENTITIES else None, body) for e, body in bodies.items()]
    pages = spark.createDataFrame(rows, "run_id string, entity string, page_no bigint, request_token string, body string")
    table = R.entity_records_table(pages).collect()
    assert {r["entity"]: r["id"] for r in table} == {e: n for n, e in enumerate(bodies)}
    assert all(r[f"of_{e}"] == ("x" if r["entity"] == e else None) for r in table for e in bodies)
    assert [r["entity"] for r in R.entity_records_table(pages, "leads").collect()] == ["leads"]


def test_run_diff(spark):
    pages = _pages(spark)
    diff = {r["record_id"]: r["change"] for r in P.run_diff(pages, "error", "clean", "deals").collect()}
    assert diff == {"2": "added", "3": "added"}
    assert P.run_diff(pages, "clean", "clean", "deals").count() == 0
    assert F is not None
