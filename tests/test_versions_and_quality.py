"""Latest-version selection and data-quality reports.

All rows here are made up for the test.
"""

from __future__ import annotations
from dealflow.plans import quality

COLS = "id bigint, title string, update_time string"


def test_name_key_laws(spark):
    # Made-up organization names: case, NFD accents and spaces collapse; punctuation does not.
    df = spark.createDataFrame(
        [
            (1, "Acme  SA"),
            (2, " acme sa "),
            (3, "ACME SA"),
            (4, "Acme S.A."),
            (5, "Café Sur"),
            (6, "Café sur"),
            (7, "Cafe Sur"),
            (8, None),
            (9, "   "),
        ],
        "id bigint, name string",
    )
    got = {r["name_key"]: r["org_ids"] for r in quality.organization_name_duplicates(df).collect()}
    assert got == {"acme sa": [1, 2, 3], "café sur": [5, 6]}


def test_quarantine_lists_bad_non_null_times(spark):
    def t(rows, schema):
        return spark.createDataFrame(rows, schema)

    tables = {
        "activities": t([(1, "2024-01-01", "", None, "N/A")],
                        "id bigint, due_date string, add_time string, update_time string, marked_as_done_time string"),
        "deals": t([(2, "2024-02-30", None, None, None, None)],
                   "id bigint, add_time string, update_time string, close_time string, expected_close_date string, "
                   "first_won_time string"),
        "organizations": t([(3, "0000-00-00 00:00:00", "2024-01-01 00:00:00")], "id bigint, add_time string, update_time string"),
        "leads": t([("x", "12:30", None, None)], "id string, add_time string, update_time string, expected_close_date string"),
        "notes": t([(4, None, None)], "id bigint, add_time string, update_time string"),
        "crm_users": t([(5, "2020-01-01 00:00:00", "31/01/2024")], "id bigint, created string, modified string"),
    }
    got = sorted(tuple(r) for r in quality.quarantine_bad_timestamps(tables).collect())
    assert got == sorted([
        ("activities", "add_time", "1", ""),
        ("activities", "marked_as_done_time", "1", "N/A"),
        ("deals", "add_time", "2", "2024-02-30"),
        ("organizations", "add_time", "3", "0000-00-00 00:00:00"),
        ("leads", "add_time", "x", "12:30"),
        ("crm_users", "modified", "5", "31/01/2024"),
    ])
