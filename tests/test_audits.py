"""Audits after a real masking batch, on a small database made up for the test."""

import pytest

from piiveil.jobs import erasure, masking
from piiveil.sources.schemas import ALL_SCHEMAS

REQUESTS = [  # request_id, subject_email, scope, status; status after closing
    (1, " ANN@example.com", "contacts", "open", "done"),
    (2, "ann@example.com", "all", "open", "open"),
    (3, "cy@example.com", "reviews", "open", "open"),
    (4, "bo@example.com", "contacts", "OPEN", "OPEN"),
    (5, None, "contacts", "open", "open"),
    (6, "di@example.com", "logins", "open", "done"),
    (7, "di@example.com", "Contacts", "open", "open"),
    (8, " ", "reviews", "open", "open"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("audits"))
    rows = {
        "properties": [{"property_id": 1, "owner_email": "Ann@example.com "}],
        "property_contacts": [{"contact_id": 1, "email": "ann@example.com"}, {"contact_id": 2, "email": " Ann@Example.com"},
                              {"contact_id": 3, "email": "bo@example.com"}, {"contact_id": 4}],
        "guest_reviews": [{"review_id": 1, "guest_email": "cy@example.com"}],
        "payout_accounts": [{"account_id": 1, "holder_name": "Ann"}],
        "login_events": [{"event_id": 1, "login_name": "ann@example.com"}] * 2,
        "erasure_requests": [dict(zip(("request_id", "subject_email", "scope", "status"), r)) for r in REQUESTS],
        "masking_rules": [{
            "plan_name": "contacts", "plan_order": 1, "rule_index": 1, "table_name": "property_contacts",
            "table_alias": "c", "staging_name": "s", "fields": ["c.contact_id"],
            "joins": [("erasure_requests", "r", ["lower(trim(c.email)) = lower(trim(r.subject_email))"])],
            "conditions": ["r.status = 'open'", "r.scope in ('contacts', 'all')"],
            "assignments": ["email = NULL", "notes = NULL"], "key_pairs": [("contact_id", "contact_id")]}],
    }
    for name, found in rows.items():
        schema = ALL_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in found], schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def test_changed_cells_are_counted_per_column(spark, root):
    changed = {(r.table_name, r.column_name): r.n_changed for r in masking.masked_cells_diff(spark, root).collect()}
    assert set(changed) == {(t, c) for t in masking.KEYED_TABLES for c in ALL_SCHEMAS[t].names}
    assert {k: n for k, n in changed.items() if n} == {("property_contacts", "email"): 2}


def test_residual_rows_count_repeats_and_covered_scopes_only(spark, root):
    assert {tuple(r) for r in erasure.masking_residual_check(spark, root).collect()} == {
        ("property_contacts", "email", 0), ("guest_reviews", "guest_email", 1),
        ("login_events", "login_name", 2), ("properties", "owner_email", 1)}


def test_only_served_requests_are_closed(spark, root):
    closed = erasure.erasure_requests_close(spark, root).collect()
    assert {r.request_id: r.status for r in closed} == {r[0]: r[4] for r in REQUESTS}
    assert {r.request_id: r.subject_email for r in closed} == {r[0]: r[1] for r in REQUESTS}


def test_reached_rows_follow_keys_that_earlier_rules_changed(spark):
    from piiveil.plans.engine import run_rules
    from piiveil.plans.rules import Rule
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    rules = [Rule("p", 1, "t", "t", "s", ("t.id",), ("t.id = 2",), ("id = 1",), (("id", "id"),)),
             Rule("p", 2, "t", "t", "s", ("t.id",), ("t.v = 'a'",), ("v = NULL",), (("id", "id"),))]
    result = run_rules(spark, {"t": table}, rules)
    assert [r.n_affected for r in result.report.orderBy("rule_index").collect()] == [1, 2]
