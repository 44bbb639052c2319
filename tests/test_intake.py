"""Intake and key checks on hand-made rows; the bad payloads are made up for the test."""

import tempfile

from conftest import ts
from crmpulse.plans.quality import classify_raw, key_checks
from crmpulse.sources.raw import envelope_schema


def reasons(spark, table, rows):
    at = ts("2024-01-01T00:00:00Z")
    data = [(i, r[0], at, r[1]) if isinstance(r, tuple) else (i, at, r) for i, r in enumerate(rows)]
    return [r.reason for r in classify_raw(spark.createDataFrame(data, envelope_schema(table)), table).orderBy("raw_id").collect()]


def test_each_failure_reason(spark):
    assert reasons(spark, "raw_contacts", [
        '{"id":"1"}', '{"id":"1"}{"id":"2"}', '{"id":"1"} trailing', '[1]', 'oops', '{"id":""}', '{"properties":{}}',
        '{"id":"x"}', '{"id":"1","properties":"oops"}', '{"id":"1","companies":"5"}', '{"id":"1","createdAt":""}', '{"id":"1","other":[{}]}',
    ]) == [None, *["bad_payload"] * 4, *["missing_id"] * 2, *["bad_value"] * 3, None, None]


def test_probability_is_typed_for_deal_pipelines_only(spark):
    payload = '{"id":"1","stages":[{"id":"2","metadata":{"isClosed":"true","probability":"high"}}]}'
    assert reasons(spark, "raw_pipelines", [("ticket_pipelines", payload), ("deal_pipelines", payload)]) == [None, "bad_value"]


def test_key_checks_count_nulls_and_repeats(spark):
    def table(name):
        columns = ["contact_id"] if name == "stage_contacts" else sorted({c for t, c, _ in KEYS if t == name})
        rows = [(1,), (1,), (2,), (None,), (None,), (3,), (3,), (3,)] if name == "stage_contacts" else [(7,) * len(columns)]
        return spark.createDataFrame(rows, ", ".join(f"{c} long" for c in columns))

    from crmpulse.plans.quality import KEY_CHECKS as KEYS
    got = {(r.table_name, r.column_name, r.check_name): r.failures for r in key_checks(table, tempfile.mkdtemp()).collect()}
    assert len(got) == 39 and got.pop(("stage_contacts", "contact_id", "not_null")) == 2 and got.pop(("stage_contacts", "contact_id", "unique")) == 2
    assert set(got.values()) == {0}


def test_payloads_are_parsed_once(spark):
    rows = spark.createDataFrame([], envelope_schema("raw_engagements"))
    plan = classify_raw(rows, "raw_engagements")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
