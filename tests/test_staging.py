"""Staging of hand-built raw rows.  All names, emails and ids are made up for the tests."""

from datetime import datetime

from conftest import raw_frame

from crmpulse.plans import staging


def test_contact_types_blanks_offsets_and_root_fallback(spark):
    payload = {
        "id": "1001", "createdAt": "2023-01-01T00:00:00.000Z", "updatedAt": "2023-02-01T00:00:00.000Z",
        "properties": {
            "email": " Ana@Example.test ", "firstname": "", "lastname": "Lee", "lifecyclestage": "",
            "hubspot_owner_id": "", "createdate": "", "hs_lastmodifieddate": None,
            "hs_lifecyclestage_lead_date": "2024-01-31T23:30:00-02:00",
            "hs_analytics_num_visits": "3",
        },
        "companies": ["5", "6"],
    }
    df = staging.stage_contacts(raw_frame(spark, "raw_contacts", [(1, "2024-01-01T00:00:00Z", payload)]))
    row = df.collect()[0]
    assert row.contact_id == 1001
    assert row.email == " Ana@Example.test "
    assert row.first_name is None and row.last_name == "Lee" and row.lifecycle_stage is None
    assert row.owner_id is None
    assert row.created_at == datetime(2023, 1, 1)
    assert row.updated_at == datetime(2023, 2, 1)
    assert row.lifecyclestage_lead_date == datetime(2024, 2, 1, 1, 30)
    assert row.num_visits == 3 and row.num_page_views is None
    assert row.companies_json == ["5", "6"]


def test_line_items_drop_null_empty_and_lone_quote(spark):
    payload = {"id": "9", "properties": {}, "line_items": ["1", None, "", '"', '"12"', "1"]}
    deals = staging.stage_deals(raw_frame(spark, "raw_deals", [(1, "2024-01-01T00:00:00Z", payload)]))
    got = sorted(r.line_item_id for r in staging.stage_deal_line_items(deals).collect())
    assert got == [1, 1, 12]


def test_deal_flags_default_false(spark):
    payload = {"id": "9", "properties": {"hs_is_closed": "", "hs_is_closed_won": "true", "amount_in_home_currency": "12.50"}}
    row = staging.stage_deals(raw_frame(spark, "raw_deals", [(1, "2024-01-01T00:00:00Z", payload)])).collect()[0]
    assert (row.is_closed, row.is_won, row.is_lost) == (False, True, False)
    assert float(row.amount_in_home_currency) == 12.5


def test_pipelines_without_stages(spark):
    empty = {"id": "p0", "label": "Empty", "stages": []}
    full = {"id": "1", "label": "Main", "stages": [
        {"id": "10", "label": "New", "displayOrder": 0, "metadata": {"isClosed": "false", "ticketState": "OPEN"}}]}
    rows = [(1, "2024-01-01T00:00:00Z", empty, "deal_pipelines"), (2, "2024-01-01T00:00:00Z", empty, "ticket_pipelines"),
            (3, "2024-01-01T00:00:00Z", full, "ticket_pipelines")]
    raw = raw_frame(spark, "raw_pipelines", rows)
    deal = staging.stage_deal_stages(raw).collect()
    assert len(deal) == 1 and deal[0].stage_id is None and deal[0].is_closed_stage is False
    ticket = staging.stage_ticket_stages(raw).collect()
    assert [(r.pipeline_id, r.stage_id, r.display_order, r.ticket_state) for r in ticket] == [("1", "10", 0, "OPEN")]


def test_form_answers_take_the_first_named_value(spark):
    payload = {"formId": "f", "conversionId": "c", "submittedAt": 1700000000123, "updatedAt": 1700000000456,
               "values": [{"name": "email", "value": "first@x.test"}, {"name": "email", "value": "second@x.test"},
                          {"name": "Firstname", "value": "wrong case"}]}
    row = staging.stage_form_submissions(
        raw_frame(spark, "raw_form_submissions", [(1, "2024-01-01T00:00:00Z", payload)])).collect()[0]
    assert row.email == "first@x.test" and row.first_name is None and row.last_name is None
    assert row.submitted_at == datetime(2023, 11, 14, 22, 13, 20, 123000)


def test_owner_streams_union_takes_flag_from_stream(spark):
    p = {"id": "7", "email": "o@x.test", "archived": False, "updatedAt": "2024-01-01T00:00:00Z", "userId": "1",
         "userIdIncludingInactive": "2"}
    raw = raw_frame(spark, "raw_owners", [(1, "2024-01-01T00:00:00Z", p, "owners"),
                                          (2, "2024-01-01T00:00:00Z", p, "owners_archived")])
    rows = staging.stage_owners_all(staging.stage_owners(raw), staging.stage_owners_archived(raw)).collect()
    assert sorted((r.is_archived, r.user_id) for r in rows) == [(False, 1), (True, None)]
