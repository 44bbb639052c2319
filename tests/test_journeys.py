"""Timelines, stage durations, response times, backlog, attribution, relationships and single-table refresh."""

import tempfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from crmpulse.operators.ranking import group_medians
from crmpulse.plans import journeys, revenue
from crmpulse.plans.catalog import Catalog
from crmpulse.plans.refresh import published_table, table_refresh
from crmpulse.queries import relationship_checks
from crmpulse.sources.raw import RAW_TABLES, envelope_schema

AS_OF = datetime(2024, 1, 11, tzinfo=timezone.utc)
STAGES = "pipeline_id string, stage_id string, stage_label string, extracted_at timestamp"


def day(n, hour=0):
    return datetime(2024, 1, n, hour)


def test_group_medians_are_exact_and_count_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 9.0), ("a", 2.0), ("b", 1.0), ("b", 4.0), ("b", None), (None, 7.0), ("c", None)], "k string, v double")
    got = {r.k: (r.n, r.m) for r in group_medians(df, ["k"], "v", "n", "m").collect()}
    assert got == {"a": (3, 2.0), "b": (3, 2.5), None: (1, 7.0), "c": (1, None)}


def test_deal_stays_end_with_the_next_version(spark):
    rows = [(1, day(2), day(1), day(2), "p", "new"), (1, day(4), day(1), day(4), "p", "late"), (1, day(4), day(1), day(5), "p", "won"),
            (1, day(6), day(1), day(6), "p", "new"), (1, None, day(1), day(9), "p", "ignored"),
            (2, None, None, day(1), "p", "old"), (2, None, None, day(2), None, ""), (3, day(20), day(19), day(20), "p", "new")]
    deals = spark.createDataFrame(rows, "deal_id long, updated_at_raw timestamp, created_at_raw timestamp, extracted_at timestamp, pipeline_id string, deal_stage_id string")
    stages = spark.createDataFrame([("p", "new", "Old label", day(1)), ("p", "new", "New", day(2))], STAGES)
    got = {tuple(r) for r in journeys.deal_stage_durations(deals, stages, AS_OF).collect()}
    assert got == {(1, "p", "new", "New", day(1), 8.0), (1, "p", "won", None, day(4), 2.0), (2, None, "", None, None, None), (3, "p", "new", "New", day(19), 0.0)}


def test_a_response_comes_from_the_own_owner_after_the_lead_time(spark):
    contacts = spark.createDataFrame([(1, 7, "o@x", day(1)), (2, 7, "o@x", day(2)), (3, 7, "o@x", day(3)), (4, None, None, day(1)), (5, 7, "o@x", None)],
                                     "contact_id long, owner_id long, owner_email string, became_lead_at timestamp")
    links = spark.createDataFrame([("1", 7, day(1, 3)), ("1", 7, day(2)), ("1", 8, day(1, 1)), ("2", 7, day(1)), ("2", 7, day(2, 5)), ("3", 7, day(30)), ("3", 7, None)],
                                  "contact_id string, owner_id long, activity_ts timestamp")
    got = [tuple(r) for r in journeys.owner_response_time(contacts, links, AS_OF).collect()]
    assert got == [(7, "o@x", day(1), 3, 2, 4.0)]


def test_timeline_numbers_events_per_contact(spark):
    contacts = spark.createDataFrame([(1, "A@x", day(2), day(3), None, None), (2, "a@X", day(1), None, None, None)],
                                     "contact_id long, email string, created_at timestamp, became_lead_at timestamp, became_opportunity_at timestamp, became_customer_at timestamp")
    links = spark.createDataFrame([("CALL", "9", "1", day(3)), ("CALL", "9", "77", day(3)), ("NOTE", "8", "2", None)],
                                  "engagement_type string, engagement_id string, contact_id string, activity_ts timestamp")
    tickets = spark.createDataFrame([(5, day(4), day(6), None, day(1)), (5, day(4), day(6), day(5), day(1))],
                                    "ticket_id long, created_at timestamp, updated_at timestamp, closed_date timestamp, extracted_at timestamp").where("closed_date IS NOT NULL")
    linked = spark.createDataFrame([(5, 2), (5, 2), (5, 99)], "ticket_id long, contact_id long")
    forms = spark.createDataFrame([(None, "a@x", day(1)), ("f", None, day(1))], "submission_id string, email string, submitted_at timestamp")
    got = sorted(map(tuple, journeys.contact_timeline(contacts, links, tickets, linked, forms).collect()))
    assert got == [(1, 1, day(1), "FORM", None), (1, 2, day(2), "CREATED", "1"), (1, 3, day(3), "CALL", "9"), (1, 4, day(3), "LEAD", "1"),
                   (2, 1, day(1), "CREATED", "2"), (2, 2, day(4), "TICKET_OPENED", "5"), (2, 3, day(5), "TICKET_CLOSED", "5")]


def test_backlog_matches_a_count_day_by_day(spark, sf_small):
    catalog = Catalog.from_raw(spark, sf_small, "2025-06-15T12:00:00Z")
    number = lambda text: int(text) if text else None
    versions = defaultdict(list)
    for r in catalog["stage_tickets"].collect():
        versions[r.ticket_id].append(r)
    expected = Counter()
    for rows in versions.values():
        last = max(rows, key=lambda r: (r.updated_at is None, r.updated_at or datetime.min, r.extracted_at))
        dated = [r for r in rows if r.updated_at] or rows
        today = last.created_at.date() if last.created_at else date.max
        while today < date(2025, 6, 15) and (last.closed_date is None or last.closed_date.date() > today):
            midnight = datetime.combine(today + timedelta(days=1), datetime.min.time())
            before = [r for r in dated if r.updated_at and r.updated_at < midnight]
            first = min((r.updated_at or datetime.min for r in dated))
            held = max(before or [r for r in dated if (r.updated_at or datetime.min) == first], key=lambda r: (r.updated_at or datetime.min, r.extracted_at))
            expected[today, number(held.pipeline_id), number(held.pipeline_stage_id)] += 1
            today += timedelta(days=1)
    got = {(r.backlog_date, r.pipeline_id, r.pipeline_stage_id): r.open_tickets_count for r in catalog["ticket_backlog_daily"].collect()}
    assert got and got == dict(expected)


DEALS = ("deal_id long, updated_at_raw timestamp, extracted_at timestamp, primary_company_id long, is_won boolean, is_lost boolean, is_closed boolean, "
         "hs_closed_amount_in_home_currency decimal(20,6), amount_in_home_currency decimal(20,6), createdate timestamp, closedate timestamp, stage_probability double")


def deal(i, company, won, amount, created, closed, probability=None):
    amount = None if amount is None else Decimal(amount)
    return (i, day(1), day(1), company, won, False, won, amount if won else None, amount, created, closed, probability)


def test_revenue_is_split_among_contacts_present_at_closing(spark):
    deals = spark.createDataFrame([deal(1, 10, True, 90, day(1), day(5)), deal(2, 10, True, 40, day(1), None), deal(3, None, True, 7, day(1), day(5)),
                                   deal(4, 11, True, None, day(1), day(5)), deal(5, 10, False, 1000, day(1), day(5))], DEALS)
    contacts = spark.createDataFrame([("ads", day(1), ["10", "10"]), ("ads", None, ["10"]), ("web", day(5), ["10", None]), ("web", day(6), ["10", "11"])],
                                     "analytics_source string, created_at timestamp, companies_json array<string>")
    got = {r.source: (r.won_deals_count, round(r.attributed_revenue, 9)) for r in revenue.revenue_by_source(deals, contacts).collect()}
    assert got == {"ads": (2, 80.0), "web": (2, 50.0), None: (2, 7.0)}

    names = spark.createDataFrame([(10, "Old", day(1), day(1)), (10, "New", day(2), day(1)), (12, "Idle", day(1), day(1))],
                                  "company_id long, name string, updated_at_raw timestamp, extracted_at timestamp")
    got = {tuple(r) for r in revenue.company_revenue_rollup(names, deals, contacts).collect()}
    zero = Decimal("0.000000")
    assert got == {(10, "New", 2, Decimal("130.000000"), 1, Decimal("1000.000000"), 4), (11, None, 1, zero, 0, zero, 1), (12, "Idle", 0, zero, 0, zero, 0)}


def test_forecast_adds_open_deals_and_new_business(spark):
    # One deal took no month and one took two; the open ones are overdue, due in March and undated.
    past = [deal(1, 1, True, 120, datetime(2023, 12, 1), datetime(2023, 12, 20)), deal(2, 1, True, 240, datetime(2023, 9, 1), datetime(2023, 11, 1)),
            deal(3, 1, True, 999, datetime(2022, 1, 1), datetime(2022, 1, 2))]
    coming = [deal(4, 1, False, 100, day(1), datetime(2023, 1, 1), 0.5), deal(5, 1, False, 100, day(1), datetime(2024, 3, 9), 0.2), deal(6, 1, False, 100, day(1), None, 0.9)]
    rows = sorted(revenue.revenue_forecast_monthly(spark.createDataFrame(past + coming, DEALS), AS_OF).collect())
    assert [r.forecast_month for r in rows] == [date(2024, m, 1) for m in range(1, 7)]
    assert [r.pipeline_revenue for r in rows] == [50.0, 0.0, 20.0, 0.0, 0.0, 0.0]
    assert [r.new_deal_revenue for r in rows] == [10.0, 10.0, 30.0, 30.0, 30.0, 30.0]


def test_dangling_references_are_counted_and_stored(spark, sf_small):
    out = tempfile.mkdtemp(prefix="relationships-")
    report = {(r.table_name, r.column_name): r for r in relationship_checks(spark, sf_small, out).collect()}
    assert len(report) == 21
    catalog = Catalog.from_raw(spark, sf_small)
    known = {r.contact_id for r in catalog["stage_contacts"].select("contact_id").collect()}
    used = {int(c) for r in catalog["stage_calls"].select("contacts_json").collect() for c in r[0] or () if c}
    found = report["stage_calls", "contacts_json"]
    assert (found.references_count, found.orphans_count) == (len(used), len(used - known))
    stored = spark.read.parquet(f"{out}/dangling").groupBy("table_name", "column_name").count().collect()
    assert {(r[0], r[1]): r[2] for r in stored} == {k: r.orphans_count for k, r in report.items() if r.orphans_count}


def test_named_tables_are_replaced_with_what_has_landed(spark, sf_small):
    base, out = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="tables-")
    for t in RAW_TABLES:
        spark.read.schema(envelope_schema(t)).parquet(f"{sf_small}/{t}.parquet").write.mode("overwrite").parquet(f"{base}/{t}.parquet")
    with pytest.raises(ValueError, match="nonsense"):
        table_refresh(spark, base, out, ["current_contacts", "nonsense"], AS_OF)
    with pytest.raises(ValueError):
        published_table(spark, out, "current_contacts")
    names = ["stage_contacts", "current_contacts", "stage_contacts"]
    before = {r.table_name: r.row_count for r in table_refresh(spark, base, out, names, AS_OF).collect()}
    again = spark.read.parquet(f"{sf_small}/raw_contacts.parquet")
    again.write.mode("append").parquet(f"{base}/raw_contacts.parquet")
    after = {r.table_name: r.row_count for r in table_refresh(spark, base, out, names, AS_OF).collect()}
    assert after == {"stage_contacts": 2 * before["stage_contacts"], "current_contacts": before["current_contacts"]}
    assert published_table(spark.newSession(), out, "stage_contacts").count() == after["stage_contacts"]
