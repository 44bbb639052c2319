"""Hand-worked engagement activity; the engagements and contacts are made up for the tests."""

import re
import tempfile
from datetime import datetime

from conftest import write_raw

from crmpulse.plans.activity import post_sale_activity
from crmpulse.plans.catalog import Catalog

AS_OF = "2024-06-30T00:00:00Z"


def _engagement(i, at, contacts, updated="2024-01-01T00:00:00Z", owner=7, **properties):
    return {"id": str(i), "createdAt": "2024-02-02T08:00:00Z", "updatedAt": updated, "contacts": contacts,
            "properties": {"hs_timestamp": at, "hubspot_owner_id": str(owner), **properties}}


def _landed(spark):
    folder = tempfile.mkdtemp(prefix="activity-")
    first, later = "2024-06-01T00:00:00Z", "2024-06-02T00:00:00Z"
    write_raw(spark, folder, "raw_engagements", [
        (1, first, _engagement(1, "2024-01-10T00:00:00Z", ["11", "12"]), "engagements_calls"),
        # A later version moves the call to March and no longer names contact 12.
        (2, later, _engagement(1, "2024-03-10T00:00:00Z", ["11"], "2024-03-01T00:00:00Z"), "engagements_calls"),
        (3, first, _engagement(2, "2024-06-20T00:00:00Z", ["11"], hs_task_is_completed="1"), "engagements_tasks"),
        (4, first, _engagement(3, "2024-05-01T00:00:00Z", ["12"]), "engagements_meetings"),
        # The meeting's later version counts for every contact it ever had.
        (5, later, _engagement(3, "2024-05-02T00:00:00Z", ["11"], "2024-05-02T00:00:00Z"), "engagements_meetings"),
        (6, first, _engagement(4, "2024-06-29T00:00:00Z", ["12"]), "engagements_notes"),
        (7, first, _engagement(5, "2024-06-29T00:00:00Z", ["12"]), "another_stream"),
    ])
    return Catalog.from_raw(spark, folder, AS_OF)


def test_contact_activity_counts_each_engagement_once_per_contact(spark):
    got = {r.contact_id: r for r in _landed(spark)["contact_activity"].collect()}
    assert sorted(got) == ["11", "12"]
    a, b = got["11"], got["12"]
    assert (a.total_engagements, a.calls_count, a.tasks_count, a.meetings_count, a.notes_count) == (3, 1, 1, 1, 0)
    assert (a.tasks_total_for_ratio, a.tasks_completed_for_ratio, a.is_active_last_30d) == (1, 1, True)
    # Notes are timed by their creation, here in February.
    assert (b.total_engagements, b.calls_count, b.meetings_count, b.notes_count) == (3, 1, 1, 1)
    assert b.is_active_last_30d is False


def test_volume_counts_current_versions_in_their_month(spark):
    rows = _landed(spark)["activity_volume_monthly"].collect()
    got = {r.month_start.strftime("%Y-%m"): r.total_engagements for r in rows}
    assert got == {"2024-02": 1, "2024-03": 1, "2024-05": 1, "2024-06": 1}


def test_scans_skip_other_streams_and_counts_parse_no_bodies(spark):
    catalog = _landed(spark)
    plan = catalog["contact_activity"]._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert len(filters) == 3 and all("engagements_meetings" in f for f in filters)
    for name in ("activity_volume_monthly", "task_completion_monthly"):
        assert "hs_note_body" not in catalog[name]._jdf.queryExecution().analyzed().toString()


def test_post_sale_links_of_a_busy_contact_are_counted_whole(spark):
    sold = datetime(2024, 3, 1)
    links = spark.createDataFrame(
        [("CALL", str(i), "11", datetime(2024, 3, 1 + i % 20), False, 7) for i in range(500)]
        + [("TASK", "900", "11", datetime(2024, 2, 28), True, 7), ("TASK", "901", "11", datetime(2024, 3, 2), True, 7)],
        "engagement_type string, engagement_id string, contact_id string, activity_ts timestamp, completed boolean, owner_id long")
    leads = spark.createDataFrame([(11, "11", "c@x.test", "C", "o@x.test", sold)],
                                  "contact_id long, contact_pk string, email string, full_name string, owner_email string, became_customer_at timestamp")
    (row,) = post_sale_activity(links, leads).collect()
    assert (row.total_post_sale_activities, row.calls_post_sale_count, row.tasks_post_sale_completed) == (501, 500, 1)
