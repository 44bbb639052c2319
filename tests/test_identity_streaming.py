"""Identity groups against union-find, and streaming upkeep against the batch result.

Contact records below are made up for the tests.
"""

import tempfile

from conftest import raw_frame

from crmpulse.plans.catalog import Catalog
from crmpulse.operators.versions import latest_version
from crmpulse.plans.identity import contact_identity_groups
from crmpulse.session import WorkTables
from crmpulse.streaming.changes import ChangeTable
from crmpulse.streaming.current_state import contacts_current_stream, deals_current_stream
from crmpulse.streaming.engagements import engagement_volume_stream


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_identity_groups_match_union_find(spark):
    rows = [(1, "A@x.test"), (2, "a@x.test"), (2, "b@x.test"), (3, "B@X.TEST"), (4, None), (5, " a@x.test"),
            (6, "c@x.test"), (7, "d@x.test"), (7, "c@x.test"), (8, "e@x.test"), (9, "e@x.test"), (9, "d@x.test")]
    df = spark.createDataFrame(rows, "contact_id long, email string")
    got = {r.contact_id: (r.group_id, r.group_size) for r in contact_identity_groups(df).collect()}
    by_email = {}
    for cid, email in rows:
        if email is not None:
            by_email.setdefault(email.lower(), []).append(cid)
    pairs = [(ids[0], i) for ids in by_email.values() for i in ids[1:]]
    roots = _union_find(pairs, {c for c, _ in rows})
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    assert got == {c: (roots[c], sizes[roots[c]]) for c in roots}
    assert got[3] == (1, 3) and got[9] == (6, 4) and got[4] == (4, 1)


def test_long_chain_and_widely_shared_address_form_whole_groups(spark, monkeypatch):
    chain = [(i, f"chain{j}@x.test") for i in range(300) for j in (i, i + 1)]
    hub = [(i, "office@x.test") for i in range(1000, 4000)]
    df = spark.createDataFrame(chain[::-1] + hub, "contact_id long, email string")
    rounds = []
    write = WorkTables.write
    monkeypatch.setattr(WorkTables, "write", lambda *args, **kwargs: rounds.append(1) or write(*args, **kwargs))
    got = contact_identity_groups(df).groupBy("group_id", "group_size").count().collect()
    assert sorted(map(tuple, got)) == [(0, 300, 300), (1000, 3000, 3000)]
    assert len(rounds) < 25


def _contact(cid, updated, stage):
    return {"id": str(cid), "updatedAt": updated, "properties": {"lifecyclestage": stage, "email": f"c{cid}@x.test"}}


def test_contact_stream_keeps_newest_version_across_batches_and_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    folder = f"{landing}/raw_contacts.parquet"
    batches = [
        [(1, "2024-01-01T00:00:00Z", _contact(1, "2024-01-02T00:00:00Z", "lead")),
         (2, "2024-01-01T00:00:00Z", _contact(2, None, "subscriber"))],
        [(3, "2024-01-03T00:00:00Z", _contact(1, "2024-01-05T00:00:00Z", "customer")),
         (3, "2024-01-03T00:00:00Z", _contact(1, "2024-01-05T00:00:00Z", "customer"))],
        [(4, "2024-01-04T00:00:00Z", _contact(1, "2024-01-03T00:00:00Z", "opportunity")),
         (5, "2024-01-04T00:00:00Z", _contact(2, "2024-01-09T00:00:00Z", "lead"))],
    ]
    for rows in batches[:2]:
        raw_frame(spark, "raw_contacts", rows).coalesce(1).write.mode("append").parquet(folder)
    first = {r.contact_id: r.lifecycle_stage for r in contacts_current_stream(spark, landing, work).collect()}
    assert first == {1: "customer", 2: "subscriber"}
    raw_frame(spark, "raw_contacts", batches[2]).coalesce(1).write.mode("append").parquet(folder)
    after = contacts_current_stream(spark, landing, work)
    batch = latest_version(Catalog.from_raw(spark, landing).table("stage_contacts"), "contact_id", "updated_at")
    got = {r.contact_id: r.lifecycle_stage for r in after.collect()}
    assert got == {1: "customer", 2: "subscriber"}
    assert got == {r.contact_id: r.lifecycle_stage for r in batch.collect()}


def _land(spark, landing, table, rows):
    raw_frame(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{landing}/{table}.parquet")


def test_deal_stream_writes_only_changed_deals_in_each_of_three_batches(spark):
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    deal = lambda i, updated, name: {"id": str(i), "updatedAt": updated, "properties": {"dealname": name}}
    batches = [
        [(i, "2024-01-01T00:00:00Z", deal(i, "2024-01-02T00:00:00Z", f"deal {i}")) for i in range(1, 6)],
        [(7, "2024-01-03T00:00:00Z", deal(2, "2024-01-04T00:00:00Z", "renamed")), (8, "2024-01-03T00:00:00Z", deal(9, None, "new"))],
        [(9, "2024-01-04T00:00:00Z", deal(2, "2024-01-03T00:00:00Z", "late and older")), (10, "2024-01-04T00:00:00Z", deal(3, "2024-01-09T00:00:00Z", "third"))],
    ]
    # Every call is a restart from the checkpoint of the last.
    for rows in batches:
        _land(spark, landing, "raw_deals", rows)
        got = deals_current_stream(spark, landing, work)
    assert {r.deal_id: r.deal_name for r in got.collect()} == {1: "deal 1", 2: "renamed", 3: "third", 4: "deal 4", 5: "deal 5", 9: "new"}
    changes = spark.read.parquet(f"{work}/table/changes").select("v", "deal_id").collect()
    written = [{r.deal_id for r in changes if r.v == v} for v in sorted({r.v for r in changes})]
    assert written[:2] == [{1, 2, 3, 4, 5}, {2, 9}] and written[2] <= {2, 3}
    batch = latest_version(Catalog.from_raw(spark, landing).table("stage_deals"), "deal_id", "updated_at_raw").select(*got.columns)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_engagement_volume_moves_between_months_over_three_batches(spark):
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")

    def call(i, updated, month):
        return {"id": str(i), "updatedAt": f"2024-01-{updated:02}T00:00:00Z", "properties": {"hs_timestamp": f"2024-{month:02}-10T00:00:00Z"}}

    seen = []
    for n, rows in enumerate([[call(1, 2, 1), call(2, 2, 1)], [call(1, 5, 3), call(3, 5, 3)], [call(1, 3, 2), call(2, 9, 3)]]):
        _land(spark, landing, "raw_engagements", [(10 * n + i, f"2024-02-0{n + 1}T00:00:00Z", row, "engagements_calls") for i, row in enumerate(rows)])
        seen.append({r.month_start.month: r.calls_count for r in engagement_volume_stream(spark, landing, work).collect()})
    assert seen == [{1: 2}, {1: 1, 3: 2}, {3: 3}]


def test_change_table_merges_replays_and_null_keys(spark):
    table = ChangeTable(spark, tempfile.mkdtemp(prefix="changes-"), ["k"], "k int, value string", merge_after=3)
    assert table.read().count() == 0
    expected = {}
    for n in range(8):
        rows = [(n % 3, f"{n}"), (None, f"none {n}"), (100 + n, "once")]
        for _ in range(1 + n % 2):
            table.write(spark.createDataFrame(rows, "k int, value string"), n)
        assert {r.k: r.value for r in table.read(before=n).collect()} == expected
        expected |= dict(rows)
        got = table.read().collect()
        assert {r.k: r.value for r in got} == expected and len(got) == len(expected)
