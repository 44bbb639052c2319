"""Engagement activity: contact links, per-contact rollups and activity KPIs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.functions.columns import count_where, first_digits, month_date, month_start, ratio, typed
from crmpulse.operators.ranking import global_row_number
from crmpulse.operators.versions import latest_by, latest_version

TYPE_COUNT = {"CALL": "calls_count", "EMAIL": "emails_count", "TASK": "tasks_count",
              "MEETING": "meetings_count", "NOTE": "notes_count"}
ACTIVE_WINDOW_DAYS = 30
#: Parts into which the links of one contact are dealt when they meet its conversion time.
CONTACT_PARTS = 8
RANKING_FLOOR = datetime(2023, 1, 1, tzinfo=timezone.utc)


def _type_counts(type_col: str = "engagement_type", names: dict[str, str] = TYPE_COUNT):
    return [count_where(F.col(type_col) == F.lit(t)).alias(names[t]) for t in TYPE_COUNT]


def activity_versions_parsed(parsed: DataFrame) -> DataFrame:
    """Engagement versions reduced to what contact activity reads, from one parse.

    ``parsed`` holds ``stream``, the payload parsed with the narrow activity
    schema as ``j``, and ``extracted_at``.  Typing follows the staging tables:
    notes are timed by their creation time, tasks are complete when the
    completion code is non-zero.
    """
    stream = F.col("stream")
    kind = (F.when(stream == "engagements_calls", "CALL").when(stream == "engagements_emails", "EMAIL")
            .when(stream == "engagements_meetings", "MEETING").when(stream == "engagements_notes", "NOTE")
            .when(stream == "engagements_tasks", "TASK"))
    rows = parsed.select(kind.alias("engagement_type"), "j", "extracted_at").where(
        F.col("engagement_type").isNotNull())
    t = F.col("engagement_type")
    activity = F.when(t == "NOTE", typed(F.col("j.createdAt"), "timestamp")).otherwise(
        typed(F.col("j.properties.hs_timestamp"), "timestamp"))
    return rows.select(
        "engagement_type",
        typed(F.col("j.id"), "bigint").cast("string").alias("engagement_id"),
        typed(F.col("j.updatedAt"), "timestamp").alias("updated_at"),
        activity.alias("activity_timestamp"),
        F.when(t == "TASK", F.coalesce(typed(F.col("j.properties.hs_task_is_completed"), "int"), F.lit(0)) != 0)
        .alias("is_completed"),
        typed(F.col("j.properties.hubspot_owner_id"), "bigint").alias("owner_id"),
        F.col("j.contacts").alias("contacts_json"),
        "extracted_at",
    )


def engagement_times(versions: DataFrame) -> DataFrame:
    """Current engagements with only the columns that reports by time and owner read."""
    return latest_version(versions, ["engagement_type", "engagement_id"], "updated_at").select(
        "engagement_type", "engagement_id", "activity_timestamp",
        F.to_date("activity_timestamp").alias("activity_date"), "owner_id", "is_completed")


def engagement_links_from_versions(others: DataFrame, meetings: DataFrame) -> DataFrame:
    """One link per (type, engagement, contact), carrying the latest activity time.

    Calls, emails, tasks and notes link every version to each contact in its
    array.  Meetings link every version to every contact the meeting was ever
    linked to (the contact arrays of all its versions); the version with the
    latest meeting time (NULL first) wins for every such contact, so it is
    chosen once per meeting and joined to the distinct contact rows instead
    of multiplying versions by contacts.  They are read twice, so they come
    apart from the versions of the ``others``, which are read once.
    """
    flat_links = others.select(
        "engagement_type", "engagement_id", F.explode("contacts_json").alias("contact_id"),
        F.col("activity_timestamp").alias("activity_ts"),
        F.coalesce("is_completed", F.lit(False)).alias("completed"), "owner_id", "extracted_at",
    )
    order = [F.col("activity_ts").isNull(), F.col("activity_ts"), F.col("extracted_at"), F.col("completed")]
    flat_best = latest_by(flat_links, ["engagement_type", "engagement_id", "contact_id"], order)

    best_meeting = latest_by(
        meetings.select("engagement_id", F.col("activity_timestamp").alias("activity_ts"), "owner_id", "extracted_at"),
        ["engagement_id"], [F.col("activity_ts").isNull(), F.col("activity_ts"), F.col("extracted_at")])
    contacts = meetings.select("engagement_id", F.explode("contacts_json").alias("_c")).select(
        "engagement_id", F.col("_c").cast("bigint").cast("string").alias("contact_id")).distinct()
    meeting_links = best_meeting.join(contacts, "engagement_id").select(
        F.lit("MEETING").alias("engagement_type"), "engagement_id", "contact_id", "activity_ts",
        F.lit(False).alias("completed"), "owner_id", "extracted_at",
    )
    return flat_best.unionByName(meeting_links).drop("extracted_at")


def contact_activity(links: DataFrame, as_of: datetime) -> DataFrame:
    since = F.lit(as_of) - F.expr(f"INTERVAL {ACTIVE_WINDOW_DAYS} DAYS")
    is_task = F.col("engagement_type") == F.lit("TASK")
    agg = links.groupBy("contact_id").agg(
        F.min("activity_ts").alias("first_engagement_at"),
        F.max("activity_ts").alias("last_engagement_at"),
        F.count(F.lit(1)).alias("total_engagements"),
        *_type_counts(),
        count_where(is_task).alias("tasks_total_for_ratio"),
        count_where(is_task & F.col("completed")).alias("tasks_completed_for_ratio"),
    )
    return agg.withColumn("is_active_last_30d", F.coalesce(F.col("last_engagement_at") >= since, F.lit(False)))


def activity_by_owner(owners: DataFrame, engagements: DataFrame) -> DataFrame:
    per_owner = engagements.groupBy(F.col("owner_id").alias("_owner")).agg(
        F.count(F.lit(1)).alias("total_engagements"), *_type_counts()
    )
    last = F.col("last_name")
    name = F.concat(
        F.coalesce(F.col("first_name"), F.lit("")),
        F.when(last.isNotNull() & (last != ""), F.concat(F.lit(" "), last)).otherwise(F.lit("")),
    )
    joined = owners.join(per_owner, owners["owner_id"] == per_owner["_owner"], "left")
    counts = ["total_engagements", *TYPE_COUNT.values()]
    return joined.select(
        "owner_id", name.alias("owner_full_name"), F.col("email").alias("owner_email"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    ).orderBy(F.col("total_engagements").desc())


def activity_volume_monthly(engagements: DataFrame, as_of: datetime | None) -> DataFrame:
    """Engagements per month by type; with ``as_of``, months after its month are dropped."""
    timed = engagements.where(F.col("activity_timestamp").isNotNull()).select(
        month_start("activity_timestamp").alias("month_start"), "engagement_type"
    )
    if as_of is not None:
        timed = timed.where(F.col("month_start") <= F.date_trunc("month", F.lit(as_of)))
    names = dict(TYPE_COUNT, TASK="tasks_created_count")
    return timed.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("total_engagements"),
        *[count_where(F.col("engagement_type") == F.lit(t)).alias(names[t]) for t in TYPE_COUNT],
    ).select("month_start", "total_engagements", "calls_count", "emails_count", "tasks_created_count",
             "meetings_count", "notes_count")


def task_completion_monthly(engagements: DataFrame, as_of: datetime) -> DataFrame:
    today = F.date_trunc("day", F.lit(as_of))
    tasks = engagements.where(
        (F.col("engagement_type") == "TASK") & F.col("activity_timestamp").isNotNull()
        & (F.col("activity_timestamp") < today)
    )
    agg = tasks.groupBy(month_start("activity_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tasks_total"),
        count_where(F.col("is_completed")).alias("tasks_completed"),
    )
    return agg.withColumn("tasks_completion_ratio", ratio("tasks_completed", "tasks_total"))


def inactive_contacts_30d(leads: DataFrame) -> DataFrame:
    active = F.coalesce(F.col("is_active_last_30d"), F.lit(False))
    return leads.select(
        "contact_pk", "contact_id", "email", "full_name",
        active.alias("is_active_last_30d"), (~active).alias("is_inactive_last_30d"),
        F.coalesce("total_engagements", F.lit(0)).cast("bigint").alias("total_engagements"),
        "first_engagement_at", "last_engagement_at",
    )


def top_active_contacts(leads: DataFrame) -> DataFrame:
    """Every contact ranked by lifetime engagements; activity ending before 2023 is ignored."""
    recent = F.coalesce(F.col("last_engagement_at") >= F.lit(RANKING_FLOOR), F.lit(False))
    counts = ["total_engagements", *TYPE_COUNT.values()]
    shaped = leads.select(
        "contact_pk", "contact_id", "email", "full_name",
        *[F.when(recent, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
          for c in counts],
        F.when(recent, F.col("first_engagement_at")).alias("first_engagement_at"),
        F.when(recent, F.col("last_engagement_at")).alias("last_engagement_at"),
        F.when(recent, F.coalesce("is_active_last_30d", F.lit(False))).otherwise(F.lit(False))
        .alias("is_active_last_30d"),
    )
    return global_row_number(
        shaped, [F.col("total_engagements").desc(), F.col("contact_id").asc()], "activity_rank"
    )


def owner_daily_activity(engagements: DataFrame) -> DataFrame:
    is_task = F.col("engagement_type") == "TASK"
    agg = engagements.groupBy("owner_id", "owner_email", "activity_date").agg(
        F.count(F.lit(1)).alias("total_activities"),
        *_type_counts(),
        count_where(is_task).alias("tasks_total"),
        count_where(is_task & F.col("is_completed")).alias("tasks_completed"),
    )
    return agg.withColumn("tasks_completion_ratio", ratio("tasks_completed", "tasks_total"))


POST_SALE_COUNTS = {"CALL": "calls_post_sale_count", "EMAIL": "emails_post_sale_count",
                    "TASK": "tasks_post_sale_count", "MEETING": "meetings_post_sale_count",
                    "NOTE": "notes_post_sale_count"}


def post_sale_activity(links: DataFrame, leads: DataFrame) -> DataFrame:
    """Links at or after the contact's conversion, per engagement owner, contact and month."""
    customers = leads.where(F.col("became_customer_at").isNotNull()).select(
        F.col("contact_id").cast("string").alias("_cid"), "contact_pk",
        F.col("email").alias("contact_email"), F.col("full_name").alias("contact_full_name"),
        F.col("owner_email"), "became_customer_at",
    )
    # A busy contact's links are spread over several keys; the counts below bring them together.
    links = links.withColumn("_part", F.pmod(F.hash("engagement_id"), F.lit(CONTACT_PARTS)))
    customers = customers.withColumn("_customer_part", F.explode(F.array(*[F.lit(i) for i in range(CONTACT_PARTS)])))
    joined = links.join(
        customers,
        (links["contact_id"] == customers["_cid"]) & (links["_part"] == customers["_customer_part"])
        & (links["activity_ts"] >= customers["became_customer_at"]),
    )
    is_task = F.col("engagement_type") == "TASK"
    agg = joined.groupBy(
        "owner_id", "owner_email", "contact_pk", "contact_id", "contact_email", "contact_full_name",
        month_start("activity_ts").alias("activity_month"), "became_customer_at",
    ).agg(
        F.count(F.lit(1)).alias("total_post_sale_activities"),
        *_type_counts(names=POST_SALE_COUNTS),
        count_where(is_task).alias("tasks_post_sale_total"),
        count_where(is_task & F.col("completed")).alias("tasks_post_sale_completed"),
    )
    return agg.withColumn("tasks_post_sale_completion_ratio",
                          ratio("tasks_post_sale_completed", "tasks_post_sale_total"))


def post_sale_activity_by_owner(post_sale: DataFrame, owners: DataFrame) -> DataFrame:
    sums = ["total_post_sale_activities", *POST_SALE_COUNTS.values(), "tasks_post_sale_total",
            "tasks_post_sale_completed"]
    agg = post_sale.groupBy("owner_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
    o = owners.select(F.col("owner_id").alias("_o"), F.col("email").alias("owner_email"),
                      F.col("first_name").alias("owner_first_name"), F.col("last_name").alias("owner_last_name"))
    joined = agg.join(o, agg["owner_id"] == o["_o"], "left")
    return joined.select(
        "owner_id", "owner_email", "owner_first_name", "owner_last_name", *sums,
        ratio("tasks_post_sale_completed", "tasks_post_sale_total").alias("tasks_post_sale_completion_ratio"),
    )


#: Kinds of activity that name their contacts and companies themselves, by stream of the export.
SINGLE_KINDS = {"engagements_calls": "call", "engagements_emails": "email", "engagements_tasks": "task"}


def timed_activities(calls: DataFrame, emails: DataFrame, tasks: DataFrame) -> DataFrame:
    """All staged call, email and task versions with the columns that links read."""
    parts = [df.select(F.lit(kind).alias("activity_type"), F.col(f"{kind}_id").alias("activity_id"),
                       F.col(f"{kind}_timestamp").alias("activity_ts"), "owner_id", "contacts_json", "companies_json",
                       "created_at_raw", "updated_at_raw", "extracted_at")
             for kind, df in (("call", calls), ("email", emails), ("task", tasks))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def timed_activities_parsed(parsed: DataFrame) -> DataFrame:
    """The same columns for every stream of the export, from one parse of the fields that links read."""
    kinds = F.create_map(*[F.lit(x) for pair in SINGLE_KINDS.items() for x in pair])
    return parsed.select(
        F.try_element_at(kinds, "stream").alias("activity_type"), typed("j.id", "bigint").alias("activity_id"),
        typed("j.properties.hs_timestamp", "timestamp").alias("activity_ts"),
        typed("j.properties.hubspot_owner_id", "bigint").alias("owner_id"),
        F.col("j.contacts").alias("contacts_json"), F.col("j.companies").alias("companies_json"),
        typed("j.createdAt", "timestamp").alias("created_at_raw"), typed("j.updatedAt", "timestamp").alias("updated_at_raw"),
        "extracted_at")


def activity_links(singles: DataFrame, meetings: DataFrame, meeting_contacts: DataFrame, meeting_companies: DataFrame) -> DataFrame:
    """Every timed activity version with one contact and company (no notes).

    Calls, emails and tasks (``singles``) take the first id of their arrays.  Meetings are
    expanded to every pair of bridged contact and company rows of the meeting
    (all versions), as the report defines; the fan-out is an equi-join on
    the meeting id, never a Cartesian product of whole tables.
    """
    single_rows = singles.where("activity_ts IS NOT NULL").select(
        "activity_id", "activity_type", "activity_ts", "owner_id",
        first_digits(F.to_json("contacts_json")).cast("bigint").alias("contact_id"),
        first_digits(F.to_json("companies_json")).cast("bigint").alias("company_id"),
        "created_at_raw", "updated_at_raw", "extracted_at")
    m = meetings.where("activity_ts IS NOT NULL").select(
        "activity_id", F.lit("meeting").alias("activity_type"), "activity_ts", "owner_id",
        "created_at_raw", "updated_at_raw", "extracted_at")
    mc = meeting_contacts.select(F.col("meeting_id").alias("activity_id"), "contact_id")
    mco = meeting_companies.select(F.col("meeting_id").alias("activity_id"), "company_id")
    rows = single_rows.unionByName(m.join(mc, "activity_id", "left").join(mco, "activity_id", "left"))
    return rows.select(
        "activity_id", "activity_type", "activity_ts", month_date("activity_ts").alias("activity_month"),
        "owner_id", "contact_id", "company_id", F.lit(None).cast("bigint").alias("deal_id"),
        F.col("created_at_raw").alias("created_at"), F.col("updated_at_raw").alias("updated_at"),
        "extracted_at",
    )


def last_activity_by_contact(singles: DataFrame, meetings: DataFrame, meeting_contacts: DataFrame) -> DataFrame:
    """Greatest activity time per contact over the rows of :func:`activity_links`.

    Computed without the meeting contact-by-company fan-out: a meeting's
    contribution to a contact is its latest timed version.
    """
    single_rows = singles.where("activity_ts IS NOT NULL").select(
        first_digits(F.to_json("contacts_json")).cast("bigint").alias("contact_id"), "activity_ts")
    per_meeting = meetings.where("activity_ts IS NOT NULL").groupBy(F.col("activity_id").alias("meeting_id")).agg(
        F.max("activity_ts").alias("activity_ts"))
    mc = meeting_contacts.select("meeting_id", "contact_id").distinct()
    rows = single_rows.unionByName(per_meeting.join(mc, "meeting_id").select("contact_id", "activity_ts"))
    return rows.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.max("activity_ts").alias("last_activity_at"))


def contact_last_activity(stage_contacts: DataFrame, last_activity: DataFrame) -> DataFrame:
    la = last_activity.withColumnRenamed("contact_id", "_cid")
    joined = stage_contacts.join(la, stage_contacts["contact_id"] == la["_cid"], "left")
    return joined.select(
        "contact_id", F.col("created_at").alias("contact_created_at"), "lifecycle_stage", "owner_id",
        "last_activity_at",
    )
