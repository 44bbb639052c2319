"""Data quality: declared key checks on staged tables and raw intake validation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmpulse.session import WorkTables
from crmpulse.sources import payloads as P
from crmpulse.sources.raw import RAW_TABLES, STREAMED_TABLES, RawTables

# The declared key checks: (staged table, column, check).
_ID_COLUMNS = [
    ("stage_deals", "deal_id"), ("stage_products", "product_id"), ("stage_forms", "form_id"),
    ("stage_form_submissions", "conversion_id"), ("stage_meetings", "meeting_id"),
    ("stage_notes", "note_id"), ("stage_tasks", "task_id"), ("stage_tickets", "ticket_id"),
    ("stage_goals", "goal_id"), ("stage_owners", "owner_id"), ("stage_contacts", "contact_id"),
    ("stage_companies", "company_id"),
]
_NOT_NULL_ONLY = [
    ("stage_owners_archived", "owner_id"), ("stage_owners_all", "owner_id"),
    ("stage_form_submissions", "form_id"),
    ("stage_deal_line_items", "deal_id"), ("stage_deal_line_items", "line_item_id"),
    ("stage_meeting_contacts", "meeting_id"), ("stage_meeting_contacts", "contact_id"),
    ("stage_meeting_companies", "meeting_id"), ("stage_meeting_companies", "company_id"),
    ("stage_note_tickets", "note_id"), ("stage_note_tickets", "ticket_id"),
    ("stage_ticket_contacts", "ticket_id"), ("stage_ticket_contacts", "contact_id"),
    ("stage_ticket_stages", "pipeline_id"), ("stage_ticket_stages", "stage_id"),
]
KEY_CHECKS: list[tuple[str, str, str]] = (
    [(t, c, "not_null") for t, c in _ID_COLUMNS]
    + [(t, c, "unique") for t, c in _ID_COLUMNS]
    + [(t, c, "not_null") for t, c in _NOT_NULL_ONLY]
)


def failing_rows(df: DataFrame, column: str, check: str) -> DataFrame:
    """Failures of one check: NULL rows for not_null, (value, count) of repeats for unique."""
    if check == "not_null":
        return df.where(F.col(column).isNull())
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    return repeated.where(F.col("n_records") > 1)


def key_checks(get: Callable[[str], DataFrame], failures_dir: str | None = None) -> DataFrame:
    """Run every declared key check and report one row per check.

    ``get`` returns a staged table by name.  Each check is evaluated on its
    own, so one failing check never stops the others.  With
    ``failures_dir``, the failing rows of each check are written as a side
    table ``<failures_dir>/<table>__<column>__<check>``.
    """
    reports = []
    columns: dict[str, list[str]] = {}
    for table, column, _ in KEY_CHECKS:
        if column not in columns.setdefault(table, []):
            columns[table].append(column)
    inputs, work = {}, None
    for table, names in columns.items():
        # Several checks read each table: its key columns, and nothing else, are written once.
        keys = get(table).select(*names)
        work = work or WorkTables(keys.sparkSession, "checked-keys")
        inputs[table] = work.write(keys)
    for table, column, check in KEY_CHECKS:
        failing = failing_rows(inputs[table], column, check)
        if failures_dir:
            failing.write.mode("overwrite").parquet(f"{failures_dir}/{table}__{column}__{check}")
            failing = failing.sparkSession.read.parquet(f"{failures_dir}/{table}__{column}__{check}")
        reports.append(failing.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"), "failures", (F.col("failures") == 0).alias("passed"),
        ))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    if failures_dir:
        # Side tables are written; the report reads them, so the inputs can go.
        out = _materialize(out, f"{failures_dir}/_report")
        for df in inputs.values():
            work.delete(df)
    return out


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------ raw intake

# Typed payload fields per raw table and stream: (JSON path, type).  Text
# fields are not listed: any text is valid for them.
_ENGAGEMENT_COMMON = [("id", "bigint"), ("createdAt", "timestamp"), ("updatedAt", "timestamp"),
                      ("properties.hubspot_owner_id", "bigint")]
_OWNER_FIELDS = [("id", "bigint"), ("archived", "boolean"), ("createdAt", "timestamp"),
                 ("updatedAt", "timestamp"), ("userIdIncludingInactive", "bigint")]

TYPED_FIELDS: dict[tuple[str, str | None], list[tuple[str, str]]] = {
    ("raw_contacts", None): [
        ("id", "bigint"), ("createdAt", "timestamp"), ("updatedAt", "timestamp"),
        ("properties.hubspot_owner_id", "bigint"), ("properties.createdate", "timestamp"),
        ("properties.hs_lastmodifieddate", "timestamp"),
        ("properties.hs_lifecyclestage_lead_date", "timestamp"),
        ("properties.hs_lifecyclestage_opportunity_date", "timestamp"),
        ("properties.hs_lifecyclestage_customer_date", "timestamp"),
        ("properties.hs_analytics_num_page_views", "int"), ("properties.hs_analytics_num_visits", "int"),
        ("properties.hs_analytics_first_timestamp", "timestamp"),
        ("properties.hs_analytics_last_timestamp", "timestamp"),
    ],
    ("raw_companies", None): [
        ("id", "bigint"), ("createdAt", "timestamp"), ("updatedAt", "timestamp"),
        ("properties.createdate", "timestamp"), ("properties.hs_lastmodifieddate", "timestamp"),
    ],
    ("raw_deals", None): [
        ("id", "bigint"), ("createdAt", "timestamp"), ("updatedAt", "timestamp"),
        ("properties.hubspot_owner_id", "bigint"), ("properties.hs_primary_associated_company", "bigint"),
        *[(f"properties.{m}", "decimal(20,6)") for m in
          ("hs_acv", "hs_tcv", "amount_in_home_currency", "hs_closed_amount", "hs_closed_amount_in_home_currency")],
        ("properties.hs_is_closed", "boolean"), ("properties.hs_is_closed_won", "boolean"),
        ("properties.hs_is_closed_lost", "boolean"), ("properties.hs_deal_stage_probability", "double"),
        ("properties.hs_deal_stage_probability_shadow", "double"),
        ("properties.hs_analytics_latest_source_timestamp", "timestamp"),
        ("properties.createdate", "timestamp"), ("properties.closedate", "timestamp"),
        ("properties.hs_lastmodifieddate", "timestamp"), ("properties.hubspot_owner_assigneddate", "timestamp"),
    ],
    ("raw_engagements", "engagements_calls"): [
        *_ENGAGEMENT_COMMON, ("properties.hs_timestamp", "timestamp"), ("properties.hs_call_duration", "int"),
    ],
    ("raw_engagements", "engagements_emails"): [*_ENGAGEMENT_COMMON, ("properties.hs_timestamp", "timestamp")],
    ("raw_engagements", "engagements_meetings"): [
        *_ENGAGEMENT_COMMON, ("properties.hs_timestamp", "timestamp"),
        ("properties.hs_meeting_start_time", "timestamp"), ("properties.hs_meeting_end_time", "timestamp"),
    ],
    ("raw_engagements", "engagements_notes"): list(_ENGAGEMENT_COMMON),
    ("raw_engagements", "engagements_tasks"): [
        *_ENGAGEMENT_COMMON, ("properties.hs_timestamp", "timestamp"),
        ("properties.hs_task_is_completed", "int"), ("properties.hs_task_is_overdue", "boolean"),
        ("properties.hs_task_missed_due_date", "boolean"),
        ("properties.hs_task_last_sales_activity_timestamp", "timestamp"),
    ],
    ("raw_tickets", None): [
        ("id", "bigint"), ("createdAt", "timestamp"), ("updatedAt", "timestamp"),
        ("properties.createdate", "timestamp"), ("properties.hs_lastmodifieddate", "timestamp"),
        ("properties.closed_date", "timestamp"), ("properties.time_to_close", "bigint"),
        ("properties.created_by", "bigint"), ("properties.hs_primary_company_id", "bigint"),
        ("properties.hs_last_closed_date", "timestamp"),
    ],
    ("raw_form_submissions", None): [("submittedAt", "bigint"), ("updatedAt", "bigint")],
    ("raw_forms", None): [("createdAt", "timestamp"), ("updatedAt", "timestamp"),
                          ("configuration.notifyContactOwner", "boolean")],
    ("raw_goals", None): [
        ("id", "bigint"), ("createdAt", "timestamp"), ("updatedAt", "timestamp"),
        ("properties.hs_start_datetime", "timestamp"), ("properties.hs_end_datetime", "timestamp"),
        ("properties.hs_assignee_user_id", "bigint"), ("properties.hubspot_owner_id", "bigint"),
        ("properties.hs_target_amount", "decimal(20,6)"),
        ("properties.hs_target_amount_in_home_currency", "decimal(20,6)"),
        ("properties.hs_kpi_value", "decimal(20,6)"), ("properties.hs_kpi_progress_percent", "double"),
    ],
    ("raw_owners", "owners"): [*_OWNER_FIELDS, ("userId", "bigint")],
    ("raw_owners", "owners_archived"): list(_OWNER_FIELDS),
    ("raw_products", None): [
        ("id", "bigint"), ("createdAt", "timestamp"), ("updatedAt", "timestamp"),
        ("properties.price", "decimal(20,6)"), ("properties.hs_price_eur", "decimal(20,6)"),
        ("properties.createdate", "timestamp"), ("properties.hs_lastmodifieddate", "timestamp"),
    ],
    ("raw_pipelines", "deal_pipelines"): [],
    ("raw_pipelines", "ticket_pipelines"): [],
}

# Association arrays whose elements are cast to bigint at staging.
TYPED_ARRAYS: dict[tuple[str, str | None], list[str]] = {
    ("raw_engagements", "engagements_meetings"): ["contacts", "companies"],
    ("raw_engagements", "engagements_notes"): ["tickets"],
    ("raw_tickets", None): ["contacts"],
}


def _field(j: Column, path: str) -> Column:
    out = j
    for part in path.split("."):
        out = out[part]
    return out


def _fails_cast(value: Column, dtype: str) -> Column:
    """Non-blank text that the strict cast would reject."""
    text = F.nullif(value, F.lit(""))
    return text.isNotNull() & text.try_cast(dtype).isNull()


def _bad_value(j: Column, table: str, stream: str | None) -> Column:
    checks = [_fails_cast(_field(j, path), dtype) for path, dtype in TYPED_FIELDS.get((table, stream), [])]
    for arr in TYPED_ARRAYS.get((table, stream), []):
        checks.append(F.exists(j[arr], lambda x: x.isNotNull() & x.try_cast("bigint").isNull()))
    if table == "raw_deals":
        # Line items are cast after dropping null, empty and lone-quote elements and stripping quotes.
        checks.append(F.exists(j["line_items"], lambda x: x.isNotNull() & (x != "") & (x != '"')
                               & F.replace(x, F.lit('"'), F.lit("")).try_cast("bigint").isNull()))
    if table == "raw_pipelines":
        checks.append(F.exists(j["stages"], lambda s: _fails_cast(s["displayOrder"], "int")
                               | _fails_cast(s["metadata"]["isClosed"], "boolean")
                               | (F.lit(stream == "deal_pipelines") & _fails_cast(s["metadata"]["probability"], "double"))))
    out = F.lit(False)
    for c in checks:
        out = out | F.coalesce(c, F.lit(False))
    return out


def classify_raw(raw_rows: DataFrame, table: str) -> DataFrame:
    """Tag each landed row with the first failure reason, or NULL when clean.

    Reasons, in order: ``bad_payload`` (not one JSON object), ``missing_id``
    (no non-blank record id), ``bad_value`` (a typed field holds non-blank
    text its strict cast rejects, or a field has another shape than staging
    reads, such as text in place of an array).
    """
    id_key = P.RECORD_ID.get(table, "id")
    schema = T.StructType([*P.PAYLOAD_SCHEMAS[table].fields, T.StructField("_unreadable", T.StringType())])
    # A column of its own: inside the conditions below, the payload would be parsed again for every field.
    raw_rows = raw_rows.withColumn("_parsed", F.from_json(F.col("payload"), schema, {"columnNameOfCorruptRecord": "_unreadable"}))
    j = F.col("_parsed")
    stream = F.col("stream") if table in STREAMED_TABLES else F.lit(None).cast("string")
    # json_object_keys reads the first object only; as the single element of an array, nothing can follow it.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    readable = F.json_object_keys(F.col("payload")).isNotNull() & F.coalesce(alone, F.lit(False))
    bad_value = F.lit(False)
    streams = sorted({s for (t, s) in TYPED_FIELDS if t == table}, key=lambda s: s or "")
    for s in streams:
        cond = _bad_value(j, table, s)
        bad_value = F.when(stream == F.lit(s), cond).otherwise(bad_value) if s else cond
    reason = (F.when(~readable, F.lit("bad_payload"))
              .when(F.coalesce(F.nullif(j[id_key], F.lit("")), F.lit(None)).isNull(), F.lit("missing_id"))
              .when(bad_value | j["_unreadable"].isNotNull(), F.lit("bad_value")))
    return raw_rows.withColumns({"stream": stream, "reason": reason}).drop("_parsed")


def raw_intake_check(spark: SparkSession, raw: RawTables, quarantine_dir: str | None = None,
                     clean_dir: str | None = None, tables=RAW_TABLES) -> DataFrame:
    """Count landed rows, repeats and failures per raw table and stream.

    With ``quarantine_dir`` the failing rows are written with their table,
    raw id and reason; with ``clean_dir`` the clean rows are passed on
    unchanged, one folder per raw table.
    """
    reports, work = [], WorkTables(spark, "intake")
    for table in tables:
        # Payloads are parsed once; all outputs and counts read the tagged rows.
        tagged = work.write(classify_raw(raw.table(table), table))
        if quarantine_dir:
            tagged.where(F.col("reason").isNotNull()).select(
                F.lit(table).alias("table_name"), "raw_id", "reason", "stream", "extracted_at", "payload",
            ).write.mode("overwrite").parquet(f"{quarantine_dir}/{table}")
        if clean_dir:
            cols = ["raw_id", "stream", "extracted_at", "payload"] if table in STREAMED_TABLES else \
                ["raw_id", "extracted_at", "payload"]
            tagged.where(F.col("reason").isNull()).select(*cols).write.mode("overwrite").parquet(
                f"{clean_dir}/{table}.parquet")
        reason = F.col("reason")
        reports.append(tagged.groupBy("stream").agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_distinct("raw_id").alias("distinct_raw_ids"),
            F.count_if(reason == "bad_payload").alias("bad_payloads"),
            F.count_if(reason == "missing_id").alias("missing_ids"),
            F.count_if(reason == "bad_value").alias("bad_values"),
        ).select(
            F.lit(table).alias("table_name"), "stream", "rows_read", "distinct_raw_ids",
            (F.col("rows_read") - F.col("distinct_raw_ids")).alias("repeated_landings"),
            "bad_payloads", "missing_ids", "bad_values",
        ))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
