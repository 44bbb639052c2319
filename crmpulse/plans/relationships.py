"""Whether the ids by which staged records refer to each other exist."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmpulse.functions.columns import blank_to_null, typed

#: Table, columns that refer to a parent (the last one names the reference), parent table and its id columns.
REFERENCES = (
    *[(f"stage_{t}", ("owner_id",), "stage_owners_all", ("owner_id",))
      for t in ("contacts", "deals", "goals", "calls", "emails", "meetings", "notes", "tasks")],
    *[(f"stage_{t}", ("contacts_json",), "stage_contacts", ("contact_id",)) for t in ("calls", "emails", "notes", "tasks")],
    ("stage_meeting_contacts", ("contact_id",), "stage_contacts", ("contact_id",)),
    ("stage_ticket_contacts", ("contact_id",), "stage_contacts", ("contact_id",)),
    ("stage_contacts", ("companies_json",), "stage_companies", ("company_id",)),
    ("stage_deals", ("primary_company_id",), "stage_companies", ("company_id",)),
    ("stage_meeting_companies", ("company_id",), "stage_companies", ("company_id",)),
    ("stage_note_tickets", ("ticket_id",), "stage_tickets", ("ticket_id",)),
    ("stage_form_submissions", ("form_id",), "stage_forms", ("form_id",)),
    ("stage_deals", ("pipeline_id", "deal_stage_id"), "stage_deal_stages", ("pipeline_id", "stage_id")),
    ("stage_tickets", ("pipeline_id", "pipeline_stage_id"), "stage_ticket_stages", ("pipeline_id", "stage_id")),
)


def _text(c: str) -> Column:
    return blank_to_null(F.col(c).cast("string"))


def _ids(columns: tuple[str, ...]) -> Column:
    """A row's references as an array of text arrays; numbers in arrays are brought to one form."""
    if columns[0].endswith("_json"):
        return F.transform(columns[0], lambda c: F.array(typed(c, "bigint").cast("string")))
    return F.array(F.array(*map(_text, columns)))


def relationship_checks(get: Callable[[str], DataFrame], write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Distinct references and dangling ones of every declared relationship, over all staged versions.

    ``get`` returns a staged table by name; ``write`` stores a table under a
    name and reads it back.  The dangling ids are stored as ``dangling``.
    NULL or blank ids, or parts of ids, refer to nothing.  Each child table is
    read once for all its references, and all are matched in one join.
    """
    spark = get(REFERENCES[0][0]).sparkSession
    names = "table_name string, column_name string, parent_table string"
    declared = spark.createDataFrame([(table, columns[-1], parent) for table, columns, parent, _ in REFERENCES], names)

    def found(table: str) -> DataFrame:
        own = [r for r in REFERENCES if r[0] == table]
        refs = F.array(*[F.struct(F.lit(columns[-1]).alias("column_name"), F.lit(parent).alias("parent_table"), _ids(columns).alias("ids"))
                         for _, columns, parent, _ in own])
        return get(table).select(F.lit(table).alias("table_name"), F.inline(refs)).select(
            "table_name", "column_name", "parent_table", F.explode("ids").alias("id"))

    def stacked(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out.where(~F.exists("id", lambda part: part.isNull())).distinct()

    references = stacked([found(table) for table in dict.fromkeys(r[0] for r in REFERENCES)])
    parents = stacked([get(parent).select(F.lit(parent).alias("parent_table"), F.array(*map(_text, columns)).alias("id"))
                       for parent, columns in dict.fromkeys((r[2], r[3]) for r in REFERENCES)])
    checked = write(references.join(parents.withColumn("_known", F.lit(True)), ["parent_table", "id"], "left")
                    .select("table_name", "column_name", "parent_table", "id", F.col("_known").isNull().alias("dangling")), "references")
    write(checked.where("dangling").drop("dangling"), "dangling")
    counts = checked.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("references_count"), F.count_if("dangling").alias("orphans_count"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return declared.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "parent_table", zero("references_count"), zero("orphans_count"),
        (F.coalesce("orphans_count", F.lit(0)) == 0).alias("passed"))
