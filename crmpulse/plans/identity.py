"""Likely-duplicate contacts: connected components over shared email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.operators.components import connected_components


def contact_identity_groups(stage_contacts: DataFrame) -> DataFrame:
    """Group contacts transitively linked by sharing a lower-cased email in any version.

    Every contact is linked to the smallest contact of each of its addresses,
    so a widely shared address gives one link per contact, never all pairs.
    The links' connected components are the groups, through any number of
    steps.  Sizes come from an aggregation that is partly done before its
    shuffle, so no group is held in one task.
    """
    known = stage_contacts.where(F.col("contact_id").isNotNull())
    nodes = known.select("contact_id").distinct()
    emails = known.where(F.col("email").isNotNull()).select("contact_id", F.lower("email").alias("email_key")).distinct()
    first = emails.groupBy("email_key").agg(F.min("contact_id").alias("first_id"))
    groups = connected_components(emails.join(first, "email_key").select("contact_id", "first_id"))
    labels = nodes.join(groups, nodes["contact_id"] == groups["node"], "left").select(
        "contact_id", F.coalesce("component", "contact_id").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("contact_id", "group_id", "group_size")
