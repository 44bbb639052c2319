"""Marketing: the lead table, lead and conversion KPIs and form performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmpulse.functions.columns import count_where, month_date, month_start, ratio, year_date, year_start
from crmpulse.operators.series import with_prior_period

ACTIVITY_COLUMNS = [
    "first_engagement_at", "last_engagement_at", "total_engagements", "calls_count", "emails_count",
    "tasks_count", "meetings_count", "notes_count", "tasks_total_for_ratio", "tasks_completed_for_ratio",
    "is_active_last_30d",
]

# Lifecycle stages at or beyond "lead", exactly as the CRM spells them.
LEAD_OR_LATER_STAGES = ["lead", "marketingqualifiedlead", "salesqualifiedlead", "opportunity", "customer"]


def marketing_leads(contacts: DataFrame, activity: DataFrame) -> DataFrame:
    """Current contacts with lifecycle flags and (NULL-kept) engagement activity."""
    act = activity.withColumnRenamed("contact_id", "_cid")
    joined = contacts.join(act, contacts["contact_id"].cast("string") == act["_cid"], "left")
    return joined.select(
        "contact_pk", "contact_id", "email", "first_name", "last_name", "full_name", "country",
        "owner_id", "owner_email", "owner_first_name", "owner_last_name", "owner_is_archived",
        "lifecycle_stage", "lead_status", "is_marketable",
        "created_at", F.to_date("created_at").alias("created_date"),
        "became_lead_at", F.to_date("became_lead_at").alias("became_lead_date"),
        "became_opportunity_at", F.to_date("became_opportunity_at").alias("became_opportunity_date"),
        "became_customer_at", F.to_date("became_customer_at").alias("became_customer_date"),
        F.col("became_lead_at").isNotNull().alias("is_lead"),
        F.col("became_customer_at").isNotNull().alias("is_customer"),
        "analytics_source", "analytics_first_url", "analytics_first_referrer", "num_page_views",
        "num_visits", "first_analytics_at", "last_analytics_at", "first_touch_campaign",
        "last_touch_campaign", *ACTIVITY_COLUMNS, "extracted_at",
    )


def lead_win_rate_by_owner(leads: DataFrame) -> DataFrame:
    """Leads, converted leads and win rate per contact owner, best first."""
    agg = leads.where(F.col("is_lead")).groupBy("owner_id", "owner_email").agg(
        F.count(F.lit(1)).alias("total_leads"),
        count_where(F.col("is_customer")).alias("converted_leads"),
    )
    out = agg.withColumn("win_rate", ratio("converted_leads", "total_leads"))
    return out.orderBy(F.col("win_rate").desc_nulls_first())


def leads_generated_monthly(leads: DataFrame) -> DataFrame:
    monthly = leads.where(F.col("became_lead_at").isNotNull()).groupBy(
        month_start("became_lead_at").alias("month_start")
    ).agg(F.count_distinct("contact_pk").alias("leads_count"))
    return with_prior_period(monthly, "month_start", "leads_count", "1 YEAR",
                             "leads_count_prev_year", "leads_diff_vs_py", "leads_diff_ratio_vs_py")


def leads_monthly_approx(leads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct new leads per month (HyperLogLog++, mergeable per partition)."""
    return leads.where(F.col("became_lead_at").isNotNull()).groupBy(
        month_start("became_lead_at").alias("month_start")
    ).agg(F.approx_count_distinct("contact_pk", rsd).cast("bigint").alias("leads_count"))


def conversion_by_source(leads: DataFrame) -> DataFrame:
    agg = leads.where(F.col("analytics_source").isNotNull()).groupBy(
        F.col("analytics_source").alias("source")
    ).agg(
        F.count(F.lit(1)).alias("contacts_count"),
        count_where(F.col("is_lead")).alias("leads_count"),
        count_where(F.col("is_customer")).alias("customers_count"),
    )
    return agg.withColumn("conversion_rate", ratio("customers_count", "leads_count"))


def untreated_leads(leads: DataFrame) -> DataFrame:
    total = F.col("total_engagements")
    return leads.where(F.col("became_lead_at").isNotNull()).select(
        "contact_pk", "contact_id", "became_lead_at", total.alias("total_engagements"),
        (total.isNull() | (total == 0)).alias("is_untreated_lead"),
    )


def untreated_leads_monthly(untreated: DataFrame) -> DataFrame:
    return untreated.where(F.col("is_untreated_lead")).groupBy(
        month_date("became_lead_at").alias("month_start")
    ).agg(F.count_distinct("contact_pk").alias("untreated_leads_count")).orderBy("month_start")


def customers_growth_yearly(leads: DataFrame) -> DataFrame:
    yearly = leads.where(F.col("is_customer")).groupBy(
        year_start("became_customer_at").alias("year_start")
    ).agg(F.count_distinct("contact_pk").alias("new_customers_count"))
    # One row per calendar year: a single ordered window over it is small by construction.
    running = Window.orderBy("year_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("total_customers_cumulative",
                             F.sum("new_customers_count").over(running).cast("bigint"))


def _email_stats(contacts: DataFrame) -> DataFrame:
    """Per lower-cased email: matching contacts, and how many are leads and customers.

    Form answers match contacts by lower-cased email.  Counting per address
    first keeps a widely shared address from multiplying submission rows.
    """
    return contacts.where(F.col("email").isNotNull()).groupBy(F.lower("email").alias("_email")).agg(
        F.count(F.lit(1)).alias("_contacts"),
        count_where(F.col("became_lead_at").isNotNull()).alias("_leads"),
        count_where(F.col("became_customer_at").isNotNull()).alias("_customers"),
    )


def top_forms_performance(submissions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per form over every landed submission version: submissions, matched lead and customer rows."""
    subs = submissions.where(F.col("form_id").isNotNull()).select(
        "form_id", "conversion_id", F.lower("email").alias("_le"))
    stats = _email_stats(leads)
    joined = subs.join(stats, subs["_le"] == stats["_email"], "left")
    agg = joined.groupBy("form_id").agg(
        F.count_distinct("conversion_id").alias("submissions_count"),
        F.coalesce(F.sum("_leads"), F.lit(0)).cast("bigint").alias("leads_count"),
        F.coalesce(F.sum("_customers"), F.lit(0)).cast("bigint").alias("customers_count"),
    )
    return agg.select(
        "form_id", "submissions_count", "leads_count", "customers_count",
        ratio("leads_count", "submissions_count").alias("lead_rate"),
        ratio("customers_count", "submissions_count").alias("customer_rate"),
    )


def form_performance(current_submissions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per form and page: joined submissions, distinct emails and matched leads and customers.

    Each contact has one email, so distinct matched contacts of a group are
    the sum of per-address contact counts over the group's distinct addresses.
    """
    per_email = current_submissions.groupBy("form_id", "page_url", F.lower("email").alias("_le")).agg(
        F.count(F.lit(1)).alias("_rows"))
    stats = _email_stats(contacts)
    joined = per_email.join(stats, per_email["_le"] == stats["_email"], "left")
    return joined.groupBy("form_id", "page_url").agg(
        F.sum(F.col("_rows") * F.greatest(F.coalesce("_contacts", F.lit(0)), F.lit(1))).cast("bigint")
        .alias("submissions_count"),
        F.count("_le").alias("distinct_contacts_count"),
        F.coalesce(F.sum("_leads"), F.lit(0)).cast("bigint").alias("leads_generated_count"),
        F.coalesce(F.sum("_customers"), F.lit(0)).cast("bigint").alias("customers_generated_count"),
    )


def form_reach_approx(current_submissions: DataFrame, contacts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Form and page reach with an approximate distinct count of submitting emails."""
    stats = _email_stats(contacts).select("_email", "_contacts")
    subs = current_submissions.select("form_id", "page_url", F.lower("email").alias("_le"))
    joined = subs.join(stats, subs["_le"] == stats["_email"], "left")
    return joined.groupBy("form_id", "page_url").agg(
        F.sum(F.greatest(F.coalesce("_contacts", F.lit(0)), F.lit(1))).cast("bigint").alias("submissions_count"),
        F.approx_count_distinct("_le", rsd).cast("bigint").alias("distinct_contacts_count"),
    )


def contact_funnel_versions(stage_contacts: DataFrame) -> DataFrame:
    """Stage-based funnel fields on every staged contact version."""
    stage = F.col("lifecycle_stage")
    lead_or_more = F.coalesce(stage.isin(*LEAD_OR_LATER_STAGES), F.lit(False))
    lead_date = F.coalesce(F.col("lifecyclestage_lead_date"), F.when(lead_or_more, F.col("created_at")))
    return stage_contacts.select(
        "contact_id", "email", "first_name", "last_name", "country", "lifecycle_stage", "lead_status",
        "marketable_status", "owner_id", "created_at", "updated_at", "lifecyclestage_lead_date",
        "lifecyclestage_opportunity_date", "lifecyclestage_customer_date",
        lead_date.alias("lead_date"), month_date(lead_date).alias("lead_month"),
        F.col("lifecyclestage_customer_date").alias("customer_date"),
        year_date("lifecyclestage_customer_date").alias("customer_year"),
        lead_or_more.alias("is_lead_or_more"),
        F.coalesce(stage == F.lit("customer"), F.lit(False)).alias("is_customer"),
        "analytics_source", "analytics_first_url", "analytics_first_referrer", "num_page_views",
        "num_visits", "first_analytics_ts", "last_analytics_ts", "first_touch_campaign",
        "last_touch_campaign", "companies_json", "extracted_at",
    )


def customer_base(stage_contacts: DataFrame, stage_deals: DataFrame) -> DataFrame:
    """Customer contacts (every version at stage customer) and companies primary on won deals."""
    contacts = stage_contacts.where(F.lower("lifecycle_stage") == "customer").select(
        F.concat(F.lit("contact_"), F.col("contact_id").cast("string")).alias("customer_global_id"),
        F.lit("contact").alias("customer_type"), "contact_id",
        F.lit(None).cast("bigint").alias("company_id"), F.col("created_at").alias("first_seen_at"),
    )
    companies = stage_deals.where(F.col("is_won") & F.col("primary_company_id").isNotNull()).groupBy(
        "primary_company_id").agg(F.min("closedate").alias("first_seen_at")).select(
        F.concat(F.lit("company_"), F.col("primary_company_id").cast("string")).alias("customer_global_id"),
        F.lit("company").alias("customer_type"), F.lit(None).cast("bigint").alias("contact_id"),
        F.col("primary_company_id").alias("company_id"), "first_seen_at",
    )
    return contacts.unionByName(companies)
