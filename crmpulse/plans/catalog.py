"""The model graph: every named table, built lazily from one staging source.

A :class:`Catalog` turns a staging source into every current-state, mart and
KPI table.  Tables are memoized DataFrames (plans, not cached data), so one
query that needs a shared input such as ``current_owners`` twice reuses the
same plan and Spark can reuse its shuffle.

Staging comes either from parsing the raw JSON (:class:`ParsedStaging`) or
from typed tables written once by the staging refresh (:class:`StoredStaging`),
which is how large deployments avoid re-parsing JSON for every report.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpulse.plans import activity, current, journeys, lifecycles, marketing, revenue, sales, support
from crmpulse.plans.staging import (
    RAW_BRIDGES, STAGING, bridge_from_raw, build_staged, owner_rows, parsed_engagements,
)
from crmpulse.session import resolve_as_of, use_utc
from crmpulse.sources import payloads
from crmpulse.sources.raw import RawTables


class ParsedStaging:
    """Staged tables parsed from the landed raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self._memo: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._memo:
            if name in RAW_BRIDGES:
                self._memo[name] = bridge_from_raw(self.raw, name)
            else:
                self._memo[name] = build_staged(name, self.raw, self.get)
        return self._memo[name]


class StoredStaging:
    """Staged tables read back from Parquet written by the staging refresh."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def get(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


class Catalog:
    """Every model of the CRM analytics, keyed by name."""

    def __init__(self, staging, as_of: datetime | str | None = None):
        self.staging = staging
        self.as_of = resolve_as_of(as_of)
        self._memo: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> "Catalog":
        use_utc(spark)
        return cls(ParsedStaging(RawTables(spark, raw_dir)), as_of)

    @classmethod
    def from_staged(cls, spark: SparkSession, staged_dir: str, as_of: datetime | str | None = None) -> "Catalog":
        use_utc(spark)
        return cls(StoredStaging(spark, staged_dir), as_of)

    # ------------------------------------------------------------ access

    def table(self, name: str) -> DataFrame:
        if name in STAGING:
            return self.staging.get(name)
        if name not in self._memo:
            builder: Callable[[], DataFrame] | None = getattr(self, f"_build_{name}", None)
            if builder is None:
                raise KeyError(f"unknown table {name!r}")
            self._memo[name] = builder()
        return self._memo[name]

    __getitem__ = table

    def names(self) -> list[str]:
        built = [n.removeprefix("_build_") for n in dir(self) if n.startswith("_build_")]
        return [*STAGING, *sorted(built)]

    def _s(self, name: str) -> DataFrame:
        return self.staging.get(name)

    # ----------------------------------------------------- current state

    def _build_current_owners(self):
        if isinstance(self.staging, ParsedStaging):
            # Straight from the raw export: both streams in one scan.
            return current.current_owners_from_rows(owner_rows(self.staging.raw))
        return current.current_owners(self._s("stage_owners_all"), self._s("stage_owners_archived"))

    def _build_current_contacts(self):
        return current.current_contacts(self._s("stage_contacts"), self["current_owners"])

    def _build_contact_rows(self):
        """Current contacts without owner attributes, for tables that never read them."""
        return current.current_contacts(self._s("stage_contacts"), None)

    def _build_current_deals(self):
        return current.current_deals(self._s("stage_deals"), self._s("stage_deal_stages"), self["current_owners"])

    def _build_engagement_versions(self):
        if isinstance(self.staging, ParsedStaging):
            # Straight from the raw export: one scan and one parse for all five types.
            return current.engagement_versions_parsed(parsed_engagements(self.staging.raw))
        return current.engagement_versions(self._s("stage_calls"), self._s("stage_emails"),
                                           self._s("stage_meetings"), self._s("stage_notes"),
                                           self._s("stage_tasks"))

    def _build_current_engagements(self):
        return current.current_engagements(self["engagement_versions"], self["current_owners"])

    def _build_engagement_rows(self):
        """Current engagements without owner attributes, for reports that never read them."""
        return current.current_engagements(self["engagement_versions"], None)

    def _build_current_goals(self):
        return current.current_goals(self._s("stage_goals"), self["current_owners"])

    def _build_current_products(self):
        return current.current_products(self._s("stage_products"))

    def _build_current_tickets(self):
        return current.current_tickets(self._s("stage_tickets"), self._s("stage_ticket_stages"),
                                       self._s("stage_note_tickets"), self.as_of)

    def _build_ticket_rows(self):
        """Current tickets without note counts, for reports that never read them."""
        return current.current_tickets(self._s("stage_tickets"), self._s("stage_ticket_stages"), None, self.as_of)

    def _build_current_form_submissions(self):
        return current.current_form_submissions(self._s("stage_form_submissions"))

    def _build_deal_rows(self):
        """Sales deal rows without owner attributes, for reports that never read them."""
        return sales.sales_deals(current.current_deals(self._s("stage_deals"), self._s("stage_deal_stages"), None))

    def _build_deal_line_items_enriched(self):
        return current.deal_line_items_enriched(self._s("stage_deal_line_items"), self["current_deals"])

    # ---------------------------------------------------------- activity

    def _build_engagement_links(self):
        if isinstance(self.staging, ParsedStaging):
            # Straight from the raw export, parsing only the fields links read.  The stream is a
            # column of the export, so the scans skip the other kind before any parsing.
            parsed = parsed_engagements(self.staging.raw, payloads.ENGAGEMENT_ACTIVITY)
            meeting = F.col("stream") == "engagements_meetings"
            return activity.engagement_links_from_versions(
                activity.activity_versions_parsed(parsed.where(~meeting)),
                activity.activity_versions_parsed(parsed.where(meeting)))
        meeting = F.col("engagement_type") == "MEETING"
        versions = self["engagement_versions"]
        return activity.engagement_links_from_versions(versions.where(~meeting), versions.where(meeting))

    def _build_engagement_times(self):
        if isinstance(self.staging, ParsedStaging):
            parsed = parsed_engagements(self.staging.raw, payloads.ENGAGEMENT_ACTIVITY)
            return activity.engagement_times(activity.activity_versions_parsed(parsed))
        return self["engagement_rows"].select("engagement_type", "engagement_id", "activity_timestamp",
                                              "activity_date", "owner_id", "is_completed")

    def _build_contact_activity(self):
        return activity.contact_activity(self["engagement_links"], self.as_of)

    def _build_activity_by_owner(self):
        return activity.activity_by_owner(self["current_owners"], self["engagement_times"])

    def _build_activity_volume_monthly(self):
        return activity.activity_volume_monthly(self["engagement_times"], self.as_of)

    def _build_task_completion_monthly(self):
        return activity.task_completion_monthly(self["engagement_times"], self.as_of)

    def _build_inactive_contacts_30d(self):
        return activity.inactive_contacts_30d(self["marketing_leads"])

    def _build_top_active_contacts(self):
        return activity.top_active_contacts(self["marketing_leads"])

    def _build_owner_daily_activity(self):
        return activity.owner_daily_activity(current.with_owner(self["engagement_times"], self["current_owners"]))

    def _build_post_sale_activity(self):
        return activity.post_sale_activity(self["engagement_links"], self["marketing_leads"])

    def _build_post_sale_activity_by_owner(self):
        return activity.post_sale_activity_by_owner(self["post_sale_activity"], self["current_owners"])

    def _timed_activities(self) -> tuple[DataFrame, DataFrame]:
        """Calls, emails and tasks in one table and meetings in another, with the columns that links read."""
        if isinstance(self.staging, ParsedStaging):
            # Straight from the raw export: one scan for the three, parsing only these fields.
            parsed = parsed_engagements(self.staging.raw, payloads.ENGAGEMENT_LINKS)
            return (activity.timed_activities_parsed(parsed.where(F.col("stream").isin(*activity.SINGLE_KINDS))),
                    activity.timed_activities_parsed(parsed.where(F.col("stream") == "engagements_meetings")))
        meetings = self._s("stage_meetings").withColumnsRenamed({"meeting_id": "activity_id", "meeting_timestamp": "activity_ts"})
        return activity.timed_activities(self._s("stage_calls"), self._s("stage_emails"), self._s("stage_tasks")), meetings

    def _build_activity_links(self):
        return activity.activity_links(*self._timed_activities(), self._s("stage_meeting_contacts"), self._s("stage_meeting_companies"))

    def _build_contact_last_activity(self):
        last = activity.last_activity_by_contact(*self._timed_activities(), self._s("stage_meeting_contacts"))
        return activity.contact_last_activity(self._s("stage_contacts"), last)

    # --------------------------------------------------------- marketing

    def _build_marketing_leads(self):
        return marketing.marketing_leads(self["current_contacts"], self["contact_activity"])

    def _build_lead_win_rate_by_owner(self):
        return marketing.lead_win_rate_by_owner(self["marketing_leads"])

    def _build_leads_generated_monthly(self):
        return marketing.leads_generated_monthly(self["marketing_leads"])

    def _build_leads_monthly_approx(self):
        return marketing.leads_monthly_approx(self["marketing_leads"])

    def _build_conversion_by_source(self):
        return marketing.conversion_by_source(self["marketing_leads"])

    def _build_untreated_leads(self):
        return marketing.untreated_leads(self["marketing_leads"])

    def _build_untreated_leads_monthly(self):
        return marketing.untreated_leads_monthly(self["untreated_leads"])

    def _build_customers_growth_yearly(self):
        return marketing.customers_growth_yearly(self["marketing_leads"])

    def _build_top_forms_performance(self):
        return marketing.top_forms_performance(self._s("stage_form_submissions"), self["marketing_leads"])

    def _build_form_performance(self):
        return marketing.form_performance(self["current_form_submissions"], self["contact_rows"])

    def _build_form_reach_approx(self):
        return marketing.form_reach_approx(self["current_form_submissions"], self["contact_rows"])

    def _build_contact_funnel_versions(self):
        return marketing.contact_funnel_versions(self._s("stage_contacts"))

    def _build_customer_base(self):
        return marketing.customer_base(self._s("stage_contacts"), self._s("stage_deals"))

    # ------------------------------------------------------------- sales

    def _build_sales_deals(self):
        return sales.sales_deals(self["current_deals"])

    def _build_goals_vs_actual(self):
        return sales.goals_vs_actual(self["current_goals"], self["sales_deals"])

    def _build_revenue_yearly(self):
        return sales.revenue_yearly(self["deal_rows"])

    def _build_revenue_vs_target_yearly(self):
        return sales.revenue_vs_target_yearly(self["goals_vs_actual"])

    def _build_win_rate_yearly(self):
        return sales.win_rate_yearly(self["deal_rows"])

    def _build_won_by_owner_yearly(self):
        return sales.won_by_owner_yearly(self["sales_deals"])

    def _build_deals_volume_monthly(self):
        return sales.deals_volume_monthly(self["deal_rows"])

    def _build_loss_rate_by_stage(self):
        return sales.loss_rate_by_stage(self["deal_rows"])

    def _build_loss_rate_by_stage_yearly(self):
        return sales.loss_rate_by_stage_yearly(self["deal_rows"])

    def _build_enrollments_yearly(self):
        return sales.enrollments_yearly(self["deal_rows"])

    def _build_deals_latest_extracted(self):
        return sales.deals_latest_extracted(self._s("stage_deals"))

    def _build_monthly_goal_targets(self):
        return sales.monthly_goal_targets(self._s("stage_goals"))

    def _build_company_revenue_rollup(self):
        return revenue.company_revenue_rollup(self._s("stage_companies"), self._s("stage_deals"), self["contact_rows"])

    def _build_revenue_by_source(self):
        return revenue.revenue_by_source(self._s("stage_deals"), self["contact_rows"])

    def _build_revenue_forecast_monthly(self):
        return revenue.revenue_forecast_monthly(self._s("stage_deals"), self.as_of)

    # ---------------------------------------------------------- journeys

    def _build_contact_timeline(self):
        return journeys.contact_timeline(self["contact_rows"], self["engagement_links"], self._s("stage_tickets"),
                                         self._s("stage_ticket_contacts"), self["current_form_submissions"])

    def _build_deal_stage_durations(self):
        return journeys.deal_stage_durations(self._s("stage_deals"), self._s("stage_deal_stages"), self.as_of)

    def _build_owner_response_time(self):
        return journeys.owner_response_time(self["current_contacts"], self["engagement_links"], self.as_of)

    def _build_ticket_backlog_daily(self):
        return journeys.ticket_backlog_daily(self._s("stage_tickets"), self._s("stage_ticket_stages"), self.as_of)

    def _build_engagement_contact_state(self):
        return lifecycles.engagement_contact_state(self["engagement_links"], self._s("stage_contacts"))

    def _build_deal_closing_curve(self):
        return lifecycles.deal_closing_curve(self._s("stage_deals"), self.as_of)

    def _build_likely_duplicates(self):
        return lifecycles.likely_duplicates(self["contact_rows"], self._s("stage_companies"))

    # ---------------------------------------------------------- support

    def _build_contact_ticket_rollup(self):
        return support.contact_ticket_rollup(self._s("stage_ticket_contacts"), self["ticket_rows"])

    def _build_cs_tickets(self):
        return support.cs_tickets(self["current_tickets"], self._s("stage_ticket_contacts"), self["contact_rows"])

    def _build_cs_clients(self):
        return support.cs_clients(self["marketing_leads"], self._s("stage_ticket_contacts"), self["ticket_rows"])

    def _build_recurring_ticket_clients(self):
        return support.recurring_ticket_clients(self["cs_clients"])

    def _build_satisfaction_proxy_global(self):
        return support.satisfaction_proxy_global(self["cs_tickets"])

    def _build_ticket_resolution_monthly(self):
        return support.ticket_resolution_monthly(self["ticket_rows"])

    def _build_time_to_close_global(self):
        return support.time_to_close_global(self["ticket_rows"])


# Layer of every published table, used by the full refresh report.
CURRENT_TABLES = (
    "current_owners", "current_contacts", "contact_activity", "current_engagements", "current_deals",
    "deal_line_items_enriched", "current_form_submissions", "form_performance", "current_goals",
    "current_products", "current_tickets", "contact_ticket_rollup",
)
MART_TABLES = (
    "marketing_leads", "sales_deals", "goals_vs_actual", "owner_daily_activity", "post_sale_activity",
    "cs_tickets", "cs_clients",
)
KPI_TABLES = (
    "leads_generated_monthly", "conversion_by_source", "untreated_leads", "untreated_leads_monthly",
    "top_forms_performance", "lead_win_rate_by_owner", "activity_by_owner", "activity_volume_monthly",
    "task_completion_monthly", "inactive_contacts_30d", "top_active_contacts", "customers_growth_yearly",
    "post_sale_activity_by_owner", "recurring_ticket_clients", "satisfaction_proxy_global",
    "ticket_resolution_monthly",
    "revenue_yearly", "revenue_vs_target_yearly", "win_rate_yearly", "won_by_owner_yearly",
    "deals_volume_monthly", "loss_rate_by_stage", "loss_rate_by_stage_yearly", "enrollments_yearly",
    "time_to_close_global", "contact_funnel_versions", "activity_links", "contact_last_activity",
    "customer_base", "deals_latest_extracted", "monthly_goal_targets",
)
