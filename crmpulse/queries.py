"""Entry points: one function per published table.

Each takes a Spark session and the folder holding the landed raw tables
(``<raw_dir>/raw_<entity>.parquet``) and returns the table as a lazy
DataFrame.  ``as_of`` fixes the clock for time-relative measures (30-day
activity, ticket age, "up to this month" cuts); it defaults to now.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crmpulse.plans.catalog import Catalog


def _table(spark: SparkSession, raw_dir: str, name: str, as_of: datetime | str | None = None) -> DataFrame:
    return Catalog.from_raw(spark, raw_dir, as_of).table(name)


def stage_calls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed call version typed: time, duration, direction, status, outcome, owner and links."""
    return _table(spark, raw_dir, "stage_calls")

def stage_emails(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed email engagement version typed: time, subject, status, direction, owner and links."""
    return _table(spark, raw_dir, "stage_emails")

def stage_meetings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed meeting version typed: time, start, end, title, body, owner and links."""
    return _table(spark, raw_dir, "stage_meetings")

def stage_notes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed note version typed: HTML body, preview text, owner and links."""
    return _table(spark, raw_dir, "stage_notes")

def stage_tasks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed task version typed, with completion as an integer and overdue flags defaulting to false."""
    return _table(spark, raw_dir, "stage_tasks")

def stage_meeting_contacts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Meeting to contact links from every landed meeting version."""
    return _table(spark, raw_dir, "stage_meeting_contacts")

def stage_meeting_companies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Meeting to company links from every landed meeting version."""
    return _table(spark, raw_dir, "stage_meeting_companies")

def stage_note_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Note to ticket links from every landed note version."""
    return _table(spark, raw_dir, "stage_note_tickets")

def stage_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed ticket version typed; creation and update times fall back to root dates, closure follows the close date."""
    return _table(spark, raw_dir, "stage_tickets")

def stage_ticket_contacts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ticket to contact links from every landed ticket version."""
    return _table(spark, raw_dir, "stage_ticket_contacts")

def stage_owners(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed version of the active-owner stream typed."""
    return _table(spark, raw_dir, "stage_owners")

def stage_owners_archived(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed version of the archived-owner stream typed."""
    return _table(spark, raw_dir, "stage_owners_archived")

def stage_owners_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Both owner streams in one table, the archived flag taken from the stream."""
    return _table(spark, raw_dir, "stage_owners_all")

def stage_contacts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed contact version typed; blank text becomes NULL and dates fall back to root dates."""
    return _table(spark, raw_dir, "stage_contacts")

def stage_companies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed company version typed."""
    return _table(spark, raw_dir, "stage_companies")

def stage_deals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed deal version typed: stage, owner, company, amounts, probabilities, flags and dates."""
    return _table(spark, raw_dir, "stage_deals")

def stage_deal_line_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deal to line-item links from every landed deal version, dropping empty and malformed ids."""
    return _table(spark, raw_dir, "stage_deal_line_items")

def stage_deal_stages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per stage of every landed deal pipeline, keeping pipelines without stages."""
    return _table(spark, raw_dir, "stage_deal_stages")

def stage_ticket_stages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per stage of every landed ticket pipeline; pipelines without stages give no row."""
    return _table(spark, raw_dir, "stage_ticket_stages")

def stage_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed product version typed."""
    return _table(spark, raw_dir, "stage_products")

def stage_forms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed form version typed: id, name, type, dates and configuration."""
    return _table(spark, raw_dir, "stage_forms")

def stage_form_submissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed form submission typed, with the first email and name answers as columns."""
    return _table(spark, raw_dir, "stage_form_submissions")

def stage_goals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landed goal version typed: type, status, period, owner, targets and progress."""
    return _table(spark, raw_dir, "stage_goals")

def current_owners(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Current state of every owner, merged from the active and archived owner streams."""
    return _table(spark, raw_dir, "current_owners", as_of)

def current_contacts(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Current state of every contact with full name and owner attributes."""
    return _table(spark, raw_dir, "current_contacts", as_of)

def current_deals(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Current state of every deal with pipeline stage, owner, status and sales-cycle length."""
    return _table(spark, raw_dir, "current_deals", as_of)

def current_engagements(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Current state of every call, email, meeting, note and task in one schema, with owner attributes."""
    return _table(spark, raw_dir, "current_engagements", as_of)

def current_goals(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Current state of every goal with calendar parts of its period and owner attributes."""
    return _table(spark, raw_dir, "current_goals", as_of)

def current_products(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Current state of every product."""
    return _table(spark, raw_dir, "current_products", as_of)

def current_tickets(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Current state of every ticket with stage attributes, note count, close time, reopen flag and age."""
    return _table(spark, raw_dir, "current_tickets", as_of)

def current_form_submissions(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Current state of every form submission."""
    return _table(spark, raw_dir, "current_form_submissions", as_of)

def deal_line_items_enriched(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Distinct deal to line-item links with the deal's name, owner, dates, status and closed amount."""
    return _table(spark, raw_dir, "deal_line_items_enriched", as_of)

def contact_activity(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per contact: first and last engagement, counts by type, task completion and a 30-day activity flag."""
    return _table(spark, raw_dir, "contact_activity", as_of)

def marketing_leads(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per current contact: identity, owner, lifecycle dates and flags, attribution and activity."""
    return _table(spark, raw_dir, "marketing_leads", as_of)

def lead_win_rate_by_owner(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per contact owner: leads, leads that became customers and the win rate, best first."""
    return _table(spark, raw_dir, "lead_win_rate_by_owner", as_of)

def leads_generated_monthly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Distinct new leads per month with the same month a year earlier, difference and ratio."""
    return _table(spark, raw_dir, "leads_generated_monthly", as_of)

def conversion_by_source(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per first-touch analytics source: contacts, leads, customers and customers per lead."""
    return _table(spark, raw_dir, "conversion_by_source", as_of)

def untreated_leads(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per lead: lead time, engagement count and whether the lead was never engaged."""
    return _table(spark, raw_dir, "untreated_leads", as_of)

def untreated_leads_monthly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Distinct untreated leads per lead month, ascending."""
    return _table(spark, raw_dir, "untreated_leads_monthly", as_of)

def top_forms_performance(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per form: distinct submissions, matched lead and customer rows and their rates."""
    return _table(spark, raw_dir, "top_forms_performance", as_of)

def activity_by_owner(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per known owner: display name, email and zero-filled engagement counts by type, most active first."""
    return _table(spark, raw_dir, "activity_by_owner", as_of)

def activity_volume_monthly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Engagements per month by type, up to the current month."""
    return _table(spark, raw_dir, "activity_volume_monthly", as_of)

def task_completion_monthly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Tasks per month due before today, with completed count and completion ratio."""
    return _table(spark, raw_dir, "task_completion_monthly", as_of)

def inactive_contacts_30d(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per contact: 30-day active and inactive flags, engagement total and first and last engagement."""
    return _table(spark, raw_dir, "inactive_contacts_30d", as_of)

def top_active_contacts(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Every contact ranked by lifetime engagements, ignoring activity that ended before 2023."""
    return _table(spark, raw_dir, "top_active_contacts", as_of)

def owner_daily_activity(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per owner and day: engagement counts by type and task completion."""
    return _table(spark, raw_dir, "owner_daily_activity", as_of)

def post_sale_activity(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per engagement owner, customer and month: engagements at or after conversion."""
    return _table(spark, raw_dir, "post_sale_activity", as_of)

def post_sale_activity_by_owner(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per engagement owner: post-sale engagement counts and task completion with owner identity."""
    return _table(spark, raw_dir, "post_sale_activity_by_owner", as_of)

def activity_links(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Every timed activity version with one contact and company; meetings expanded to all pairs."""
    return _table(spark, raw_dir, "activity_links", as_of)

def contact_last_activity(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Every staged contact version with its creation time, stage, owner and latest activity time."""
    return _table(spark, raw_dir, "contact_last_activity", as_of)

def customers_growth_yearly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """New customers per year and their running total."""
    return _table(spark, raw_dir, "customers_growth_yearly", as_of)

def form_performance(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per form and page: submissions, distinct emails and matched lead and customer contacts."""
    return _table(spark, raw_dir, "form_performance", as_of)

def contact_funnel_versions(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Stage-based lead and customer funnel fields for every staged contact version."""
    return _table(spark, raw_dir, "contact_funnel_versions", as_of)

def customer_base(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Customer contacts and companies primary on won deals, with a global id."""
    return _table(spark, raw_dir, "customer_base", as_of)

def sales_deals(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per current deal row: deal attributes with month and year buckets of creation and closing."""
    return _table(spark, raw_dir, "sales_deals", as_of)

def goals_vs_actual(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per goal: the owner's won deals inside the goal period, won amount, attainment ratio and delta."""
    return _table(spark, raw_dir, "goals_vs_actual", as_of)

def revenue_yearly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Won revenue per closing year with the prior year, difference and growth ratio."""
    return _table(spark, raw_dir, "revenue_yearly", as_of)

def revenue_vs_target_yearly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per goal start year: summed targets and won amounts, difference and attainment ratio."""
    return _table(spark, raw_dir, "revenue_vs_target_yearly", as_of)

def win_rate_yearly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Won and lost deals per closing year and the win rate."""
    return _table(spark, raw_dir, "win_rate_yearly", as_of)

def won_by_owner_yearly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per closing year and deal owner: distinct won deals and won revenue."""
    return _table(spark, raw_dir, "won_by_owner_yearly", as_of)

def deals_volume_monthly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Deals created, won and lost per month on one calendar."""
    return _table(spark, raw_dir, "deals_volume_monthly", as_of)

def loss_rate_by_stage(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per current deal stage: lost deals among won and lost ones."""
    return _table(spark, raw_dir, "loss_rate_by_stage", as_of)

def loss_rate_by_stage_yearly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per closing year and stage: lost deals among won and lost ones."""
    return _table(spark, raw_dir, "loss_rate_by_stage_yearly", as_of)

def enrollments_yearly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Distinct won deals per closing year with prior year, difference and ratio."""
    return _table(spark, raw_dir, "enrollments_yearly", as_of)

def deals_latest_extracted(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Latest extraction of every deal with date buckets and a fallback revenue amount."""
    return _table(spark, raw_dir, "deals_latest_extracted", as_of)

def monthly_goal_targets(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Sales-quota targets spread evenly over the calendar months their period touches."""
    return _table(spark, raw_dir, "monthly_goal_targets", as_of)

def contact_ticket_rollup(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per contact linked to tickets: distinct ticket counts by state, dates, mean close time, recurrence."""
    return _table(spark, raw_dir, "contact_ticket_rollup", as_of)

def cs_tickets(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per current ticket row: linked contacts, primary contact, customer flag and satisfaction class."""
    return _table(spark, raw_dir, "cs_tickets", as_of)

def cs_clients(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per contact: ticket counts, mean close time, recurrence and satisfaction classes."""
    return _table(spark, raw_dir, "cs_clients", as_of)

def recurring_ticket_clients(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per contact: identity, lifecycle, owner, ticket counts, recurrence and ticket dates."""
    return _table(spark, raw_dir, "recurring_ticket_clients", as_of)

def satisfaction_proxy_global(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """One row of satisfaction-class counts and shares, overall and for customer tickets."""
    return _table(spark, raw_dir, "satisfaction_proxy_global", as_of)

def ticket_resolution_monthly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Tickets created and closed per month and their ratio."""
    return _table(spark, raw_dir, "ticket_resolution_monthly", as_of)

def time_to_close_global(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """One row: closed ticket rows with a duration and their mean days to close."""
    return _table(spark, raw_dir, "time_to_close_global", as_of)

def leads_monthly_approx(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Approximate distinct new leads per month, for very large contact sets."""
    return _table(spark, raw_dir, "leads_monthly_approx", as_of)

def form_reach_approx(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Approximate distinct submitting emails per form and page, for very large submission sets."""
    return _table(spark, raw_dir, "form_reach_approx", as_of)

def company_revenue_rollup(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per company: won revenue, open pipeline and number of contacts."""
    return _table(spark, raw_dir, "company_revenue_rollup", as_of)

def revenue_by_source(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Won revenue split among the buying companies' contacts and summed by their marketing source."""
    return _table(spark, raw_dir, "revenue_by_source", as_of)

def revenue_forecast_monthly(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Expected won revenue of the coming months, from open deals and past new business."""
    return _table(spark, raw_dir, "revenue_forecast_monthly", as_of)

def contact_timeline(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Everything that happened with each contact in time order: lifecycle, engagements, tickets, forms."""
    return _table(spark, raw_dir, "contact_timeline", as_of)

def owner_response_time(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per owner and month: median hours from a contact becoming a lead to its owner's first engagement."""
    return _table(spark, raw_dir, "owner_response_time", as_of)

def ticket_backlog_daily(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Open tickets at the end of every day, per pipeline stage they were in."""
    return _table(spark, raw_dir, "ticket_backlog_daily", as_of)


# ------------------------------------------------------------ jobs with outputs


def key_checks(spark: SparkSession, raw_dir: str, failures_dir: str | None = None) -> DataFrame:
    """Run the 39 declared not-null and unique key checks on the staged tables.

    Failing rows of each check are written as side tables under
    ``failures_dir`` (a new folder in the shared checkpoint folder by default).
    """
    from crmpulse.plans.quality import key_checks as run_checks
    from crmpulse.session import new_work_dir

    catalog = Catalog.from_raw(spark, raw_dir)
    return run_checks(catalog.table, failures_dir or new_work_dir(spark, "key-checks"))


def raw_intake_check(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate landed raw rows: counts, repeated landings, unreadable payloads, missing ids and bad values.

    Failing rows are quarantined under ``<out_dir>/quarantine``; clean rows are
    passed on unchanged under ``<out_dir>/clean``.
    """
    from crmpulse.plans.quality import raw_intake_check as run_intake
    from crmpulse.session import new_work_dir
    from crmpulse.sources.raw import RawTables

    out = out_dir or new_work_dir(spark, "raw-intake")
    return run_intake(spark, RawTables(spark, raw_dir), f"{out}/quarantine", f"{out}/clean")


def staging_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every raw table once into typed staging tables and bridges; report rows per table."""
    from crmpulse.plans.refresh import staging_refresh as run_refresh
    from crmpulse.session import new_work_dir

    return run_refresh(spark, raw_dir, out_dir or new_work_dir(spark, "staging"))


def full_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                 as_of: datetime | str | None = None) -> DataFrame:
    """Rebuild every staged, current-state, mart and KPI table in one run; report rows per table."""
    from crmpulse.plans.refresh import full_refresh as run_refresh
    from crmpulse.session import new_work_dir

    return run_refresh(spark, raw_dir, out_dir or new_work_dir(spark, "refresh"), as_of)


def table_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None, table_names: list[str] | None = None,
                  as_of: datetime | str | None = None) -> DataFrame:
    """Rebuild only the named tables and store them for later sessions; report rows per table."""
    from crmpulse.plans.refresh import USUAL_TABLES
    from crmpulse.plans.refresh import table_refresh as run_refresh
    from crmpulse.session import new_work_dir

    names = USUAL_TABLES if table_names is None else table_names
    return run_refresh(spark, raw_dir, out_dir or new_work_dir(spark, "tables"), names, as_of)


def engagement_contact_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Owner and lifecycle stage of every engaged contact at the time of the engagement."""
    return _table(spark, raw_dir, "engagement_contact_state")


def deal_closing_curve(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Share of each pipeline's deals still open after so many days, open deals counted fairly."""
    return _table(spark, raw_dir, "deal_closing_curve", as_of)


def likely_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contacts and companies that were probably entered twice, despite typing errors."""
    return _table(spark, raw_dir, "likely_duplicates")


def deal_stage_durations(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Days every deal spent in each pipeline stage; writes a summary per stage under ``<out_dir>/summary``."""
    from crmpulse.plans.journeys import stage_duration_summary
    from crmpulse.session import new_work_dir

    out = out_dir or new_work_dir(spark, "deal-stages")
    _table(spark, raw_dir, "deal_stage_durations", as_of).write.mode("overwrite").parquet(f"{out}/durations")
    durations = spark.read.parquet(f"{out}/durations")
    stage_duration_summary(durations).write.mode("overwrite").parquet(f"{out}/summary")
    return durations


def relationship_checks(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check that the ids staged records refer to exist; dangling ones are written to ``<out_dir>/dangling``."""
    from crmpulse.plans.relationships import relationship_checks as run_checks
    from crmpulse.session import new_work_dir

    out = out_dir or new_work_dir(spark, "relationships")

    def write(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(table.schema).parquet(f"{out}/{name}")

    return run_checks(Catalog.from_raw(spark, raw_dir).table, write)


def contacts_current_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a current-contact table up to date from the contact export read as a stream."""
    from crmpulse.streaming.current_state import contacts_current_stream as run_stream

    return run_stream(spark, raw_dir, out_dir)


def deals_current_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a current-deal table up to date from the deal export read as a stream."""
    from crmpulse.streaming.current_state import deals_current_stream as run_stream

    return run_stream(spark, raw_dir, out_dir)


def engagement_volume_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain monthly engagement counts by type from the engagement export read as a stream."""
    from crmpulse.streaming.engagements import engagement_volume_stream as run_stream

    return run_stream(spark, raw_dir, out_dir)


def landing_dedup_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated landings from the engagement export read as a stream, writing each row once."""
    from crmpulse.streaming.engagements import landing_dedup_stream as run_stream

    return run_stream(spark, raw_dir, out_dir)


def contact_identity_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group contacts transitively linked by a shared email in any version (likely duplicates)."""
    from crmpulse.plans.identity import contact_identity_groups as groups

    return groups(Catalog.from_raw(spark, raw_dir).table("stage_contacts"))


def lead_conversion_score(spark: SparkSession, raw_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Score open leads by their modelled chance of becoming customers, learned from past leads."""
    from crmpulse.plans.scoring import lead_conversion_score as score

    catalog = Catalog.from_raw(spark, raw_dir, as_of)
    return score(catalog.table("marketing_leads"), catalog.table("engagement_links"), catalog.as_of)
