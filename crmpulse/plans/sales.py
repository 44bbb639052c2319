"""Sales: the deal table, goals against won revenue, and sales KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmpulse.functions.columns import MONEY, count_where, month_start, ratio, year_start
from crmpulse.operators.arrays import spread_months
from crmpulse.operators.series import with_prior_period
from crmpulse.operators.versions import latest_by

WON, LOST = "WON", "LOST"
QUOTA_GOAL_TYPE = "sales_quota"


def sales_deals(deals: DataFrame) -> DataFrame:
    created, closed = F.col("created_at"), F.col("closed_at")
    cols = [c for c in deals.columns if c not in {"stage_probability", "stage_probability_shadow", "line_items_json"}]
    at = cols.index("owner_assigned_at") + 1
    buckets = [
        month_start(created).alias("created_month"), month_start(closed).alias("closed_month"),
        F.year(created).alias("created_year"), F.month(created).alias("created_month_number"),
        F.year(closed).alias("closed_year"), F.month(closed).alias("closed_month_number"),
    ]
    return deals.select(*[F.col(c) for c in cols[:at]], *buckets, *[F.col(c) for c in cols[at:]])


def _won_closed(deals: DataFrame) -> DataFrame:
    return deals.where((F.col("deal_status") == WON) & F.col("closed_at").isNotNull())


def goals_vs_actual(goals: DataFrame, deals: DataFrame) -> DataFrame:
    """Each goal with its owner's won deals closed in ``[start_at, end_at)``.

    Deals are matched to goals with an inner equi-join on the owner plus the
    range test, then reduced per goal, and only then attached to every goal.
    Keeping the large deal side in an inner join lets adaptive execution
    split a dominant owner's partition; the left join that keeps goals
    without deals runs on one row per goal.
    """
    won = deals.where(F.col("deal_status") == WON).select(
        F.col("owner_id").alias("_owner"), "deal_id", "closed_at", "hs_closed_amount_in_home_currency")
    spans = goals.where(F.col("owner_id").isNotNull()).select(
        F.col("goal_id").alias("_goal"), F.col("owner_id").alias("_gowner"), "start_at", "end_at")
    matched = won.join(
        spans,
        (won["_owner"] == spans["_gowner"]) & (won["closed_at"] >= spans["start_at"])
        & (won["closed_at"] < spans["end_at"]),
    )
    per_goal = matched.groupBy("_goal").agg(
        F.count_distinct("deal_id").alias("_won_deals"),
        F.sum("hs_closed_amount_in_home_currency").alias("_won_amount"),
    )
    joined = goals.join(per_goal, goals["goal_id"] == per_goal["_goal"], "left")
    won_amount = F.coalesce(F.col("_won_amount"), F.lit(0)).cast(MONEY)
    target = F.col("target_amount_home_currency")
    return joined.select(
        "goal_id", "goal_name", "goal_type", "status", "outcome", "start_at", "end_at",
        "start_year", "start_month", "end_year", "end_month", "owner_id", "owner_email",
        "owner_first_name", "owner_last_name", "owner_is_archived", "target_amount_home_currency",
        "kpi_value", "kpi_progress_percent", "currency_code",
        F.coalesce(F.col("_won_deals"), F.lit(0)).cast("bigint").alias("won_deals_count"),
        won_amount.alias("won_amount_home_currency"),
        ratio(won_amount, target).alias("attainment_ratio"),
        (won_amount - target).cast(MONEY).alias("attainment_delta"),
    )


def revenue_yearly(deals: DataFrame) -> DataFrame:
    yearly = _won_closed(deals).groupBy(year_start("closed_at").alias("year_start")).agg(
        F.sum("hs_closed_amount_in_home_currency").cast(MONEY).alias("revenue_amount"))
    out = with_prior_period(yearly, "year_start", "revenue_amount", "1 YEAR",
                            "revenue_amount_prev_year", "revenue_diff_vs_py", "revenue_diff_ratio_vs_py")
    return out.withColumn("revenue_diff_vs_py", F.col("revenue_diff_vs_py").cast(MONEY))


def revenue_vs_target_yearly(goals_actual: DataFrame) -> DataFrame:
    agg = goals_actual.groupBy(year_start("start_at").alias("year_start")).agg(
        F.sum("target_amount_home_currency").cast(MONEY).alias("target_revenue_amount"),
        F.sum("won_amount_home_currency").cast(MONEY).alias("actual_revenue_amount"),
    )
    return agg.select(
        "year_start", "target_revenue_amount", "actual_revenue_amount",
        (F.col("actual_revenue_amount") - F.col("target_revenue_amount")).cast(MONEY).alias("revenue_diff_vs_target"),
        ratio("actual_revenue_amount", "target_revenue_amount").alias("revenue_attainment_ratio"),
    )


def win_rate_yearly(deals: DataFrame) -> DataFrame:
    closed = deals.where(F.col("deal_status").isin(WON, LOST) & F.col("closed_at").isNotNull())
    agg = closed.groupBy(year_start("closed_at").alias("year_start")).agg(
        count_where(F.col("deal_status") == WON).alias("won_count"),
        count_where(F.col("deal_status") == LOST).alias("lost_count"),
    )
    total = F.col("won_count") + F.col("lost_count")
    return agg.select("year_start", "won_count", "lost_count", total.alias("total_considered"),
                      ratio("won_count", total).alias("win_rate"))


def won_by_owner_yearly(deals: DataFrame) -> DataFrame:
    return _won_closed(deals).groupBy(
        year_start("closed_at").alias("year_start"), "owner_id", "owner_email", "owner_first_name",
        "owner_last_name",
    ).agg(
        F.count_distinct("deal_id").alias("won_deals_count"),
        F.sum("hs_closed_amount_in_home_currency").cast(MONEY).alias("won_revenue"),
    )


def deals_volume_monthly(deals: DataFrame) -> DataFrame:
    """Deals created per creation month and won or lost per closing month, in one pass.

    Each deal row yields a creation event and, when won or lost with a close
    time, a closing event; one aggregation counts both.
    """
    status = F.col("deal_status")
    events = deals.select(F.explode(F.array(
        F.when(F.col("created_at").isNotNull(),
               F.struct(month_start("created_at").alias("month_start"), F.lit("CREATED").alias("kind"))),
        F.when(status.isin(WON, LOST) & F.col("closed_at").isNotNull(),
               F.struct(month_start("closed_at").alias("month_start"), status.alias("kind"))),
    )).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    return events.groupBy("month_start").agg(
        count_where(F.col("kind") == "CREATED").alias("deals_created_count"),
        count_where(F.col("kind") == WON).alias("deals_won_count"),
        count_where(F.col("kind") == LOST).alias("deals_lost_count"),
    )


def loss_rate_by_stage(deals: DataFrame) -> DataFrame:
    status = F.col("deal_status")
    considered = deals.where(F.col("deal_stage_id").isNotNull() & status.isin(WON, LOST))
    agg = considered.groupBy("deal_stage_id", "stage_label").agg(
        count_where(status == LOST).alias("lost_count"),
        F.count(F.lit(1)).alias("total_considered"),
    )
    return agg.withColumn("loss_rate", ratio("lost_count", "total_considered"))


def loss_rate_by_stage_yearly(deals: DataFrame) -> DataFrame:
    status = F.col("deal_status")
    rows = deals.where(F.col("closed_at").isNotNull() & F.col("deal_stage_id").isNotNull())
    agg = rows.groupBy(year_start("closed_at").alias("year_start"), "deal_stage_id", "stage_label").agg(
        count_where(status == LOST).alias("lost_count"),
        count_where(status.isin(WON, LOST)).alias("total_considered"),
    )
    return agg.withColumn("loss_rate", ratio("lost_count", "total_considered"))


def enrollments_yearly(deals: DataFrame) -> DataFrame:
    yearly = _won_closed(deals).groupBy(year_start("closed_at").alias("year_start")).agg(
        F.count_distinct("deal_id").alias("enrollments_count"))
    return with_prior_period(yearly, "year_start", "enrollments_count", "1 YEAR",
                             "enrollments_count_prev_year", "enrollments_diff_vs_py",
                             "enrollments_diff_ratio_vs_py")


def deals_latest_extracted(stage_deals: DataFrame) -> DataFrame:
    """Latest extraction of each deal (update times ignored) with a revenue fallback chain."""
    latest = latest_by(stage_deals, ["deal_id"], [F.col("extracted_at")])
    created = F.coalesce(F.col("createdate"), F.col("created_at_raw"))
    closed = F.col("closedate")
    revenue = F.coalesce("hs_closed_amount_in_home_currency", "amount_in_home_currency", "hs_closed_amount",
                         "hs_tcv", "hs_acv", F.lit(0).cast(MONEY))
    return latest.select(
        "deal_id", "deal_name", "pipeline_id", "deal_stage_id", "owner_id", "primary_company_id",
        created.alias("created_datetime"), closed.alias("closed_datetime"),
        month_start(created).alias("created_month"), month_start(closed).alias("closed_month"),
        year_start(closed).alias("closed_year"), "is_won", "is_lost", "is_closed", "currency",
        revenue.cast(MONEY).alias("revenue_home"), "extracted_at",
    )


def monthly_goal_targets(stage_goals: DataFrame) -> DataFrame:
    """Quota targets spread evenly over the calendar months their period touches.

    The divisor counts month rows of the goal across all of its versions.
    """
    quota = stage_goals.where(
        (F.col("goal_type") == QUOTA_GOAL_TYPE) & F.col("start_datetime").isNotNull()
        & F.col("end_datetime").isNotNull() & F.col("target_amount_home_currency").isNotNull()
    )
    months = spread_months(quota, "start_datetime", "end_datetime", "goal_month")
    per_goal = Window.partitionBy("goal_id")
    return months.select(
        "goal_id", "goal_name", "goal_type", "owner_id", "goal_month",
        ratio("target_amount_home_currency", F.count(F.lit(1)).over(per_goal)).alias("monthly_target_amount"),
    )
