"""Revenue by company and by marketing source, and a forecast of the coming months."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmpulse.functions.columns import MONEY, count_where, month_date, typed
from crmpulse.operators.versions import latest_version
from crmpulse.plans.current import deal_status
from crmpulse.session import WorkTables

#: Complete past months that a forecast learns from, and coming months it covers.
PAST_MONTHS, COMING_MONTHS = 12, 6
DAY_MICROS = 86_400_000_000


def latest_deals(stage_deals: DataFrame) -> DataFrame:
    """The latest version of every deal, once, with its status."""
    return latest_version(stage_deals, "deal_id", "updated_at_raw").withColumn(
        "deal_status", deal_status(F.col("is_won"), F.col("is_lost"), F.col("is_closed")))


def company_ids(contacts: DataFrame) -> Column:
    """The distinct ids in a contact's company array, without NULLs."""
    return F.array_compact(F.array_distinct(F.transform("companies_json", lambda c: typed(c, "bigint"))))


def company_revenue_rollup(stage_companies: DataFrame, stage_deals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Won revenue, open pipeline and contacts of every company that a company, deal or contact record names.

    The three sources are stacked and aggregated once, so a company's deals
    are never multiplied by its contacts.
    """
    names = latest_version(stage_companies, "company_id", "updated_at_raw").select("company_id", F.col("name").alias("company_name"))
    deals = latest_deals(stage_deals).select(
        F.col("primary_company_id").alias("company_id"), "deal_status",
        F.col("hs_closed_amount_in_home_currency").alias("closed"), F.col("amount_in_home_currency").alias("amount"))
    people = contacts.select(F.explode(company_ids(contacts)).alias("company_id"), F.lit(1).alias("contact"))
    rows = names.unionByName(deals, allowMissingColumns=True).unionByName(people, allowMissingColumns=True)
    won, is_open = F.col("deal_status") == "WON", F.col("deal_status") == "OPEN"

    def total(cond: Column, amount: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(amount))), F.lit(0)).cast(MONEY)

    return rows.where("company_id IS NOT NULL").groupBy("company_id").agg(
        F.max("company_name").alias("company_name"),
        count_where(won).alias("won_deals_count"), total(won, "closed").alias("won_revenue"),
        count_where(is_open).alias("open_deals_count"), total(is_open, "amount").alias("open_pipeline"),
        F.count("contact").alias("contacts_count"))


def revenue_by_source(stage_deals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Won revenue split equally among the buying company's contacts and summed by their source.

    Contacts created after the deal closed have no share; deals without any
    contact go whole to the NULL source.  Contacts are counted per company and
    source over time, and each deal reads the counts at its closing: deals
    meet sources, never single contacts.  Days are counted first and then the
    times within a day, so a company with very many contacts spreads over tasks.
    """
    deals = latest_deals(stage_deals).where("deal_status = 'WON'").select(
        "deal_id", F.col("primary_company_id").alias("company_id"),
        F.coalesce(F.col("hs_closed_amount_in_home_currency"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.unix_micros("closedate"), F.lit((1 << 63) - 1)).alias("at"))
    arrivals = contacts.select(
        F.explode(company_ids(contacts)).alias("company_id"), F.col("analytics_source").alias("source"),
        F.coalesce(F.unix_micros("created_at"), F.lit(-(1 << 63))).alias("at"))
    arrivals = arrivals.groupBy("company_id", "source", "at").agg(F.count(F.lit(1)).alias("n"))
    asked = deals.join(arrivals.select("company_id", "source").distinct(), "company_id")
    timeline = WorkTables(deals.sparkSession, "revenue-by-source").write(
        arrivals.unionByName(asked, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / DAY_MICROS)))
    days = timeline.groupBy("company_id", "source", "day").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("company_id", "source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("company_id").alias("_company"), F.col("source").alias("_source"), F.col("day").alias("_day"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"))
    # At equal times a contact precedes the deal: rows without revenue sort first.
    so_far = (Window.partitionBy("company_id", "source", "day").orderBy("at", F.col("revenue").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = timeline.withColumn("n", F.coalesce(F.sum("n").over(so_far), F.lit(0))).where("revenue IS NOT NULL").join(
        days, (F.col("company_id") == F.col("_company")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("day") == F.col("_day"))).withColumn(
        "n", F.col("n") + F.col("n_before")).where("n > 0")
    shares = counted.withColumn("share", F.col("revenue") * F.col("n") / F.sum("n").over(Window.partitionBy("deal_id"))).select("deal_id", "source", "share")
    alone = deals.join(shares.select("deal_id").distinct(), "deal_id", "left_anti").select(
        "deal_id", F.lit(None).cast("string").alias("source"), F.col("revenue").alias("share"))
    return shares.unionByName(alone).groupBy("source").agg(
        F.count(F.lit(1)).alias("won_deals_count"), F.sum("share").alias("attributed_revenue"))


def revenue_forecast_monthly(stage_deals: DataFrame, as_of: datetime) -> DataFrame:
    """Expected won revenue of the current month and those after it.

    Revenue of a month comes from deals already open and from deals yet to be
    created.  The first part, ``pipeline_revenue``, weighs each open deal's
    amount by its stage probability in its expected closing month; overdue
    ones count in the current month, undated ones nowhere.  The second,
    ``new_deal_revenue``, is what past months earned on average from deals
    created in that many months before their end, the closing month included.
    """
    deals = latest_deals(stage_deals)
    this_month = month_date(F.lit(as_of))
    months_from = lambda start, end: F.months_between(month_date(end), month_date(start)).cast("int")
    pipeline = deals.where("deal_status = 'OPEN' AND closedate IS NOT NULL").select(
        F.greatest(F.lit(0), months_from(F.lit(as_of), "closedate")).alias("ahead"),
        (F.coalesce("stage_probability", F.lit(0.0)) * F.coalesce(F.col("amount_in_home_currency"), F.lit(0)).cast("double")).alias("pipeline"))
    won = deals.where("deal_status = 'WON'").where(
        (month_date("closedate") < this_month) & (month_date("closedate") >= F.add_months(this_month, -PAST_MONTHS)))
    # A deal that took k months counts for every month at least k ahead.
    took = F.greatest(F.lit(0), months_from("createdate", "closedate"))
    new = won.select(took.alias("took"), F.coalesce(F.col("hs_closed_amount_in_home_currency"), F.lit(0)).cast("double").alias("amount")).where(
        F.col("took") < COMING_MONTHS).select(
        F.explode(F.sequence("took", F.lit(COMING_MONTHS - 1))).alias("ahead"), (F.col("amount") / PAST_MONTHS).alias("new"))
    months = deals.sparkSession.range(COMING_MONTHS).select(F.col("id").cast("int").alias("ahead"))
    rows = months.unionByName(pipeline.where(F.col("ahead") < COMING_MONTHS), allowMissingColumns=True).unionByName(new, allowMissingColumns=True)
    sums = rows.groupBy("ahead").agg(F.coalesce(F.sum("pipeline"), F.lit(0.0)).alias("pipeline_revenue"),
                                     F.coalesce(F.sum("new"), F.lit(0.0)).alias("new_deal_revenue"))
    return sums.select(F.add_months(this_month, F.col("ahead")).alias("forecast_month"), "pipeline_revenue", "new_deal_revenue",
                       (F.col("pipeline_revenue") + F.col("new_deal_revenue")).alias("forecast_revenue"))
