"""Hand-worked cases for marts and KPIs on small frames built in the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from crmpulse.operators.ranking import global_row_number
from crmpulse.plans import marketing, sales, support


def test_satisfaction_classes(spark):
    day = 1.0
    rows = [(1, True, False, day), (2, True, False, day + 1 / 86_400_000), (3, True, False, 3.0),
            (4, True, False, 3.0 + 1 / 86_400_000), (5, True, True, 0.5), (6, False, False, None)]
    df = spark.createDataFrame(rows, "id int, closed boolean, reopened boolean, days double")
    got = {r.id: r.c for r in df.select("id", support.satisfaction_proxy(
        F.col("closed"), F.col("reopened"), F.col("days")).alias("c")).collect()}
    assert got == {1: "HIGH", 2: "MEDIUM", 3: "MEDIUM", 4: "LOW", 5: "LOW", 6: "LOW"}


def test_satisfaction_global_on_no_tickets(spark):
    empty = spark.createDataFrame([], "satisfaction_proxy string, is_customer_ticket boolean")
    row = support.satisfaction_proxy_global(empty).collect()[0]
    assert row.tickets_total == 0 and row.high_count == 0 and row.high_ratio is None
    assert row.tickets_total_customers == 0 and row.low_ratio_customers is None


def test_prior_year_uses_the_same_month_not_the_previous_row(spark):
    leads = spark.createDataFrame(
        [(1, datetime(2023, 3, 5)), (2, datetime(2023, 3, 9)), (3, datetime(2024, 3, 1)),
         (4, datetime(2024, 3, 2)), (5, datetime(2024, 3, 3)), (6, datetime(2023, 9, 1))],
        "contact_pk long, became_lead_at timestamp")
    got = {r.month_start: r for r in marketing.leads_generated_monthly(leads).collect()}
    march = got[datetime(2024, 3, 1)]
    assert (march.leads_count, march.leads_count_prev_year, march.leads_diff_vs_py) == (3, 2, 1)
    assert march.leads_diff_ratio_vs_py == 0.5
    assert got[datetime(2023, 3, 1)].leads_count_prev_year is None


def _goal(goal_id, owner, start, end, target):
    return (goal_id, "g", "sales_quota", None, None, start, end, start.year, start.month, end.year, end.month,
            owner, None, None, None, False, target, None, None, None)


GOAL_COLS = ("goal_id long, goal_name string, goal_type string, status string, outcome string, start_at timestamp, "
             "end_at timestamp, start_year int, start_month int, end_year int, end_month int, owner_id long, "
             "owner_email string, owner_first_name string, owner_last_name string, owner_is_archived boolean, "
             "target_amount_home_currency decimal(20,6), kpi_value decimal(20,6), kpi_progress_percent double, "
             "currency_code string")


def test_goal_period_is_half_open_and_repeated_deal_rows_add_up(spark):
    from decimal import Decimal
    start, end = datetime(2024, 1, 1), datetime(2025, 1, 1)
    goals = spark.createDataFrame([_goal(1, 10, start, end, Decimal(200)), _goal(2, 10, start, end, Decimal(0)),
                                   _goal(3, None, start, end, None)], GOAL_COLS)
    deals = spark.createDataFrame(
        [(100, 10, "WON", start, Decimal(100)), (100, 10, "WON", start, Decimal(100)),
         (101, 10, "WON", end, Decimal(50)), (102, 10, "LOST", start, Decimal(70))],
        "deal_id long, owner_id long, deal_status string, closed_at timestamp, "
        "hs_closed_amount_in_home_currency decimal(20,6)")
    got = {r.goal_id: r for r in sales.goals_vs_actual(goals, deals).collect()}
    assert got[1].won_deals_count == 1 and float(got[1].won_amount_home_currency) == 200.0
    assert got[1].attainment_ratio == 1.0 and float(got[1].attainment_delta) == 0.0
    assert got[2].attainment_ratio is None and float(got[2].attainment_delta) == 200.0
    assert got[3].won_deals_count == 0 and float(got[3].won_amount_home_currency) == 0.0
    assert got[3].attainment_delta is None


def test_monthly_goal_targets_spread_and_reversed(spark):
    from decimal import Decimal
    rows = [(1, "q", "sales_quota", 5, datetime(2024, 1, 15), datetime(2024, 3, 1), Decimal(300)),
            (2, "r", "sales_quota", 5, datetime(2024, 3, 1), datetime(2024, 1, 15), Decimal(300))]
    goals = spark.createDataFrame(rows, "goal_id long, goal_name string, goal_type string, owner_id long, "
                                        "start_datetime timestamp, end_datetime timestamp, "
                                        "target_amount_home_currency decimal(20,6)")
    got = sales.monthly_goal_targets(goals).collect()
    assert sorted((r.goal_id, str(r.goal_month), r.monthly_target_amount) for r in got) == [
        (1, "2024-01-01", 100.0), (1, "2024-02-01", 100.0), (1, "2024-03-01", 100.0)]


def test_global_row_number_matches_a_sort(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("contact_id"), (F.col("id") % 7 * (F.col("id") % 3)).alias("score"))
    ranked = global_row_number(df, [F.col("score").desc(), F.col("contact_id").asc()], "rank", partitions=6)
    got = [(r.contact_id, r["rank"]) for r in ranked.collect()]
    expected = sorted(((r.contact_id, r.score) for r in df.collect()), key=lambda x: (-x[1], x[0]))
    assert sorted(got, key=lambda x: x[1]) == [(cid, i + 1) for i, (cid, _) in enumerate(expected)]


def test_ticket_resolution_aligns_created_and_closed_months(spark):
    rows = [(datetime(2024, 1, 10), True, datetime(2024, 2, 2))]
    mart = spark.createDataFrame(rows, "created_at timestamp, is_closed boolean, closed_at timestamp")
    got = [(r.month_start, r.tickets_created_count, r.tickets_closed_count, r.tickets_resolution_rate)
           for r in support.ticket_resolution_monthly(mart).collect()]
    assert got == [(datetime(2024, 1, 1), 1, 0, 0.0), (datetime(2024, 2, 1), 0, 1, None)]


def test_post_sale_activity_counts_engagement_owner_and_contact_owner(spark):
    from crmpulse.plans.activity import post_sale_activity
    conv = datetime(2024, 5, 1, 12)
    links = spark.createDataFrame([("CALL", "1", "55", conv, False, 2), ("CALL", "2", "55", conv - timedelta(seconds=1), False, 2)],
                                  "engagement_type string, engagement_id string, contact_id string, "
                                  "activity_ts timestamp, completed boolean, owner_id long")
    leads = spark.createDataFrame([(55, 55, "c@x.test", "C", "owner1@x.test", conv)],
                                  "contact_pk long, contact_id long, email string, full_name string, "
                                  "owner_email string, became_customer_at timestamp")
    rows = post_sale_activity(links, leads).collect()
    assert len(rows) == 1 and rows[0].owner_id == 2 and rows[0].owner_email == "owner1@x.test"
    assert rows[0].calls_post_sale_count == 1 and rows[0].tasks_post_sale_completion_ratio is None
