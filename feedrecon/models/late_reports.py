"""Estimate incurred but not reported (IBNR) deaths with the chain-ladder method."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import PLACEHOLDER_KEY, compute_once, parse_day
from feedrecon.functions.periods import month_of
from feedrecon.operators.ordering import first_per_group
from feedrecon.plans.deliveries import get_delivered_reports
from feedrecon.plans.feed import get_keyed_reports


def estimate_expected_deaths(
    reports: DataFrame, listing: DataFrame, first_month: date, n_months: int
) -> DataFrame:
    """Return the persons reported to date and the ``expected`` final count per month of death.

    Only deaths and arrivals within ``n_months`` complete months from ``first_month`` are counted.
    Development factors, the growth in count from one month of delay to the next, are estimated
    from older months. Each recent month is then scaled by its remaining factors.
    """

    def month_index(date_col: str) -> Column:
        return (
            (F.year(date_col) - first_month.year) * 12
            + F.month(date_col)
            - first_month.month
        )

    dated_reports = (
        get_delivered_reports(
            get_keyed_reports(reports.filter(F.col("ss") != PLACEHOLDER_KEY)), listing
        )
        .withColumn("died", compute_once(parse_day("f_dod")))
        .dropna(subset="died")
    )
    month = F.col("month")
    delay = F.col("delay")
    step = F.col("step")
    triangle = (
        first_per_group(dated_reports, ["ss"], ["arrived_at", "row_id"])
        .groupBy(
            month_index("died").alias("month"),
            (month_index("arrived_at") - month_index("died")).alias("delay"),
        )
        .count()
        .filter((month >= 0) & (delay >= 0) & (month + delay < n_months))
    )

    is_observed = month + step + 1 < n_months

    def count_reported_within(max_delay: Column) -> Column:
        monthly_count = F.sum(
            F.when(is_observed & (delay <= max_delay), F.col("count"))
        )
        return F.sum(monthly_count).over(Window.partitionBy(step))

    death_month = month_of(F.add_months(F.lit(first_month), month)).alias("death_month")
    factor_to_ultimate = F.product(F.when(~is_observed, F.col("factor")))
    return (
        triangle.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(n_months - 1)))
        )
        .groupBy(month, step)
        .agg(
            F.sum("count").alias("n_reported"),
            (count_reported_within(step + 1) / count_reported_within(step)).alias(
                "factor"
            ),
        )
        .groupBy(death_month, "n_reported")
        .agg(
            (F.col("n_reported") * F.coalesce(factor_to_ultimate, F.lit(1.0))).alias(
                "expected"
            )
        )
    )
