"""Estimate the reliability of each source's death dates by iterative weighted voting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.operators.joins import dimension_join
from feedrecon.plans.source_quality import group_date_claims
from feedrecon.sources.storage import materialize

FULL_WEIGHT = 1000


def _count_source_conflicts(reports: DataFrame) -> DataFrame:
    """Count persons for each distinct grouping of two or more sources by reported death date.

    ``sides`` lists the sources for each date, earliest first. The dates themselves do not affect
    the vote, so persons with the same grouping are evaluated only once.
    """
    claims_by_date = F.sort_array(
        F.collect_list(F.struct("day", F.sort_array("sources").alias("sources")))
    )
    return (
        group_date_claims(reports)
        .groupBy("ss")
        .agg(claims_by_date["sources"].alias("sides"))
        .filter(F.size(F.array_distinct(F.flatten("sides"))) >= 2)
        .groupBy("sides")
        .agg(F.count("*").alias("n_persons"))
    )


def _explode_claims(conflicts: DataFrame) -> DataFrame:
    """Explode to one row per conflict (``contest``), date index (``place``) and ``source``."""
    return (
        conflicts.withColumn("contest", F.monotonically_increasing_id())
        .select("contest", "n_persons", F.posexplode("sides").alias("place", "source"))
        .withColumn("source", F.explode("source"))
    )


def _run_voting_round(weighted_claims: DataFrame) -> DataFrame:
    """Run one vote and return each source's claim count, winning claim count and new weight."""
    support = F.sum("weight").over(Window.partitionBy("contest", "place"))
    winning_index = F.min_by("place", F.struct(-F.col("support"), "place"))
    winning_claims = F.when(
        F.col("place") == F.col("winner"), F.col("n_persons")
    ).otherwise(0)
    new_weight = F.call_function(
        "div", FULL_WEIGHT * (F.col("n_winning") + 1), F.col("n_claims") + 2
    )
    return materialize(
        weighted_claims.repartition("contest")
        .withColumn("support", support)
        .withColumn("winner", winning_index.over(Window.partitionBy("contest")))
        .groupBy("source")
        .agg(
            F.sum("n_persons").alias("n_claims"),
            F.sum(winning_claims).alias("n_winning"),
        )
        .withColumn("weight", new_weight.cast("int"))
    )


def estimate_source_weights(reports: DataFrame, max_rounds: int = 10) -> DataFrame:
    """Return each source's weight out of 1000 after up to ``max_rounds`` votes on death dates.

    All sources start equal and are then reweighted by their smoothed share of winning claims.
    The weights are the only state carried between rounds, so iteration stops once they converge.
    """
    claims = materialize(_explode_claims(_count_source_conflicts(reports)))
    result = _run_voting_round(claims.withColumn("weight", F.lit(FULL_WEIGHT)))
    for _ in range(max_rounds - 1):
        weights = result.select("source", "weight")
        result = _run_voting_round(
            dimension_join(claims, weights, ["source"], "inner", "contest")
        )
        if result.join(weights, weights.columns, "left_anti").isEmpty():
            break
    return result
