"""Resolve identities by name and birth date when the person key is wrong, mistyped or missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.agreement import build_master_identity
from feedrecon.functions.fields import (
    clean_name,
    compute_once,
    holds,
    parse_day,
    normalize_person_key,
)
from feedrecon.functions.periods import day_of
from feedrecon.operators.components import connected_components
from feedrecon.operators.diff import anti_join
from feedrecon.operators.joins import skew_join
from feedrecon.operators.near_match import one_edit_candidates
from feedrecon.plans.feed import select_best_per_key, get_keyed_reports
from feedrecon.plans.master import with_feed_key, is_entered
from feedrecon.sources.storage import materialize

# Two strings become a candidate pair when about three quarters of their characters match.
_SIGNATURE_WINDOWS = 4

# Prefixes for graph node IDs. Key nodes sort first, so they are chosen as hubs.
_KEY_NODE, _IDENTITY_NODE = "#", "@"


def check_identities(pending: DataFrame, master: DataFrame) -> DataFrame:
    """Check whether each record pending a death entry matches its report's names and birth date."""
    reported_identities = pending.select("ss", "row_id", "ln", "fn", "db")
    checks = {
        "same_last": clean_name("ln") == clean_name("last_name"),
        "same_first": clean_name("fn") == clean_name("first_name"),
        "same_birth": parse_day("db") == day_of("born"),
    }
    n_mismatches = sum(holds(~F.col(name)).cast("int") for name in checks)
    return (
        skew_join(with_feed_key(master), reported_identities, ["ss"], "inner", "rec_no")
        .withColumns(checks)
        .select("rec_no", "ss", "row_id", *checks, (n_mismatches >= 2).alias("suspect"))
    )


def _classify_typo(actual: Column, expected: Column) -> Column:
    """Classify the edit between two equal-length strings as ``substitution``, ``swap`` or null."""

    def is_transposed_at(position: Column) -> Column:
        return (
            F.overlay(actual, F.reverse(F.substring(actual, position, 2)), position)
            == expected
        )

    distance = F.levenshtein(actual, expected)
    is_transposition = F.exists(
        F.sequence(F.lit(1), F.length(actual) - 1), is_transposed_at
    )
    return F.when(distance == 1, "substitution").when(
        (distance == 2) & is_transposition, "swap"
    )


def find_near_key_matches(reports: DataFrame, master: DataFrame) -> DataFrame:
    """For each unmatched key, find records with the same birth date and an SSN one typo away."""
    records = master.select("rec_no", "ssn", "last_name", day_of("born").alias("born"))
    unmatched_reports = anti_join(
        select_best_per_key(get_keyed_reports(reports)), with_feed_key(records), "ss"
    )
    probes = materialize(
        unmatched_reports.select("ss", "ln", parse_day("db").alias("born"))
    )
    candidates = one_edit_candidates(
        probes,
        records,
        ["born"],
        ("ss", "ssn"),
        ("ss", "rec_no"),
        _SIGNATURE_WINDOWS,
        same_length=True,
    )
    return (
        candidates.select(
            "ss",
            "rec_no",
            "ssn",
            compute_once(_classify_typo(F.col("ss"), F.col("ssn"))).alias("kind"),
            holds(clean_name("ln") == clean_name("last_name")).alias("same_last"),
        )
        .dropna(subset="kind")
        .distinct()
    )


def match_keyless_reports(reports: DataFrame, master: DataFrame) -> DataFrame:
    """Match each report without a usable key to the record with its birth date and closest names.

    The combined edit distance of the first and last names must be at most one. Records with the
    same identity are grouped and counted, so each identity is compared only once.
    """
    keyless_reports = reports.filter(normalize_person_key("ss").isNull()).select(
        "row_id",
        parse_day("db").alias("born"),
        clean_name("ln").alias("ln"),
        clean_name("fn").alias("fn"),
    )
    identities = master.groupBy(
        day_of("born").alias("born"),
        clean_name("last_name").alias("last_name"),
        clean_name("first_name").alias("first_name"),
    ).agg(F.min("rec_no").alias("rec_no"), F.count("*").alias("n_records"))
    candidates = one_edit_candidates(
        materialize(keyless_reports).withColumn("reported", F.concat("ln", "fn")),
        identities.withColumn("recorded", F.concat("last_name", "first_name")),
        ["born"],
        ("reported", "recorded"),
        ("row_id", "rec_no"),
        _SIGNATURE_WINDOWS,
    )
    distance = F.levenshtein("ln", "last_name") + F.levenshtein("fn", "first_name")
    return (
        candidates.select("row_id", "rec_no", "n_records", distance.alias("distance"))
        .filter(F.col("distance") <= 1)
        .distinct()
        .groupBy("row_id")
        .agg(
            F.min_by("rec_no", F.struct("distance", "rec_no")).alias("rec_no"),
            F.min("distance").alias("distance"),
            F.sum("n_records").alias("n_candidates"),
        )
    )


def find_unentered_duplicates(master: DataFrame) -> DataFrame:
    """Find the records of unentered persons whose names and birth date match an entered death.

    Such a person probably has two SSNs in the master, and the feed reports only one. Each row
    includes the first matching death (``twin_rec_no``, ``twin_ssn``, ``died``) and the match count.
    """
    identity_fields = ["last", "first", "born"]
    identity_records = master.select(
        "rec_no",
        "ssn",
        "died",
        "entered_date",
        *(build_master_identity()[field].alias(field) for field in identity_fields),
    )
    deaths = (
        identity_records.dropna(subset=["died", "entered_date"])
        .groupBy(*identity_fields)
        .agg(
            F.min(F.struct("rec_no", "ssn", "died")).alias("twin"),
            F.count("*").alias("n_twins"),
        )
    )
    duplicates = materialize(
        skew_join(
            identity_records.filter(~is_entered()),
            deaths,
            identity_fields,
            "inner",
            "rec_no",
        ).select(
            "rec_no",
            "ssn",
            F.col("twin.rec_no").alias("twin_rec_no"),
            F.col("twin.ssn").alias("twin_ssn"),
            "twin.died",
            "n_twins",
        )
    )
    entered_keys = master.filter(is_entered()).select("ssn").distinct()
    return skew_join(duplicates, entered_keys, ["ssn"], "left_anti", "rec_no").select(
        *duplicates.columns
    )


def cluster_reports(reports: DataFrame) -> DataFrame:
    """Cluster reports into connected components linked by shared keys or identities.

    Each report maps to one node: its key or, if that is missing, its identity (first name, last
    name and birth date). Nodes that share an identity each get an edge to that identity's minimum
    node, so the graph scales with the number of conflicts rather than the number of reports.
    """
    last_name = clean_name("ln")
    identity = F.concat(
        F.lit(_IDENTITY_NODE),
        F.unix_date(parse_day("db")).cast("string"),
        F.lit(":"),
        F.length(last_name).cast("string"),
        F.lit(":"),
        last_name,
        clean_name("fn"),
    )
    node = F.coalesce(F.concat(F.lit(_KEY_NODE), normalize_person_key("ss")), identity)
    report_nodes = materialize(
        reports.select("row_id", node.alias("node"), identity.alias("identity"))
    )
    node_identities = materialize(
        report_nodes.groupBy("node", "identity").agg(
            F.min("row_id").alias("cluster_id"), F.count("*").alias("n_rows")
        )
    ).filter(F.col("node").isNotNull())

    nodes_with_identity = node_identities.filter(F.col("identity").isNotNull())
    shared_identities = (
        nodes_with_identity.groupBy("identity")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n_nodes"))
        .filter(F.col("n_nodes") > 1)
    )
    edges = skew_join(
        nodes_with_identity, shared_identities, ["identity"], "inner", "node"
    )

    cluster_aggs = [
        F.min("cluster_id").alias("cluster_id"),
        F.sum("n_rows").alias("n_rows"),
    ]
    nodes = materialize(
        node_identities.groupBy("node")
        .agg(*cluster_aggs)
        .join(connected_components(edges, "node", "hub"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    cluster_stats = nodes.groupBy("component").agg(
        *cluster_aggs, F.count_if(F.col("node").startswith(_KEY_NODE)).alias("n_keys")
    )
    node_clusters = skew_join(
        nodes.select("node", "component"), cluster_stats, ["component"], "inner", "node"
    )
    return skew_join(report_nodes, node_clusters, ["node"], "left", "row_id").select(
        "row_id",
        F.coalesce("cluster_id", "row_id").alias("cluster_id"),
        F.coalesce("n_rows", F.lit(1)).alias("n_rows"),
        F.coalesce("n_keys", F.lit(0)).alias("n_keys"),
    )
