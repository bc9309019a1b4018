"""Test the physical plan properties that jobs need to scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add, when

from rxtally.operators import audits, billing, metrics, recommendations
from rxtally.operators.events import get_claim_outcomes, without_reverted
from rxtally.operators.joins import prefilter_by_keys
from rxtally.plans import incremental
from rxtally.queries import catalog
from rxtally.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def nothing_is_small(settings):
    """Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


@pytest.mark.parametrize(
    ("operator", "other"),
    [
        (metrics.claim_metrics, "reverts"),
        (without_reverted, "reverts"),
        (billing.month_end_restatement, "reverts"),
        (lambda claims, reverts: audits.revert_audit(reverts, claims), "reverts"),
        (recommendations.top_chains, "pharmacies"),
        (recommendations.savings_at_cheapest_chain, "pharmacies"),
    ],
)
def test_hot_key_triggers_skew_join(spark, nothing_is_small, operator, other):
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 5000).cast("string"))
    start_ts = lit("2025-01-01").cast("timestamp_ntz")
    df = spark.range(60_000, numPartitions=8).select(
        *[key.alias(name) for name in ("id", "claim_id", "npi", "ndc", "chain")],
        *[(F.abs(F.hash("id")) / 100).alias(name) for name in ("price", "quantity")],
        *[
            timestamp_add("SECOND", col("id"), start_ts).alias(name)
            for name in ("ts", "received_at")
        ],
    )
    right_dfs = {
        "reverts": df.select("id", "claim_id", "ts", "received_at"),
        "pharmacies": df.select("npi", "chain"),
    }

    assert "skew=true" in get_final_plan(
        operator(df.drop("claim_id", "chain"), right_dfs[other])
    )


def test_deduplicated_claims_join_reverts_without_extra_shuffle(
    spark, sample_dir, nothing_is_small
):
    plan = get_final_plan(catalog()["net_metrics"](spark, sample_dir))

    assert len(re.findall(r"Exchange hashpartitioning\((?:claim_)?id#", plan)) == 2


def test_tables_bucketed_by_claim_id_join_without_shuffle(
    spark, sample_dir, tmp_path, nothing_is_small
):
    tables = Warehouse(spark, sample_dir)
    for df, key in [(tables.claims(), "id"), (tables.reverts(), "claim_id")]:
        df.write.bucketBy(4, key).saveAsTable(f"by_{key}", path=str(tmp_path / key))

    assert "Exchange" not in get_final_plan(
        get_claim_outcomes(spark.table("by_id"), spark.table("by_claim_id"))
    )


def test_incremental_load_joins_history_without_shuffle(
    spark, sample_dir, tmp_path, nothing_is_small, monkeypatch
):
    new_matches, plans = incremental.new_matches, []
    monkeypatch.setattr(
        incremental,
        "new_matches",
        lambda *args: plans.append(get_final_plan(new_matches(*args)))
        or new_matches(*args),
    )
    claims = Warehouse(spark, sample_dir).claims()
    reverts = Warehouse(spark, sample_dir).reverts()

    result = incremental.run_incremental_loads(
        incremental.MetricsStore(spark, str(tmp_path), buckets=3),
        claims,
        reverts,
        "year",
    )

    assert [(plan.count("SortMergeJoin"), "Exchange" in plan) for plan in plans] == [
        (2, False)
    ] * 2
    assert collect_sorted_rows(result) == collect_sorted_rows(
        metrics.claim_metrics(claims, reverts)
    )
    assert not spark.catalog.listTables(pattern="rxtally*")


@pytest.mark.parametrize(
    "name", ["monthly_top_chains", "cheapest_pharmacies", "top_five_quantities"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(catalog()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["metrics_rollup", "recommendation_changes", "approx_drug_reach", "price_changes"],
)
def test_claims_are_scanned_once_with_validation_pushed_down(
    spark, sample_dir, settings, name
):
    settings({"spark.sql.maxMetadataStringLength": 2000})

    [scan] = [
        line
        for line in get_final_plan(catalog()[name](spark, sample_dir)).splitlines()
        if "claims.parquet" in line
    ]

    assert re.search(r"PushedFilters: \[.*LessThan\(price,Infinity\)", scan)


def test_each_json_record_is_parsed_once(spark, sample_dir):
    plan = get_final_plan(catalog()["file_quality"](spark, sample_dir))

    assert plan.count("from_json(StructField(") == len(["claims", "reverts"])
    assert "Python" not in plan


def test_prefilter_broadcasts_only_within_limit(spark):
    history, batch = spark.range(6), spark.range(4, 8)

    assert collect_sorted_rows(prefilter_by_keys(history, batch, "id", limit=4)) == [
        (4,),
        (5,),
    ]
    assert prefilter_by_keys(history, batch, "id", limit=3) is history
