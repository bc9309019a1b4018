"""Data quality checks for issues that pass validation and are not surfaced by the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    size,
    sort_array,
    when,
    zeroifnull,
)

from rxtally.datasets import CLAIMS, NUMBER, TIME, Dataset, Field
from rxtally.frames import union_with_label
from rxtally.functions.money import money_sum, to_cents
from rxtally.functions.times import whole_days_between
from rxtally.operators.joins import lookup_join
from rxtally.operators.pharmacies import count_listings
from rxtally.operators.validation import is_present, is_valid


def field_profile(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count missing, distinct and suspect values in each required column of unvalidated data.

    Each column is scanned separately, which reads no more Parquet data than one scan and shuffles narrower rows.
    """
    return union_with_label(
        {field.column: _profile_field(raw_df, field) for field in dataset.fields},
        label="column_name",
    )


def _profile_field(raw_df: DataFrame, field: Field) -> DataFrame:
    return raw_df.agg(
        count("*").alias("total_rows"),
        count_if(~is_present(field)).alias("missing"),
        count_distinct(when(is_present(field), col(field.column))).alias(
            "distinct_values"
        ),
        count_if(is_present(field) & _is_suspect_value(field)).alias("doubtful"),
    )


def _is_suspect_value(field: Field) -> Column:
    value = col(field.column)
    if field.type == NUMBER:
        return value <= 0
    if field.type == TIME:
        return value > col("received_at")
    return (value == "") | value.startswith(" ") | value.endswith(" ")


def find_duplicate_ids(events: DataFrame, dataset: Dataset) -> DataFrame:
    """Return duplicate ids. ``versions`` is 1 for exact duplicates and greater for conflicting records."""
    return (
        events.groupBy(*dataset.columns)
        .agg(count("*").alias("copies"))
        .groupBy("id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(col("copies") > 1)
    )


def revert_audit(reverts: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Return each distinct revert with a ``status`` indicating whether it references a valid, earlier claim.

    ``raw_claims`` is unvalidated so that reverts of invalid claims can be distinguished from orphaned reverts.
    """
    claim_times = raw_claims.select(
        col("id").alias("claim_id"), when(is_valid(CLAIMS), col("ts")).alias("valid_ts")
    )
    referenced_claims = (
        lookup_join(
            claim_times, reverts.select("claim_id").distinct(), "claim_id", "left_semi"
        )
        .groupBy("claim_id")
        .agg(count("valid_ts").alias("claim_rows"), F.min("valid_ts").alias("claim_ts"))
    )
    status = (
        when(col("claim_rows").isNull(), "no_claim")
        .when(col("claim_rows") == 0, "invalid_claim")
        .when(col("ts") < col("claim_ts"), "before_claim")
        .otherwise("matched")
    )
    return lookup_join(
        reverts.select("id", "claim_id", "ts").distinct(),
        referenced_claims,
        "claim_id",
        "left",
    ).select(
        "id",
        "claim_id",
        "ts",
        zeroifnull("claim_rows").alias("claim_rows"),
        "claim_ts",
        status.alias("status"),
    )


def pharmacy_list_audit(pharmacies: DataFrame, claims: DataFrame) -> DataFrame:
    """Classify each pharmacy in either input as unlisted, conflicting, repeated, idle or ok."""
    listings = (
        count_listings(pharmacies)
        .groupBy("npi")
        .agg(
            F.sum("listings").alias("list_rows"),
            sort_array(collect_list("chain")).alias("chains"),
        )
    )
    claim_totals = claims.groupBy("npi").agg(
        count("*").alias("fills"), to_cents(money_sum("price")).alias("total_price")
    )
    status = (
        when(col("list_rows") == 0, "unlisted")
        .when(size("chains") > 1, "conflicting")
        .when(col("list_rows") > 1, "repeated")
        .when(col("fills") == 0, "idle")
        .otherwise("ok")
    )
    return (
        listings.join(claim_totals, "npi", "full")
        .fillna(0, ["list_rows", "fills", "total_price"])
        .withColumn("chains", coalesce("chains", array()))
        .withColumn("status", status)
    )


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Count events by ``dataset`` and arrival lag in whole days. Each window partition has one row per lag day."""
    lag_days = whole_days_between(col("ts"), col("received_at")).alias("lag_days")
    running_window = Window.partitionBy("dataset").orderBy("lag_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.groupBy("dataset", lag_days)
        .agg(count("*").alias("events"))
        .withColumn(
            "cumulative_share",
            F.sum("events").over(running_window) / F.sum("events").over(total_window),
        )
    )
