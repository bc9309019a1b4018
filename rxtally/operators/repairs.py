"""Detection of malformed ids. Reports match strings exactly, so these ids split groups or drop rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, min_by, struct, translate, trim

from rxtally.functions.conversion import strip_leading_zeros
from rxtally.operators.joins import lookup_join
from rxtally.storage.scratch import materialize


def code_spellings(claims: DataFrame) -> DataFrame:
    """Find ``npi`` and ``ndc`` values that match a more frequent one, ignoring spaces, dashes and leading zeros."""
    variants = (
        claims.unpivot([], ["npi", "ndc"], "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("fills"))
        .withColumn("code", strip_leading_zeros(translate("spelling", " -", "")))
    )
    canonical_codes = variants.groupBy("column_name", "code").agg(
        min_by("spelling", struct(-col("fills"), "spelling")).alias("usual_spelling"),
        F.max("fills").alias("usual_fills"),
    )
    return (
        lookup_join(variants, canonical_codes, ["column_name", "code"])
        .filter(col("spelling") != col("usual_spelling"))
        .drop("code")
    )


def mistyped_reverts(reverts: DataFrame, claims: DataFrame) -> DataFrame:
    """Find distinct reverts that match a claim only after the ids are trimmed and lowercased.

    ``candidates`` is the number of matching claim ids, and ``likely_claim_id`` is the lexicographically smallest.
    """

    def normalize_id(id_col: str) -> Column:
        return lower(trim(id_col)).alias("loose_id")

    keyed_reverts = reverts.select("id", "claim_id", "ts", normalize_id("claim_id"))
    candidates = materialize(
        lookup_join(
            claims.select("id", normalize_id("id")),
            keyed_reverts.select("loose_id").distinct(),
            "loose_id",
        ).distinct(),
        "named-claims",
    )
    unmatched = lookup_join(
        keyed_reverts,
        candidates.select(col("id").alias("claim_id")),
        "claim_id",
        "left_anti",
    )
    suggestions = candidates.groupBy("loose_id").agg(
        F.min("id").alias("likely_claim_id"), count("*").alias("candidates")
    )
    return lookup_join(unmatched, suggestions, "loose_id").drop("loose_id").distinct()
