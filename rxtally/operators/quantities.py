"""Frequency distributions of prescribed quantities per drug."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
)

from rxtally.operators.ordering import with_running_sums


def quantity_counts(claims: DataFrame) -> DataFrame:
    """Count ``fills`` per drug and quantity. Works on batches and streams."""
    return claims.groupBy("ndc", "quantity").agg(count("*").alias("fills"))


def top_quantities(counts: DataFrame, places: int) -> DataFrame:
    """Return each drug's top ``places`` rows of ``quantity_counts`` by fills, breaking ties by smaller quantity."""
    frequency_window = Window.partitionBy("ndc").orderBy(desc("fills"), "quantity")
    return counts.withColumn("place", row_number().over(frequency_window)).filter(
        col("place") <= places
    )


def quantity_lists(counts: DataFrame) -> DataFrame:
    """Collect ``quantity_counts`` into one array per drug, most frequent first, breaking ties by smaller quantity."""
    sorted_counts = sort_array(collect_list(struct(-col("fills"), "quantity")))
    return counts.groupBy("ndc").agg(
        sorted_counts["quantity"].alias("most_prescribed_quantity")
    )


def common_quantities(claims: DataFrame, places: int | None = None) -> DataFrame:
    """Return each drug's distinct quantities, most frequent first, limited to the top ``places`` if given."""
    counts = quantity_counts(claims)
    return quantity_lists(counts if places is None else top_quantities(counts, places))


def quantity_frequency(claims: DataFrame) -> DataFrame:
    """Compute the fill count, frequency rank and share of the drug's fills for each drug and quantity."""
    ranked = with_running_sums(
        quantity_counts(claims),
        ["ndc"],
        [desc("fills"), "quantity"],
        place=lit(1),
        so_far=col("fills"),
    )
    return ranked.select(
        "ndc",
        "quantity",
        "fills",
        col("place").cast("int").alias("frequency_rank"),
        (col("fills") / col("so_far_total")).alias("share"),
        (col("so_far") / col("so_far_total")).alias("cumulative_share"),
    )
