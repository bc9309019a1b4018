"""Price rankings and recommendations of the cheapest chains for each drug.

Claims are first aggregated into *chain totals*, one row per drug and chain. Downstream steps, including
ranking, scale with the size of the drug catalogue and pharmacy list rather than the number of claims.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    rank,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    unix_date,
    var_samp,
    when,
    zeroifnull,
)

from rxtally.functions.money import (
    round_for_comparison,
    is_priced,
    money_sum,
    to_cents,
    unit_price,
)
from rxtally.functions.times import month_start, timestamp_ntz_lit
from rxtally.operators.events import get_unreverted_claims
from rxtally.operators.joins import lookup_join
from rxtally.operators.metrics import mean_unit_price, price_aggregates
from rxtally.operators.pharmacies import (
    chain_periods,
    count_listings,
    filter_listed_pharmacies,
    with_chain_at_fill_time,
)
from rxtally.operators.quantiles import exact_quantiles
from rxtally.operators.quantities import top_quantities, quantity_counts
from rxtally.storage.scratch import materialize

DEFAULT_TOP_N_CHAINS = 2


def chain_totals(
    claims: DataFrame, pharmacies: DataFrame, *extra_group_cols: Column | str
) -> DataFrame:
    """Aggregate price totals per drug and chain from batch or streaming claims.

    Each claim is weighted by its pharmacy's listing count, so claims from unlisted pharmacies are excluded.
    """
    weight = col("listings")
    return (
        lookup_join(claims, count_listings(pharmacies), "npi")
        .groupBy("ndc", "chain", *extra_group_cols)
        .agg(
            F.sum(weight).alias("fills"),
            F.sum(weight * col("price")).alias("price_sum"),
            F.sum(weight * unit_price()).alias("unit_price_sum"),
            F.sum(when(col("quantity") != 0, weight)).alias("unit_price_count"),
        )
    )


def rank_by_price(
    totals: DataFrame,
    places: int | None = None,
    within: Sequence[str] = ("ndc",),
    seller: str = "chain",
    price: Column | None = None,
) -> DataFrame:
    """Add ``price_rank`` and the rounded ``avg_price``, keeping the top ``places`` rows per ``within`` group.

    Rows are ranked by ``price`` (default: mean unit price) in ascending order with nulls last. Ties are
    broken by the ``seller`` column.
    """
    price = mean_unit_price() if price is None else price
    price_window = Window.partitionBy(*within).orderBy(
        round_for_comparison(price).asc_nulls_last(), seller
    )
    ranked = totals.withColumns(
        {"price_rank": row_number().over(price_window), "avg_price": to_cents(price)}
    )
    return ranked if places is None else ranked.filter(col("price_rank") <= places)


def recommend(totals: DataFrame, places: int = DEFAULT_TOP_N_CHAINS) -> DataFrame:
    """Aggregate chain totals into one row per drug, listing its cheapest chains as (name, avg_price) structs."""
    chain_price = struct(col("chain").alias("name"), "avg_price")
    return (
        rank_by_price(totals, places)
        .groupBy("ndc")
        .agg(_collect_by_rank(chain_price).alias("chain"))
    )


def _collect_by_rank(value: Column, condition: Column | None = None) -> Column:
    entry = struct("price_rank", value.alias("value"))
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["value"]


def _rank_chains(
    totals: DataFrame, places: int, within: Sequence[str] = ("ndc",)
) -> DataFrame:
    return rank_by_price(totals, places, within).select(
        *within, "price_rank", "chain", "fills", "avg_price"
    )


def top_chains(
    claims: DataFrame, pharmacies: DataFrame, places: int = DEFAULT_TOP_N_CHAINS
) -> DataFrame:
    """Return the chains with the lowest average unit price for each drug."""
    return recommend(chain_totals(claims, pharmacies), places)


def chain_price_ranking(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Return every chain's fill count, average unit price and price rank for each drug."""
    ranked = rank_by_price(chain_totals(claims, pharmacies))
    return ranked.select("ndc", "chain", "fills", "avg_price", "price_rank")


def net_top_chains(
    claims: DataFrame,
    reverts: DataFrame,
    pharmacies: DataFrame,
    places: int = DEFAULT_TOP_N_CHAINS,
) -> DataFrame:
    """Return the cheapest chains based on unreverted claims, after deduplicating claims and listings."""
    unique_listings = pharmacies.select("npi", "chain").distinct()
    return _rank_chains(
        chain_totals(get_unreverted_claims(claims, reverts), unique_listings), places
    )


def monthly_top_chains(
    claims: DataFrame, pharmacies: DataFrame, places: int = DEFAULT_TOP_N_CHAINS
) -> DataFrame:
    """Return the cheapest chains for each drug and fill month."""
    totals = chain_totals(
        claims, pharmacies, month_start(col("ts")).alias("month_start")
    )
    return _rank_chains(totals, places, ("ndc", "month_start"))


def top_chains_at_fill_time(
    claims: DataFrame,
    pharmacies: DataFrame,
    updates: DataFrame,
    places: int = DEFAULT_TOP_N_CHAINS,
) -> DataFrame:
    """Return the cheapest chains, attributing each claim to its pharmacy's chain as of the fill time."""
    claims_with_chain = with_chain_at_fill_time(
        claims, chain_periods(pharmacies, updates)
    )
    return _rank_chains(
        claims_with_chain.groupBy("ndc", "chain").agg(*price_aggregates()), places
    )


def top_chains_at_common_quantity(
    claims: DataFrame, pharmacies: DataFrame, places: int = DEFAULT_TOP_N_CHAINS
) -> DataFrame:
    """Return the chains with the lowest average total price at each drug's most common quantity."""
    dispensed_claims = claims.filter(col("quantity") > 0)
    modal_quantities = top_quantities(
        quantity_counts(dispensed_claims), places=1
    ).select("ndc", "quantity")
    totals = chain_totals(dispensed_claims, pharmacies, "quantity").join(
        modal_quantities, ["ndc", "quantity"]
    )
    return rank_by_price(totals, places, price=col("price_sum") / col("fills")).select(
        "ndc",
        "price_rank",
        "quantity",
        "chain",
        "fills",
        col("avg_price").alias("avg_total_price"),
    )


def cheapest_pharmacies(
    claims: DataFrame, pharmacies: DataFrame, places: int = 5
) -> DataFrame:
    """Return the listed pharmacies with the lowest average unit price for each drug."""
    totals = (
        claims.filter(col("quantity") != 0)
        .groupBy("ndc", "npi")
        .agg(*price_aggregates())
    )
    ranked = rank_by_price(
        filter_listed_pharmacies(totals, pharmacies), places, seller="npi"
    )
    return ranked.select("ndc", "price_rank", "npi", "fills", "avg_price")


def rolling_chain_prices(
    claims: DataFrame, pharmacies: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute fills and average unit price per drug and chain over the ``window_days`` ending on each fill date.

    The window slides over daily totals, so a drug and chain have at most one row per calendar day.
    """
    daily_totals = chain_totals(
        claims, pharmacies, col("ts").cast("date").alias("fill_date")
    )
    window = (
        Window.partitionBy("ndc", "chain")
        .orderBy(unix_date("fill_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(window)
        for name in ("fills", "unit_price_sum", "unit_price_count")
    }
    return daily_totals.withColumns(rolling_sums).select(
        "ndc",
        "chain",
        "fill_date",
        "fills",
        to_cents(mean_unit_price()).alias("avg_price"),
    )


def recommendation_changes(
    claims: DataFrame,
    pharmacies: DataFrame,
    earlier_run: date,
    places: int = DEFAULT_TOP_N_CHAINS,
) -> DataFrame:
    """Return drugs whose recommended chains differ from those based on claims received before ``earlier_run``.

    Claims are scanned once: totals from before that date contribute to both runs, later ones only to the new run.
    """
    was_known = (col("received_at") < timestamp_ntz_lit(earlier_run)).alias("was_known")
    run_labels = when(col("was_known"), lit(["old", "new"])).otherwise(lit(["new"]))
    totals = (
        chain_totals(claims, pharmacies, was_known)
        .withColumn("run", explode(run_labels))
        .groupBy("ndc", "run", "chain")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("unit_price_sum", "unit_price_count")
            ]
        )
    )
    aggs = [
        _collect_by_rank(col("chain"), col("run") == run).alias(f"{run}_chains")
        for run in ("old", "new")
    ]
    return (
        rank_by_price(totals, places, within=("ndc", "run"))
        .groupBy("ndc")
        .agg(*aggs)
        .filter(col("old_chains") != col("new_chains"))
    )


def recommendation_backtest(
    claims: DataFrame, pharmacies: DataFrame, places: int = DEFAULT_TOP_N_CHAINS
) -> DataFrame:
    """Backtest the recommendations as of the start of each month against that month's actual prices.

    Recommendations use only claims received before the month starts. ``cheaper_chains`` counts the chains with a
    lower actual price. It and ``actual_price`` are null if the recommended chain did not fill the drug that month.
    """
    months = [
        month_start(col("ts")).alias("month_start"),
        month_start(col("received_at")).alias("received_in"),
    ]
    totals = materialize(
        chain_totals(claims.filter(col("quantity") != 0), pharmacies, *months),
        "monthly-totals",
    )
    group_keys = ["ndc", "month_start"]

    def sum_by_chain(df: DataFrame, month_col: str) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("unit_price_sum", "unit_price_count")
        ]
        return df.groupBy("ndc", month_col, "chain").agg(*sums)

    actual_totals = sum_by_chain(totals, "month_start")
    best_prices = actual_totals.groupBy(*group_keys).agg(
        to_cents(F.min(mean_unit_price())).alias("best_price")
    )
    history = sum_by_chain(totals, "received_in").join(
        best_prices.select(*group_keys), "ndc"
    )
    recommended = rank_by_price(
        sum_by_chain(history.filter("received_in < month_start"), "month_start"),
        places,
        group_keys,
    )
    price_window = Window.partitionBy(*group_keys).orderBy(
        round_for_comparison(mean_unit_price())
    )
    actual_prices = actual_totals.select(
        *group_keys,
        "chain",
        col("unit_price_count").alias("fills"),
        to_cents(mean_unit_price()).alias("actual_price"),
        (rank().over(price_window) - 1).cast("long").alias("cheaper_chains"),
    )
    return (
        recommended.join(best_prices, group_keys)
        .join(actual_prices, [*group_keys, "chain"], "left")
        .select(
            *group_keys,
            "price_rank",
            "chain",
            col("avg_price").alias("shown_price"),
            zeroifnull("fills").alias("fills"),
            "actual_price",
            "best_price",
            "cheaper_chains",
        )
    )


def savings_at_cheapest_chain(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Sum the amount paid above the cheapest chain's average unit price for each drug.

    The best prices are materialized first so that their small size is known and the join avoids shuffling claims.
    """
    priced_claims = claims.filter(is_priced())
    best_prices = rank_by_price(
        chain_totals(priced_claims, pharmacies), places=1
    ).select("ndc", "chain", mean_unit_price().alias("best_price"))
    overpayment = greatest(col("price") - col("quantity") * col("best_price"), lit(0.0))
    return (
        lookup_join(priced_claims, materialize(best_prices, "best-prices"), "ndc")
        .groupBy("ndc", "chain")
        .agg(
            count("*").alias("fills"),
            to_cents(money_sum("price")).alias("total_price"),
            to_cents(money_sum(overpayment)).alias("savings"),
        )
    )


def median_top_chains(
    claims: DataFrame, pharmacies: DataFrame, places: int = DEFAULT_TOP_N_CHAINS
) -> DataFrame:
    """Return the cheapest chains by median unit price, which is robust to a mistyped or negative price."""
    price_counts = (
        lookup_join(claims.filter(is_priced()), count_listings(pharmacies), "npi")
        .groupBy("ndc", "chain", unit_price().alias("value"))
        .agg(F.sum("listings").alias("weight"))
    )
    medians = exact_quantiles(price_counts, ["ndc", "chain"], median=0.5)
    return rank_by_price(medians, places, price=col("median")).select(
        "ndc",
        "price_rank",
        "chain",
        col("weight").alias("fills"),
        col("avg_price").alias("median_price"),
    )


def recommendation_margins(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Compute the unit price gap between the two cheapest chains for each drug with at least two priced chains.

    Uses claims with a positive price and quantity, weighted by their pharmacy's listing count.
    ``standard_error`` is the standard error of the gap (``lead``), and is null if either chain has a single claim.
    A gap of less than two standard errors may be due to chance.
    """
    weight = col("listings")
    chain_stats = (
        lookup_join(claims.filter(is_priced()), count_listings(pharmacies), "npi")
        .groupBy("ndc", "chain")
        .agg(
            (F.sum(weight * unit_price()) / F.sum(weight)).alias("mean"),
            (var_samp(unit_price()) * F.sum(weight**2) / F.sum(weight) ** 2).alias(
                "variance_of_mean"
            ),
        )
    )
    cheapest = col("leaders")[0]
    runner_up = col("leaders")[1]
    return (
        rank_by_price(chain_stats, places=2, price=col("mean"))
        .groupBy("ndc")
        .agg(
            _collect_by_rank(struct("chain", "mean", "variance_of_mean")).alias(
                "leaders"
            )
        )
        .filter(size("leaders") == 2)
        .select(
            "ndc",
            cheapest["chain"].alias("chain"),
            runner_up["chain"].alias("runner_up"),
            (runner_up["mean"] - cheapest["mean"]).alias("lead"),
            sqrt(cheapest["variance_of_mean"] + runner_up["variance_of_mean"]).alias(
                "standard_error"
            ),
        )
    )
