"""Chain-level price comparisons across all drugs, based on median unit prices.

Only claims from listed pharmacies with positive price and quantity are included.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    exp,
    inline,
    least,
    log,
    struct,
    zeroifnull,
)

from rxtally.functions.money import is_priced, money_sum, unit_price
from rxtally.functions.times import month_start
from rxtally.operators.joins import lookup_join
from rxtally.operators.pharmacies import get_primary_chains
from rxtally.operators.prices import previous_month_value
from rxtally.operators.quantiles import exact_quantiles, build_histogram
from rxtally.storage.scratch import materialize, materialize_with_metrics

_SAVINGS_DECIMALS = 4


def compute_price_index(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Compute a chained monthly price index (base 100) for each pharmacy chain.

    The monthly factor is the geometric mean of the price ratios of drugs that the chain also filled in the previous
    month, weighted by their claim counts in both months. A shift towards more expensive drugs does not raise it.
    """
    keys = ["chain", "ndc", "month_start"]
    claims_with_month = _priced_claims_with_chain(claims, pharmacies).withColumn(
        "month_start", month_start(col("ts"))
    )
    price_changes = exact_quantiles(
        build_histogram(claims_with_month, keys, unit_price()), keys, price=0.5
    ).withColumns(
        {
            "log_ratio": log("price")
            - log(previous_month_value("price", "chain", "ndc")),
            "both_months": col("weight")
            + previous_month_value("weight", "chain", "ndc"),
        }
    )
    monthly_factors = price_changes.groupBy("chain", "month_start").agg(
        count("both_months").alias("matched_drugs"),
        (F.sum(col("both_months") * col("log_ratio")) / F.sum("both_months")).alias(
            "log_factor"
        ),
    )
    cum_log_factor = F.sum(zeroifnull("log_factor")).over(
        Window.partitionBy("chain").orderBy("month_start")
    )
    index_df = monthly_factors.withColumns(
        {"monthly_factor": exp("log_factor"), "price_index": 100 * exp(cum_log_factor)}
    )
    return index_df.drop("log_factor")


def select_preferred_network(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Greedily select chains by highest marginal savings, until no remaining chain reduces the cost.

    All units of a drug are costed at the minimum of the market price and the selected chains' prices. Ties are broken
    by chain name. Each iteration scans one row per drug and collects only the best chain to the driver.
    """
    drug_offers, metrics = materialize_with_metrics(
        _offers_per_drug(_priced_claims_with_chain(claims, pharmacies)),
        "offers",
        cost=money_sum(col("units") * col("market_price")),
    )
    selections, cost = [], metrics["cost"]
    while best := _find_best_next_chain(
        drug_offers, [chain for chain, *_ in selections]
    ).first():
        cost -= best.savings
        selections.append((best.chain, len(selections) + 1, best.savings, cost))
    schema = "chain string, join_order int, added_savings double, network_cost double"
    return claims.sparkSession.createDataFrame(selections, schema)


def _priced_claims_with_chain(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    return lookup_join(
        claims.filter(is_priced()), get_primary_chains(pharmacies), "npi"
    )


def _offers_per_drug(claims: DataFrame) -> DataFrame:
    """Return ``units``, ``market_price`` and ``offers`` (the median price at each chain that fills it) per drug."""
    counts = claims.groupBy("ndc", "chain", unit_price().alias("value"))
    counts = materialize(
        counts.agg(count("*").alias("weight"), F.sum("quantity").alias("units")),
        "chain-prices",
    )
    market_histogram = counts.groupBy("ndc", "value").agg(
        F.sum("weight").alias("weight")
    )
    offers = exact_quantiles(counts.drop("units"), ["ndc", "chain"], price=0.5).groupBy(
        "ndc"
    )
    return (
        offers.agg(collect_list(struct("chain", "price")).alias("offers"))
        .join(exact_quantiles(market_histogram, ["ndc"], market_price=0.5), "ndc")
        .join(counts.groupBy("ndc").agg(F.sum("units").alias("units")), "ndc")
    )


def _find_best_next_chain(
    drug_offers: DataFrame, selected_chains: list[str]
) -> DataFrame:
    network_offers = F.filter(
        "offers", lambda offer: offer["chain"].isin(selected_chains)
    )
    current_price = least("market_price", array_min(network_offers["price"]))
    rounded_savings = F.round("savings", _SAVINGS_DECIMALS)
    return (
        drug_offers.withColumn("paid", current_price)
        .select("units", "paid", inline("offers"))
        .filter(col("price") < col("paid"))
        .groupBy("chain")
        .agg(money_sum(col("units") * (col("paid") - col("price"))).alias("savings"))
        .filter(rounded_savings > 0)
        .orderBy(rounded_savings.desc(), "chain")
    )
