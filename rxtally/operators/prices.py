"""Drug price distributions, trends and discount opportunities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from rxtally.functions.money import (
    round_for_comparison,
    is_priced,
    log_unit_price,
    money_sum,
    to_cents,
    unit_price,
)
from rxtally.functions.times import month_start
from rxtally.operators.events import (
    get_claim_outcomes,
    is_reverted,
    get_unreverted_claims,
    deduplicate_claims,
)
from rxtally.operators.joins import lookup_join
from rxtally.operators.metrics import claim_metrics, price_aggregates
from rxtally.operators.ordering import with_lag, with_running_sums
from rxtally.operators.quantiles import exact_quantiles, build_histogram
from rxtally.storage.scratch import materialize


def unit_price_quantiles(claims: DataFrame, **probabilities: float) -> DataFrame:
    """Compute ``fills`` and exact unit price quantiles per drug, over claims with positive price and quantity."""
    histogram = build_histogram(claims.filter(is_priced()), ["ndc"], unit_price())
    return exact_quantiles(histogram, ["ndc"], **probabilities).withColumnRenamed(
        "weight", "fills"
    )


def compute_median_prices(claims: DataFrame) -> DataFrame:
    """Compute each drug's exact ``median_price`` per unit, materialized so join planning has an accurate size."""
    return materialize(
        unit_price_quantiles(claims, median_price=0.5).drop("fills"), "median-prices"
    )


def price_spread(claims: DataFrame) -> DataFrame:
    """Compute the minimum, quartiles and maximum of each drug's unit price."""
    return unit_price_quantiles(
        claims,
        min_price=0.0,
        p25_price=0.25,
        median_price=0.5,
        p75_price=0.75,
        max_price=1.0,
    )


def with_price_ratio(claims: DataFrame, medians: DataFrame) -> DataFrame:
    """Divide each claim's unit price by its median from ``compute_median_prices``. Works on batches and streams."""
    return lookup_join(claims.filter(col("quantity") != 0), medians, "ndc").select(
        "id",
        "npi",
        "ndc",
        "ts",
        unit_price().alias("unit_price"),
        "median_price",
        try_divide(unit_price(), "median_price").alias("price_ratio"),
    )


def price_outliers(claims: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return the claims whose unit price is more than ``factor`` times above or below their drug's median."""
    ratio = round_for_comparison(col("price_ratio"))
    return with_price_ratio(claims, compute_median_prices(claims)).filter(
        (ratio > factor) | (ratio < 1 / factor)
    )


def price_changes(claims: DataFrame) -> DataFrame:
    """Return the claims whose unit price, rounded to cents, differs from the pharmacy's previous one for the drug."""
    prices = (
        deduplicate_claims(claims)
        .filter(is_priced())
        .select("id", "npi", "ndc", "ts", to_cents(unit_price()).alias("unit_price"))
    )
    lagged_prices = with_lag(
        prices,
        ["npi", "ndc"],
        ["ts", "id"],
        {"previous_price": "unit_price", "previous_ts": "ts"},
    )
    return lagged_prices.filter(col("unit_price") != col("previous_price"))


def monthly_drug_trends(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Compute monthly metrics per drug, with the change in ``avg_price`` from the previous calendar month."""
    claims_with_month = claims.withColumn("month_start", month_start(col("ts")))
    return (
        claim_metrics(claims_with_month, reverts, by=("ndc", "month_start"))
        .withColumn(
            "change", col("avg_price") - previous_month_value("avg_price", "ndc")
        )
        .withColumn("price_change", to_cents(col("change")))
        .select(
            "ndc",
            "month_start",
            "fills",
            "total_price",
            "avg_price",
            "price_change",
            "reverted",
        )
    )


def quantity_discounts(claims: DataFrame) -> DataFrame:
    """Estimate the unit price multiplier for a doubling of quantity, for each drug with multiple quantities.

    Log unit price is regressed on log quantity using per-quantity aggregates. Log quantities are centred on
    the drug's mean first, which keeps the fit numerically stable when they are close together.
    """
    quantity_stats = (
        claims.filter(is_priced())
        .groupBy("ndc", "quantity")
        .agg(count("*").alias("fills"), avg(log_unit_price()).alias("log_price"))
    )
    fills = col("fills")
    drug_means = quantity_stats.groupBy("ndc").agg(
        (F.sum(fills * log("quantity")) / F.sum(fills)).alias("mean_log_quantity"),
        (F.sum(fills * col("log_price")) / F.sum(fills)).alias("mean_log_price"),
    )
    x = log("quantity") - col("mean_log_quantity")
    y = col("log_price") - col("mean_log_price")
    slope = try_divide(F.sum(fills * x * y), F.sum(fills * x * x))
    return (
        lookup_join(quantity_stats, drug_means, "ndc")
        .groupBy("ndc")
        .agg(
            F.sum(fills).alias("fills"),
            count("*").alias("quantities"),
            F.pow(2.0, slope).alias("doubling_factor"),
        )
        .filter(col("quantities") > 1)
    )


def negotiation_targets(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Rank all (drug, quantity) pairs by total spend on unreverted claims."""
    spending = (
        get_unreverted_claims(claims, reverts)
        .filter(is_priced())
        .groupBy("ndc", "quantity")
        .agg(
            count("*").alias("fills"),
            count_distinct("npi").alias("pharmacies"),
            to_cents(money_sum("price")).alias("total_price"),
        )
    )
    ranked = with_running_sums(
        spending,
        [],
        [desc("total_price"), "ndc", "quantity"],
        spend_rank=lit(1),
        spent=col("total_price"),
    )
    return ranked.select(
        *spending.columns,
        "spend_rank",
        try_divide("spent", "spent_total").alias("cumulative_share")
    )


def pharmacy_scorecard(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Compute each pharmacy's revert rate and its charges relative to the market price of the same fills."""
    pharmacy_drug_totals = materialize(
        get_claim_outcomes(claims, reverts)
        .filter(is_priced())
        .groupBy("npi", "ndc")
        .agg(
            *price_aggregates(),
            F.sum("quantity").alias("units"),
            count_if(is_reverted()).alias("reverted")
        ),
        "pharmacy-drug-totals",
    )
    market_prices = pharmacy_drug_totals.groupBy("ndc").agg(
        (F.sum("unit_price_sum") / F.sum("fills")).alias("market_price")
    )
    market_value = F.sum(col("units") * col("market_price"))
    return (
        lookup_join(pharmacy_drug_totals, market_prices, "ndc")
        .groupBy("npi")
        .agg(
            F.sum("fills").alias("fills"),
            (F.sum("reverted") / F.sum("fills")).alias("revert_rate"),
            try_divide(F.sum("price_sum"), market_value).alias("price_index"),
        )
    )


def spend_changes(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Decompose each drug's month-over-month change in spend into volume and price effects.

    ``volume_effect`` is the change in units at the previous month's unit price, and ``price_effect`` is the remainder,
    rounded to cents. If a drug appears in only one of the two months, the whole change is attributed to volume.
    Months with no fills for any drug are treated as missing data and are not compared. Only unreverted claims with
    positive price and quantity are included.
    """
    monthly_spend = materialize(
        get_unreverted_claims(claims, reverts)
        .filter(is_priced())
        .groupBy("ndc", month_start(col("ts")).alias("month_start"))
        .agg(
            to_cents(money_sum("price")).alias("spent"),
            F.sum("quantity").alias("units"),
        ),
        "monthly-spending",
    )
    prior_spend = monthly_spend.withColumn(
        "month_start", add_months("month_start", 1)
    ).withColumnsRenamed({"spent": "spent_before", "units": "units_before"})
    common_months = monthly_spend.select("month_start").intersect(
        prior_spend.select("month_start")
    )
    change = to_cents(zeroifnull("spent") - zeroifnull("spent_before"))
    volume_growth = (col("units") - col("units_before")) / col("units_before")
    volume_effect = coalesce(to_cents(volume_growth * col("spent_before")), change)
    return lookup_join(
        monthly_spend.join(prior_spend, ["ndc", "month_start"], "full"),
        common_months,
        "month_start",
    ).select(
        "ndc",
        "month_start",
        zeroifnull("spent").alias("total_price"),
        change.alias("change"),
        volume_effect.alias("volume_effect"),
        to_cents(change - volume_effect).alias("price_effect"),
    )


def previous_month_value(column: str, *keys: str) -> Column:
    """Return the previous calendar month's value for the same keys. Expects one row per key and ``month_start``."""
    month_window = Window.partitionBy(*keys).orderBy("month_start")
    is_consecutive_month = add_months(lag("month_start").over(month_window), 1) == col(
        "month_start"
    )
    return when(is_consecutive_month, lag(column).over(month_window))
