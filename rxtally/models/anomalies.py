"""Anomaly scoring that ranks pharmacies by how far their billing deviates from the baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from rxtally.functions.money import is_priced, log_unit_price
from rxtally.operators.events import get_claim_outcomes, is_reverted
from rxtally.operators.joins import lookup_join
from rxtally.operators.ordering import with_running_sums
from rxtally.operators.pharmacies import get_primary_chains
from rxtally.storage.scratch import materialize, materialize_with_metrics

SIGNALS = ("price", "quantity", "hours", "reverts")

# Shrinkage priors: a pharmacy with this many fills, or a chain with this many members, gets a weight of 0.5.
_PRIOR_FILLS = 10
_PRIOR_CHAIN_SIZE = 5


def score_pharmacy_anomalies(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame
) -> DataFrame:
    """Return each pharmacy's per-signal z-scores, combined ``score`` and ``review_rank``.

    A signal is the pharmacy's mean deviation from the baseline of the drugs it filled, in log unit price,
    log quantity, hour-of-day rarity or revert rate. The chain-level effect is subtracted. Each deviation
    is then standardized by both the between-pharmacy variance and the sampling variance for its fill
    count, so neither small nor large pharmacies rank highly because of their size alone.
    """
    outcomes = get_claim_outcomes(claims, reverts).filter(is_priced())
    deviations = _subtract_chain_baselines(
        _compute_deviations(outcomes, _hour_rarity(claims)), pharmacies
    )
    fills = col("fills")
    variance_exprs = {}
    for signal in SIGNALS:
        # Method-of-moments estimate for a random-effects model (DerSimonian and Laird).
        within_variance = try_divide(F.sum(f"{signal}_scatter"), F.sum(fills - 1))
        excess_sum_squares = F.sum(fills * col(signal) ** 2) - count("*") * zeroifnull(
            within_variance
        )
        variance_exprs[f"{signal}_per_fill"] = greatest(within_variance, lit(0.0))
        variance_exprs[f"{signal}_between"] = greatest(
            excess_sum_squares / F.sum(fills), lit(1e-12)
        )
    deviations, variances = materialize_with_metrics(
        deviations, "departures", **variance_exprs
    )

    def z_score(signal: str) -> Column:
        total_variance = (
            variances[f"{signal}_between"] + variances[f"{signal}_per_fill"] / fills
        )
        return col(signal) * sqrt(fills / (fills + _PRIOR_FILLS) / total_variance)

    strongest_signal = greatest(
        *[struct(F.abs(z_score(s)).alias("z"), lit(s).alias("signal")) for s in SIGNALS]
    )
    scored = deviations.select(
        "npi",
        "chain",
        "fills",
        *[z_score(signal).alias(f"{signal}_z") for signal in SIGNALS],
        sqrt(sum(z_score(signal) ** 2 for signal in SIGNALS)).alias("score"),
        strongest_signal["signal"].alias("main_signal"),
    )
    ranked = with_running_sums(scored, [], [desc("score"), "npi"], review_rank=lit(1))
    return ranked.select("review_rank", *scored.columns)


def _hour_rarity(claims: DataFrame) -> Column:
    """Return the negative log of the claim count for a claim's hour of day, so rarer hours score higher."""
    hour = F.hour("ts")
    counts = dict(claims.groupBy(hour).count().collect())
    return -log(lit([counts.get(hour_of_day, 0) for hour_of_day in range(24)])[hour])


def _compute_deviations(outcomes: DataFrame, hour_rarity: Column) -> DataFrame:
    """Compute the mean deviation from drug baselines and the sum of squares around it, per pharmacy and signal."""
    signals = {
        "price": log_unit_price(),
        "quantity": log("quantity"),
        "hours": hour_rarity,
        "reverts": is_reverted().cast("double"),
    }
    pharmacy_drug_stats = materialize(
        outcomes.groupBy("npi", "ndc").agg(
            count("*").alias("fills"),
            *[avg(value).alias(signal) for signal, value in signals.items()],
            *[
                var_pop(value).alias(f"{signal}_variance")
                for signal, value in signals.items()
            ],
        ),
        "signal-cells",
    )
    drug_baselines = pharmacy_drug_stats.groupBy("ndc").agg(
        *[
            _fill_weighted_mean(col(signal)).alias(f"{signal}_usual")
            for signal in SIGNALS
        ]
    )
    agg_exprs = [F.sum("fills").alias("fills")]
    for signal in SIGNALS:
        deviation = col(signal) - col(f"{signal}_usual")
        variance = (
            _fill_weighted_mean(col(f"{signal}_variance") + deviation**2)
            - _fill_weighted_mean(deviation) ** 2
        )
        agg_exprs += [
            _fill_weighted_mean(deviation).alias(signal),
            (variance * F.sum("fills")).alias(f"{signal}_scatter"),
        ]
    return materialize(
        lookup_join(pharmacy_drug_stats, drug_baselines, "ndc")
        .groupBy("npi")
        .agg(*agg_exprs),
        "pharmacy-signals",
    )


def _fill_weighted_mean(value: Column) -> Column:
    return F.sum(col("fills") * value) / F.sum("fills")


def _subtract_chain_baselines(
    deviations: DataFrame, pharmacies: DataFrame
) -> DataFrame:
    with_chain = deviations.join(get_primary_chains(pharmacies), "npi", "left")
    chain_baselines = with_chain.groupBy("chain").agg(
        *[
            (F.sum(signal) / (count("*") + _PRIOR_CHAIN_SIZE)).alias(f"{signal}_norm")
            for signal in SIGNALS
        ]
    )
    return lookup_join(with_chain, chain_baselines, "chain", "left").withColumns(
        {signal: col(signal) - zeroifnull(f"{signal}_norm") for signal in SIGNALS}
    )
