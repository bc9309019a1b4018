"""Pharmacy price levels adjusted for drug mix."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, zeroifnull

from rxtally.functions.money import is_priced, log_unit_price
from rxtally.operators.joins import lookup_join
from rxtally.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


def fit_adjusted_price_levels(
    claims: DataFrame, tolerance: float = 0.004, max_steps: int = 1000
) -> DataFrame:
    """Return ``fills`` and ``price_factor`` per pharmacy. A factor above 1 means higher prices for the same drugs.

    Fits log unit price = drug level + pharmacy level by least squares, with an L2 penalty on the pharmacy
    levels equivalent to one extra claim per pharmacy at the baseline price. Every fitted level is
    guaranteed to be within ``tolerance`` of the exact solution.
    """
    pair_stats = materialize(
        claims.filter(is_priced())
        .groupBy("npi", "ndc")
        .agg(count("*").alias("fills"), avg(log_unit_price()).alias("value")),
        "price-cells",
    )
    fills = col("fills")
    equations = (
        lookup_join(pair_stats, _drug_means(pair_stats), "ndc")
        .groupBy("npi")
        .agg(
            F.sum(fills).alias("fills"),
            (1 + F.sum(fills * (1 - fills / col("drug_fills")))).alias("diagonal"),
            F.sum(fills * (col("value") - col("drug_mean"))).alias("residual"),
        )
    )
    levels = _solve_conjugate_gradient(
        pair_stats.drop("value"),
        materialize(equations, "equations"),
        tolerance,
        max_steps,
    )
    return levels.select("npi", "fills", exp("level").alias("price_factor"))


def _drug_means(pair_stats: DataFrame) -> DataFrame:
    return pair_stats.groupBy("ndc").agg(
        F.sum("fills").alias("drug_fills"),
        (F.sum(col("fills") * col("value")) / F.sum("fills")).alias("drug_mean"),
    )


def _with_matrix_product(pair_stats: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Add a ``product`` column: the normal-equations matrix multiplied by the pharmacy ``value`` vector."""
    drug_means = _drug_means(
        lookup_join(pair_stats, pharmacies.select("npi", "value"), "npi")
    )
    absorbed_effects = (
        lookup_join(pair_stats, drug_means, "ndc")
        .groupBy("npi")
        .agg(F.sum(col("fills") * col("drug_mean")).alias("absorbed"))
    )
    product = (col("fills") + 1) * col("value") - col("absorbed")
    return (
        pharmacies.join(absorbed_effects, "npi")
        .withColumn("product", product)
        .drop("absorbed")
    )


def _solve_conjugate_gradient(
    pair_stats: DataFrame, equations: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Solve by preconditioned conjugate gradient, using one pass per iteration (Chronopoulos and Gear).

    After eliminating the drug levels, the matrix is a graph Laplacian plus the identity. The maximum absolute
    residual therefore bounds the error of every level, which gives the stopping criterion. The levels also sum
    to zero, so centring each search direction removes the slowest-converging error component at no extra cost.
    """
    value = col("value")
    product = col("product")
    residual = col("residual")
    state = equations.withColumns(
        {name: lit(0.0) for name in ("level", "direction", "direction_product")}
    )
    prev_residual_norm_sq = prev_curvature = None
    for step in range(max_steps):
        state, metrics = materialize_with_metrics(
            _with_matrix_product(
                pair_stats, state.withColumn("value", residual / col("diagonal"))
            ),
            "levels",
            error=zeroifnull(F.max(F.abs(residual))),
            centre=avg(value),
            energy=F.sum(residual * value),
            curvature=F.sum(value * product) - F.sum(value) * avg(value),
        )
        log.debug("Price levels after %d steps are within %.2g", step, metrics["error"])
        if metrics["error"] <= tolerance:
            return state

        beta = metrics["energy"] / prev_residual_norm_sq if step else 0.0
        curvature = metrics["curvature"] - (beta**2 * prev_curvature if step else 0.0)
        step_size = metrics["energy"] / curvature
        direction = value - metrics["centre"] + beta * col("direction")
        direction_product = (
            product - metrics["centre"] + beta * col("direction_product")
        )
        state = state.withColumns(
            {
                "direction": direction,
                "direction_product": direction_product,
                "level": col("level") + step_size * direction,
                "residual": residual - step_size * direction_product,
            }
        )
        prev_residual_norm_sq = metrics["energy"]
        prev_curvature = curvature
    raise RuntimeError(f"price levels did not converge in {max_steps} steps")
