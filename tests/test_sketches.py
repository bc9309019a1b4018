"""Test that sketch estimates stay within their error bounds of the exact results."""

import numpy as np

from rxtally.operators import sketches
from rxtally.queries import estimates
from tests.comparison import collect_sorted_rows, select
from tests.warehouses import make_claim, make_df


def test_price_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    prices = select(
        data_dir, "SELECT * FROM chain_claims WHERE price > 0 AND quantity > 0"
    )
    groups = {
        key: group.to_numpy()
        for key, group in prices.groupby(["ndc", "chain"]).unit_price
    }

    result = estimates.approx_price_quantiles(spark, data_dir).collect()

    assert sorted((row.ndc, row.chain) for row in result) == sorted(groups)
    for ndc, chain, fills, *quantiles in result:
        values = groups[ndc, chain]
        assert fills == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert estimate in values
            assert np.mean(values < estimate) <= probability + 0.01
            assert np.mean(values <= estimate) >= probability - 0.01


def test_price_quantiles_are_weighted_by_pharmacy_listing_count(spark):
    claims = [make_claim(f"a{n}", "01", price=1.0 + n) for n in range(1000)]
    claims += [make_claim(f"b{n}", "02", price=2001.0 + n) for n in range(10)]
    pharmacies = [("alpha", "01")] + [("alpha", "02")] * 300

    [row] = sketches.estimate_price_quantiles(
        make_df(spark, "claims", claims),
        make_df(spark, "pharmacies", pharmacies),
        low=0.1,
        middle=0.5,
    ).collect()

    assert (row.fills, row.middle) == (4000, 2004.0)
    assert 380 <= row.low <= 420


def test_drug_reach_is_close_to_exact_counts(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT ndc, coalesce(strftime(ts, '%Y-%m'), 'all') AS period, count(*) AS fills,
                  count(DISTINCT npi) AS pharmacies, count(DISTINCT id) AS distinct_claims
           FROM valid_claims GROUP BY GROUPING SETS ((ndc, strftime(ts, '%Y-%m')), (ndc))""",
    ).sort_values(["ndc", "period"], ignore_index=True)

    result = (
        estimates.approx_drug_reach(spark, data_dir)
        .toPandas()
        .sort_values(["ndc", "period"], ignore_index=True)
    )

    assert (
        result[["ndc", "period", "fills"]].values.tolist()
        == exact[["ndc", "period", "fills"]].values.tolist()
    )
    for column in ("pharmacies", "distinct_claims"):
        error = (result[column] - exact[column]).abs()
        assert (result[column] >= 1).all()
        assert (error > np.maximum(0.05 * exact[column], 2)).sum() <= 0.01 * len(exact)
        assert (error <= np.maximum(0.15 * exact[column], 5)).all()


def test_finds_all_frequent_prescriptions(spark, data_dir):
    counts = (
        select(data_dir, "SELECT * FROM valid_claims")
        .groupby(["ndc", "quantity"])
        .size()
    )
    total = counts.sum()

    rows = estimates.approx_frequent_prescriptions(spark, data_dir).collect()
    result = {(row.ndc, row.quantity): row for row in rows}

    assert set(counts[counts >= 0.002 * total].index) <= set(result)
    for pair, row in result.items():
        assert counts[pair] >= 0.001 * total
        assert abs(row.est_fills - counts[pair]) <= 0.0005 * total
        assert row.total_fills == total


def test_finds_frequent_prescriptions_when_cardinality_exceeds_sketch_capacity(spark):
    claims = spark.range(400_000).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'two words' ELSE string(id) END AS ndc",
        "8.5D AS quantity",
    )

    [(ndc, quantity, estimate, total)] = collect_sorted_rows(
        sketches.find_frequent_prescriptions(claims)
    )

    assert (ndc, quantity, total) == ("two words", 8.5, 400_000)
    assert abs(estimate - 800) <= 200
