"""Test models against reference solutions and evaluate them on held-out claims."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rxtally.functions.money import is_priced
from rxtally.functions.times import timestamp_ntz_lit
from rxtally.models.anomalies import score_pharmacy_anomalies
from rxtally.models.demand import demand_forecast
from rxtally.models.pricing import PriceModel, predict_unit_prices
from rxtally.models.revert_risk import RevertModel, score_revert_risk
from rxtally.models.segments import cluster_pharmacies
from rxtally.operators.events import get_claim_outcomes, deduplicate_claims
from rxtally.operators.pharmacies import get_primary_chains
from rxtally.queries import estimates
from rxtally.sources.warehouse import Warehouse
from rxtally.storage.scratch import cleanup_scratch
from tests.comparison import assert_matches_sql, assert_same_rows, select
from tests.warehouses import make_claim, day, make_df

AS_OF = date(2025, 10, 1)


def mean_absolute_log_error(predicted: pd.Series, actual: pd.Series) -> float:
    return np.abs(np.log(predicted / actual)).mean()


def log_loss(probabilities, labels: pd.Series) -> float:
    return -np.where(labels, np.log(probabilities), np.log(1 - probabilities)).mean()


def test_price_levels_match_least_squares_solution(spark, data_dir):
    claims = select(data_dir, "SELECT npi, ndc, ln(unit_price) AS y FROM priced_claims")
    counts = pd.crosstab(claims.npi, claims.ndc)
    n = counts.to_numpy(dtype=float)
    markups = (
        (claims.y - claims.groupby("ndc").y.transform("mean")).groupby(claims.npi).sum()
    )
    levels = np.linalg.solve(
        np.diag(n.sum(axis=1) + 1) - (n / n.sum(axis=0)) @ n.T, markups.to_numpy()
    )

    result = (
        estimates.adjusted_price_levels(spark, data_dir)
        .toPandas()
        .set_index("npi")
        .sort_index()
    )

    assert result.fills.to_dict() == counts.sum(axis=1).to_dict()
    np.testing.assert_allclose(result.price_factor, np.exp(levels), rtol=0.005)


def test_segments_cover_all_pharmacies_meeting_min_fills(spark, data_dir):
    result = estimates.pharmacy_segments(spark, data_dir)

    assert {row.segment for row in result.collect()} <= set(range(5))
    assert_matches_sql(
        result.drop("segment"),
        """SELECT npi, count(*) AS fills, avg((revert_rows > 0)::INT) AS revert_rate,
                  geomean(unit_price / usual) AS price_level
           FROM (SELECT *, exp(avg(ln(unit_price)) OVER (PARTITION BY ndc)) AS usual
                 FROM claims_with_reverts WHERE price > 0 AND quantity > 0)
           GROUP BY npi HAVING fills >= 10""",
        data_dir,
    )


def test_segments_have_low_within_cluster_variance(spark, history_dir):
    result = estimates.pharmacy_segments(spark, history_dir).toPandas()
    features = np.column_stack(
        [np.log(result.fills), result.revert_rate, np.log(result.price_level)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert np.mean(squared_distances.argmin(axis=1) == result.segment) >= 0.95
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.5 * (features**2).sum()
    )


def test_identical_pharmacies_share_one_segment(spark):
    claims = make_df(
        spark, "claims", [make_claim(f"c{n}", npi=f"0{n % 2}") for n in range(20)]
    )

    result = cluster_pharmacies(claims, make_df(spark, "reverts", []))

    assert_same_rows(
        result.collect(), [("00", 10, 0.0, 1.0, 0), ("01", 10, 0.0, 1.0, 0)]
    )


def test_revert_risk_scores_every_new_claim(spark, data_dir):
    result = estimates.revert_risk(spark, data_dir)

    assert all(0 < row.risk < 1 for row in result.collect())
    assert_matches_sql(
        result.drop("risk"),
        f"SELECT id, revert_rows > 0 AS reverted FROM first_claims WHERE ts >= '{AS_OF}'",
        data_dir,
    )


def test_revert_risk_outperforms_base_rate(spark, history_dir):
    train_claims = select(
        history_dir, f"SELECT first_revert_ts FROM first_claims WHERE ts < '{AS_OF}'"
    )
    base_rate = (train_claims.first_revert_ts < str(AS_OF)).mean()

    result = estimates.revert_risk(spark, history_dir).toPandas()

    num_positives = result.reverted.sum()
    num_negatives = (~result.reverted).sum()
    roc_auc = (
        result.risk.rank()[result.reverted].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc >= 0.62
    assert log_loss(result.risk, result.reverted) <= 0.98 * log_loss(
        base_rate, result.reverted
    )


def test_expected_price_covers_all_new_claims_for_known_drugs(spark, data_dir):
    result = estimates.expected_unit_price(spark, data_dir)

    assert all(0 < row.expected_price < np.inf for row in result.collect())
    assert_matches_sql(
        result.drop("expected_price"),
        f"""SELECT id, unit_price FROM first_claims WHERE price > 0 AND quantity > 0
            QUALIFY ts >= '{AS_OF}' AND min(ts) OVER (PARTITION BY ndc) < '{AS_OF}'""",
        data_dir,
    )


def test_expected_price_outperforms_drug_median(spark, history_dir):
    medians = select(
        history_dir,
        f"""SELECT id, median(unit_price) FILTER (ts < '{AS_OF}') OVER (PARTITION BY ndc) AS usual
            FROM first_claims WHERE price > 0 AND quantity > 0""",
    )

    result = estimates.expected_unit_price(spark, history_dir).toPandas().merge(medians)

    assert mean_absolute_log_error(
        result.expected_price, result.unit_price
    ) <= 0.95 * mean_absolute_log_error(result.usual, result.unit_price)


def test_predicts_price_for_every_unseen_drug_chain_pair(spark, data_dir):
    train = select(
        data_dir,
        f"SELECT * FROM priced_claims JOIN primary_chains USING (npi) WHERE ts < '{AS_OF}'",
    )
    unseen = {
        (ndc, chain) for ndc in set(train.ndc) for chain in set(train.chain)
    } - set(zip(train.ndc, train.chain))

    result = estimates.unseen_chain_prices(spark, data_dir).collect()

    assert sorted((row.ndc, row.chain) for row in result) == sorted(unseen)
    assert all(0 < row.est_price < np.inf for row in result)


def test_unseen_chain_prices_outperform_drug_median(spark, history_dir):
    holdout = select(
        history_dir,
        f"""SELECT ndc, chain, usual, avg(unit_price) AS truth
            FROM (SELECT *, median(unit_price) FILTER (ts < '{AS_OF}') OVER (PARTITION BY ndc) AS usual
                  FROM priced_claims JOIN primary_chains USING (npi))
            WHERE ts >= '{AS_OF}' GROUP BY ndc, chain, usual""",
    )

    result = estimates.unseen_chain_prices(spark, history_dir).toPandas().merge(holdout)

    assert len(result) >= 100
    assert mean_absolute_log_error(
        result.est_price, result.truth
    ) <= 0.95 * mean_absolute_log_error(result.usual, result.truth)


def test_forecast_covers_four_weeks_per_known_drug(spark, data_dir):
    result = estimates.demand_forecast(spark, data_dir)

    assert all(0 <= row.forecast_fills < np.inf for row in result.collect())
    assert_matches_sql(
        result.drop("forecast_fills"),
        """SELECT ndc, week_start, count(*) FILTER (ts >= week_start AND ts < week_start + 7) AS actual_fills
           FROM (SELECT ndc, ts, DATE '2025-12-01' + unnest([0, 7, 14, 21]) AS week_start FROM first_claims)
           GROUP BY ndc, week_start HAVING min(ts) < '2025-12-01'""",
        data_dir,
    )


def test_forecast_outperforms_trailing_four_week_average(spark, history_dir):
    baseline = select(
        history_dir,
        """SELECT ndc, count(*) FILTER (ts >= '2025-11-03' AND ts < '2025-12-01') / 4 AS naive
           FROM first_claims GROUP BY ndc""",
    )

    result = estimates.demand_forecast(spark, history_dir).toPandas().merge(baseline)

    assert (result.forecast_fills - result.actual_fills).abs().sum() <= (
        result.naive - result.actual_fills
    ).abs().sum()


def test_constant_series_forecast_ignores_outlier_dates(spark):
    def make_series(ndc: str, weeks: int) -> list[tuple]:
        return [
            make_claim(f"{ndc} {n}", ndc=ndc, ts=day(272 - 7 * (n // 100)))
            for n in range(100 * weeks)
        ]

    outliers = [
        make_claim(ndc, ndc=ndc, ts=day(-9132))
        for ndc in ("new with a stray", "only a stray")
    ]
    claims = [
        *make_series("new", 4),
        *make_series("newish", 5),
        *make_series("old", 40),
        *make_series("new with a stray", 4),
        *outliers,
    ]

    forecast = demand_forecast(make_df(spark, "claims", claims), AS_OF).toPandas()

    expected = np.where(forecast.ndc == "only a stray", 0, 100)
    assert len(forecast) == 5 * 4 and (forecast.forecast_fills == expected).all()
    np.testing.assert_allclose(forecast.expected_fills, expected, atol=0.5)


def test_outstanding_claim_and_revert_estimates_are_close_to_actuals(
    spark, history_dir
):
    actuals = select(
        history_dir,
        """SELECT chain, strftime(ts, '%Y-%m-01') AS month, count(*) FILTER (known) AS known,
                  count(*) FILTER (known AND coalesce(undone >= '2025-10-01', true)) AS true_standing,
                  count(*) FILTER (known AND undone >= '2025-10-01') AS reverted, count(*) FILTER (NOT known) AS late
           FROM (SELECT *, received_at < '2025-10-01' AS known FROM valid_claims WHERE ts < '2025-10-01')
           JOIN primary_chains USING (npi)
           LEFT JOIN (SELECT claim_id AS id, min(received_at) AS undone FROM valid_reverts GROUP BY 1) USING (id)
           GROUP BY 1, 2""",
    )

    estimated = estimates.outstanding_at_close(spark, history_dir).withColumn(
        "month", col("month_start").cast("string")
    )
    merged = actuals.merge(
        estimated.drop("month_start").toPandas(), how="outer"
    ).fillna(0)

    assert (merged.standing == merged.true_standing).all()
    for actual, predicted in [
        (merged.reverted, merged.est_reverted),
        (merged.late, merged.est_late),
    ]:
        assert 0.5 < predicted.sum() / actual.sum() < 2
        assert (
            merged.known.sum() < 100_000
            or (predicted - actual).abs().sum() < 0.6 * actual.sum()
        )


def test_predictions_have_no_target_leakage(spark, data_root):
    tables = Warehouse(spark, str(data_root / "sf0.001"))
    claims = deduplicate_claims(tables.claims())
    reverts = tables.reverts()
    pharmacies = tables.pharmacies()
    is_before_cutoff = col("ts") < timestamp_ntz_lit(AS_OF)
    repriced = claims.withColumn(
        "price", col("price") * when(is_before_cutoff, 1).otherwise(7)
    )

    risks = [
        score_revert_risk(claims, df, pharmacies, AS_OF)
        for df in (reverts, reverts.where(is_before_cutoff))
    ]
    prices = [predict_unit_prices(df, pharmacies, AS_OF) for df in (claims, repriced)]
    forecasts = [
        demand_forecast(df, AS_OF) for df in (claims, claims.where(is_before_cutoff))
    ]

    for results in (risks, prices, forecasts):
        assert_same_rows(
            *[
                result.drop("reverted", "unit_price", "actual_fills").collect()
                for result in results
            ]
        )


@pytest.mark.parametrize("kind", [PriceModel, RevertModel])
def test_saved_model_reproduces_predictions_after_scratch_cleanup(
    spark, awkward_dir, tmp_path, kind
):
    tables = Warehouse(spark, awkward_dir)
    outcomes = get_claim_outcomes(tables.claims(), tables.reverts()).where(is_priced())
    claims = outcomes.join(get_primary_chains(tables.pharmacies()), "npi", "left")
    model = kind.fit(claims, AS_OF)
    expected = model.predict(claims).collect()

    model.save(str(tmp_path))
    cleanup_scratch(spark)

    assert_same_rows(
        kind.load(spark, str(tmp_path)).predict(claims).collect(), expected
    )


def test_ranks_every_pharmacy_by_anomaly_score(spark, data_dir):
    result = estimates.unusual_pharmacies(spark, data_dir)

    ranked = result.toPandas().sort_values("review_rank")
    assert ranked.review_rank.tolist() == list(range(1, len(ranked) + 1))
    assert ranked.score.is_monotonic_decreasing and np.isfinite(ranked.score).all()
    assert_matches_sql(
        result.select("npi", "fills"),
        "SELECT npi, count(*) AS fills FROM first_claims WHERE price > 0 AND quantity > 0 GROUP BY npi",
        data_dir,
    )


def test_injected_anomalies_rank_highest(spark, sample_dir):
    tables = Warehouse(spark, sample_dir)
    npis_by_volume = (
        select(sample_dir, "SELECT npi FROM valid_claims").npi.value_counts().index
    )
    anomalous_npis = dict(
        zip(["price", "quantity", "hours", "reverts"], npis_by_volume[10:])
    )

    def inject_anomaly(column: str, signal: str, value):
        return when(col("npi") == anomalous_npis[signal], value).otherwise(col(column))

    claims = (
        tables.claims()
        .withColumn("price", inject_anomaly("price", "price", col("price") * 4))
        .withColumns(
            {
                name: inject_anomaly(name, "quantity", col(name) * 12)
                for name in ("price", "quantity")
            }
        )
        .withColumn("ts", inject_anomaly("ts", "hours", timestamp_ntz_lit(day(40.125))))
    )
    extra_reverts = claims.where(col("npi") == anomalous_npis["reverts"]).selectExpr(
        "id", "id", "ts", "received_at"
    )

    result = score_pharmacy_anomalies(
        claims, tables.reverts().union(extra_reverts), tables.pharmacies()
    )

    assert {
        row.main_signal: row.npi for row in result.where("review_rank <= 4").collect()
    } == anomalous_npis
