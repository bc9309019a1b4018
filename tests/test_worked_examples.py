"""Query tests with hand-calculated expected results, covering ties and boundary conditions."""

import json
import math
from datetime import date, timedelta

import pytest

from rxtally.queries import catalog
from tests.comparison import assert_same_rows
from tests.warehouses import (
    BASE_TIME,
    ONE_MICROSECOND,
    make_claim,
    make_claim_record,
    day,
    make_revert,
    make_revert_record,
    write_warehouse,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))
CHAINS = [("alpha", "01"), ("beta", "02"), ("gamma", "03")]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], *columns: str, **tables
    ) -> None:
        result_df = catalog()[query_name](
            spark, write_warehouse(tmp_path, **({"pharmacies": CHAINS} | tables))
        )
        assert_same_rows(
            result_df.select(*columns or result_df.columns).collect(), expected
        )

    return assert_query_result


def test_net_metrics_deduplicates_claims_and_excludes_reverted_amounts(check):
    claims = [
        make_claim("a", price=99.0, ts=day(1)),
        make_claim("a", price=10.0),
        make_claim("b", price=30.0, quantity=2.0),
    ]
    claims += [make_claim("undone", price=500.0), make_claim("unlisted", npi="99")]
    reverts = [make_revert("r1", "undone"), make_revert("r2", "undone")]
    columns = ["npi", "fills", "total_price", "avg_price", "reverted"]

    check(
        "net_metrics",
        [("01", 2, 40.0, 12.5, 1)],
        *columns,
        claims=claims,
        reverts=reverts,
    )


def test_net_top_chains_excludes_reverted_claims_and_breaks_ties_by_name(check):
    claims = [
        make_claim("b", "02", price=5.0),
        make_claim("a", "01", price=5.0),
        make_claim("c", "03", price=6.0),
    ]
    claims += [make_claim("undone", "03", price=1.0)]
    expected = [("001", 1, "alpha", 1, 5.0), ("001", 2, "beta", 1, 5.0)]

    check(
        "net_top_chains", expected, claims=claims, reverts=[make_revert("r", "undone")]
    )


def test_net_common_quantities_breaks_ties_by_ascending_quantity(check):
    quantities = {"a": 90.0, "b": 90.0, "c": 60.0, "d": 30.0, "undone": 60.0}
    claims = [
        make_claim(id, quantity=quantity) for id, quantity in quantities.items()
    ] + [make_claim("c", quantity=60.0), make_claim("e", "99")]

    check(
        "net_common_quantities",
        [("001", [90.0, 30.0, 60.0])],
        claims=claims,
        reverts=[make_revert("r", "undone")],
    )


def test_each_rollup_level_sums_to_grand_total(check):
    claims = [
        make_claim("a", price=10.0),
        make_claim("b", ndc="002", price=20.0),
        make_claim("c", "02", price=60.0),
    ]
    expected = [
        *[
            ("alpha", None, "001", 1, 10.0),
            ("alpha", None, "002", 1, 20.0),
            ("beta", None, "001", 1, 60.0),
        ],
        *[("alpha", None, None, 2, 15.0), ("beta", None, None, 1, 60.0)],
        *[(None, "01", None, 2, 15.0), (None, "02", None, 1, 60.0)],
        *[(None, None, "001", 2, 35.0), (None, None, "002", 1, 20.0)],
        (None, None, None, 3, 30.0),
    ]

    check(
        "metrics_rollup",
        expected,
        "chain",
        "npi",
        "ndc",
        "fills",
        "avg_price",
        claims=claims,
    )


def test_claim_at_update_effective_time_belongs_to_new_chain(check):
    claims = [
        make_claim("before", price=4.0, ts=day(5) - ONE_MICROSECOND),
        make_claim("at", price=2.0, ts=day(5)),
    ]
    expected = [("001", 1, "beta", 1, 2.0), ("001", 2, "alpha", 1, 4.0)]

    check(
        "top_chains_at_fill_time",
        expected,
        claims=claims,
        pharmacy_updates=[("beta", "01", day(5), day(90))],
    )


def test_month_end_close_excludes_events_received_at_cutoff(check):
    claims = [
        make_claim("just in time", price=1.0, received_at=day(31) - ONE_MICROSECOND),
        make_claim("late", price=20.0, received_at=day(31)),
    ]
    claims += [
        make_claim("undone before", price=300.0),
        make_claim("undone after", price=4000.0),
    ]
    reverts = [
        make_revert("r1", "undone before", received_at=day(31) - ONE_MICROSECOND),
        make_revert("r2", "undone after", received_at=day(31)),
    ]

    check(
        "month_end_restatement",
        [("01", JANUARY, 2, 4001.0, 2, 21.0)],
        claims=claims,
        reverts=reverts,
    )


def test_monthly_top_chains_includes_last_microsecond_of_month(check):
    claims = [
        make_claim("a", ts=day(31) - ONE_MICROSECOND),
        make_claim("b", "02", ts=day(31)),
    ]

    check(
        "monthly_top_chains",
        [(JANUARY, "alpha"), (FEBRUARY, "beta")],
        "month_start",
        "chain",
        claims=claims,
    )


def test_rolling_window_spans_thirty_days(check):
    claims = [
        make_claim("a", price=2.0),
        make_claim("b", price=4.0, ts=day(29)),
        make_claim("c", price=8.0, ts=day(30)),
    ]

    check(
        "rolling_chain_prices",
        [(1, 2.0), (2, 3.0), (2, 6.0)],
        "fills",
        "avg_price",
        claims=claims,
    )


def test_price_at_exactly_five_times_median_is_not_an_outlier(check):
    claims = [
        make_claim(str(price), price=price) for price in (1.99, 2.0, 10.0, 50.0, 50.01)
    ]

    check("price_outliers", [("1.99",), ("50.01",)], "id", claims=claims)


def test_new_or_discontinued_spend_is_volume_effect_and_effects_reconcile(check):
    claims = [
        make_claim("a", price=0.01, quantity=2.0),
        make_claim("b", price=0.02, quantity=3.0, ts=day(31)),
    ]
    claims += [
        make_claim("c", ndc="002", price=7.0, ts=day(31)),
        make_claim("d", ndc="002", price=20.0, quantity=2.0, ts=day(59)),
    ]
    expected = [
        ("001", FEBRUARY, 0.02, 0.01, 0.0, 0.01),
        ("001", MARCH, 0.0, -0.02, -0.02, 0.0),
        ("002", FEBRUARY, 7.0, 7.0, 7.0, 0.0),
        ("002", MARCH, 20.0, 13.0, 7.0, 6.0),
    ]

    check("spend_changes", expected, claims=claims)


def test_duplicate_pharmacy_listing_increases_standard_error(check):
    claims = [
        make_claim("a", "01", price=1.0),
        make_claim("b", "04", price=4.0),
        make_claim("refund", "01", price=-90.0),
    ]
    claims += [make_claim("c", "02", price=5.0), make_claim("d", "02", price=7.0)]
    expected = [("001", "alpha", "beta", 6.0 - 3.0, math.sqrt(4.5 * 5 / 9 + 2 / 2))]

    check(
        "recommendation_margins",
        expected,
        claims=claims,
        pharmacies=[*CHAINS, ("alpha", "04"), ("alpha", "04")],
    )


def test_unexpected_fields_are_matched_to_similar_required_fields(check):
    files = {
        "claim_files": [
            (
                "input/claims/a.json",
                BASE_TIME,
                json.dumps([make_claim_record(**{"timestamp ": 1, "note": 1})]),
            )
        ],
        "revert_files": [
            (
                "input/reverts/a.json",
                BASE_TIME,
                json.dumps([make_revert_record() | {"claimId": 1, "CLAIM-ID": 1}]),
            )
        ],
    }
    expected = [
        ("timestamp ", "timestamp"),
        ("note", None),
        ("claimId", "claim_id"),
        ("CLAIM-ID", "claim_id"),
    ]

    check("unexpected_fields", expected, "field_name", "resembles", **files)


def test_drug_mix_shift_does_not_count_as_inflation(check):
    claims = [
        make_claim("a", price=1.0),
        make_claim("b", ndc="002", price=100.0),
        make_claim("c", price=64.0, ts=day(31)),
    ]
    claims += [make_claim("d", ndc="002", price=100.0, ts=day(31))] * 3 + [
        make_claim("e", price=999.0, ts=day(90))
    ]
    expected = [
        ("alpha", JANUARY, 0, None, 100.0),
        ("alpha", FEBRUARY, 2, 4.0, 400.0),
        ("alpha", APRIL, 0, None, 400.0),
    ]

    check("chain_price_inflation", expected, claims=claims)


def test_preferred_network_selects_chains_by_marginal_savings(check):
    market_claims = [
        make_claim("m", "04", ndc, price=10.0)
        for ndc in ("001", "002")
        for _ in range(3)
    ]
    claims = [
        *market_claims,
        make_claim("b", "02", price=4.0),
        make_claim("c", "03", price=4.0),
        make_claim("a", "01", "002", price=9.0),
    ]
    expected = [("beta", 1, 5 * 6.0, 60.0), ("alpha", 2, 4 * 1.0, 56.0)]

    check(
        "preferred_chain_network",
        expected,
        claims=claims,
        pharmacies=[*CHAINS, ("delta", "04")],
    )
    check("preferred_chain_network", [])


def test_backtest_ranks_using_only_claims_received_before_cutoff(check):
    claims = [
        make_claim("a", "01", price=2.0),
        make_claim("b", "02", price=3.0),
        make_claim("late", "03", price=1.0, received_at=day(31)),
    ]
    claims += [
        make_claim("c", "01", price=9.0, ts=day(40)),
        make_claim("d", "03", price=5.0, ts=day(40)),
    ]
    expected = [
        ("001", FEBRUARY, 1, "alpha", 2.0, 1, 9.0, 5.0, 1),
        ("001", FEBRUARY, 2, "beta", 3.0, 0, None, 5.0, None),
    ]

    check("recommendation_backtest", expected, claims=claims)


def test_delivery_gap_requires_enough_history_and_over_ten_times_usual_interval(check):
    hours_by_npi = {
        "01": [*range(0, 27, 3), 54, 85],
        "02": [*range(9), 85],
        "03": [*range(8), 85],
        "04": range(10),
    }
    claims = [
        make_claim("c", npi, received_at=BASE_TIME + timedelta(hours=hour))
        for npi in hours_by_npi
        for hour in hours_by_npi[npi]
    ]
    expected = [("01", 31.0, 3.0), ("02", 77.0, 1.0), ("04", 76.0, 1.0)]

    check(
        "delivery_gaps", expected, "npi", "gap_hours", "usual_hours", claims=claims * 2
    )


def test_outstanding_at_close_is_estimated_from_historical_claim_development(check):
    mature_claims = [
        make_claim("a"),
        make_claim("b"),
        make_claim("c"),
        make_claim("late", received_at=day(20)),
    ]
    recent_claims = [make_claim(f"y{i}", ts=day(270)) for i in range(6)] + [
        make_claim("unknown", ts=day(270), received_at=day(273))
    ]
    reverts = [make_revert("r", "a", day(30)), make_revert("unknown", "y0", day(273))]
    expected = [
        ("alpha", JANUARY, 3, 0.0, 0.0),
        ("alpha", date(2025, 9, 1), 6, 6 / 4, 6 * (1 / 4) / (9 / 10)),
    ]

    check(
        "outstanding_at_close",
        expected,
        claims=mature_claims + recent_claims,
        reverts=reverts,
    )
    check("outstanding_at_close", [])


def test_field_profile_distinguishes_missing_from_suspect_values(check):
    claims = [
        make_claim("a", price=math.nan),
        make_claim("a ", price=0.0),
        make_claim(None, npi="", ts=day(1), received_at=day(0)),
    ]
    expected = [
        *[
            ("claims", "id", 3, 1, 2, 1),
            ("claims", "npi", 3, 0, 2, 1),
            ("claims", "ndc", 3, 0, 1, 0),
        ],
        *[
            ("claims", "price", 3, 1, 2, 1),
            ("claims", "quantity", 3, 0, 1, 0),
            ("claims", "ts", 3, 0, 2, 1),
        ],
        *[("reverts", column, 0, 0, 0, 0) for column in ("id", "claim_id", "ts")],
        *[("pharmacies", column, 3, 0, 3, 0) for column in ("chain", "npi")],
    ]

    check("field_profile", expected, claims=claims)


def test_redelivered_event_does_not_count_as_new_version(check):
    claims = [
        make_claim("again"),
        make_claim("again", received_at=day(9)),
        make_claim("amended"),
        make_claim("amended", ts=day(2)),
    ]
    claims += [make_claim("once"), make_claim("once", price=None)]
    expected = [
        ("claims", "again", 2, 1, BASE_TIME, BASE_TIME),
        ("claims", "amended", 2, 2, BASE_TIME, day(2)),
    ]

    check(
        "repeated_event_ids",
        expected,
        claims=claims,
        reverts=[make_revert("once", "again")],
    )


def test_revert_audit_treats_revert_at_claim_timestamp_as_matched(check):
    claims = [
        make_claim("a", ts=day(1)),
        make_claim("a", ts=day(5)),
        make_claim("broken", quantity=None),
    ]
    reverts = [
        make_revert("at", "a", day(1)),
        make_revert("early", "a", day(1) - ONE_MICROSECOND),
        make_revert("upper", "A"),
    ]
    reverts += [make_revert("invalid", "broken")] * 2
    expected = [
        ("at", 2, "matched"),
        ("early", 2, "before_claim"),
        ("upper", 0, "no_claim"),
    ]
    expected += [("invalid", 0, "invalid_claim")]

    check(
        "revert_audit",
        expected,
        "id",
        "claim_rows",
        "status",
        claims=claims,
        reverts=reverts,
    )


def test_pharmacy_list_audit_assigns_first_matching_status(check):
    pharmacies = [*CHAINS, ("alpha", "02"), ("gamma", "03"), ("delta", "04")]
    expected = [
        ("01", 1, ["alpha"], 2, 20.0, "ok"),
        ("02", 2, ["alpha", "beta"], 0, 0.0, "conflicting"),
        ("03", 2, ["gamma"], 0, 0.0, "repeated"),
        ("04", 1, ["delta"], 0, 0.0, "idle"),
        ("1", 0, [], 1, 10.0, "unlisted"),
    ]

    check(
        "pharmacy_list_audit",
        expected,
        claims=[make_claim("a"), make_claim("a"), make_claim("b", "1")],
        pharmacies=pharmacies,
    )


def test_late_arrivals_floors_positive_and_negative_lags(check):
    claims = [
        make_claim("a", received_at=received_at)
        for received_at in (
            day(0) - ONE_MICROSECOND,
            day(0),
            day(1) - ONE_MICROSECOND,
            day(1),
        )
    ]
    expected = [
        ("claims", -1, 1, 0.25),
        ("claims", 0, 2, 0.75),
        ("claims", 1, 1, 1.0),
        ("reverts", 0, 1, 1.0),
    ]

    check("late_arrivals", expected, claims=claims, reverts=[make_revert("r", "a")])


def test_most_frequent_code_variant_is_canonical(check):
    claims = [
        make_claim("a", ndc=ndc) for ndc in ("001", "001", "1", "00-1", " 001", "010")
    ]
    expected = [("ndc", variant, 1, "001", 2) for variant in ("1", "00-1", " 001")]

    check("code_spellings", expected, claims=claims)


def test_only_unmatched_reverts_are_flagged_as_mistyped(check):
    claims = [make_claim("ab"), make_claim("ab"), make_claim("Ab")]
    reverts = [
        make_revert("exact", "ab"),
        make_revert("padded", " AB "),
        make_revert("other", "a b"),
    ]

    check(
        "mistyped_reverts",
        [("padded", " AB ", BASE_TIME, "Ab", 2)],
        claims=claims,
        reverts=reverts,
    )


def test_duplicate_file_references_earliest_delivery(check):
    body = json.dumps([make_claim_record()])
    deliveries = [
        ("z", 0, body),
        ("a", 1, body),
        ("spaced", 2, f"{body} "),
        ("empty", 3, ""),
        ("empty too", 4, ""),
    ]
    files = [
        (f"input/claims/{name}.json", day(offset), text)
        for name, offset, text in deliveries
    ]

    check(
        "copied_files",
        [("input/claims/a.json", "input/claims/z.json")],
        "file_path",
        "copy_of",
        claim_files=files,
    )


def test_deduplication_keeps_all_fields_of_first_valid_version(check):
    claims = [
        make_claim("a", "02", price=1.0, ts=day(1)),
        make_claim("a", "01", price=9.0, ts=day(1), received_at=day(50)),
    ]
    claims += [make_claim("a", price=math.nan)]
    reverts = [
        make_revert("r", "a", day(2)),
        make_revert("r", "c", day(1)),
        make_revert("r", "b", day(1)),
        make_revert("r", None),
    ]

    check("dedupe_claims", [("a", "01", "001", 9.0, 1.0, day(1), 2)], claims=claims)
    check("dedupe_reverts", [("r", "b", day(1), 3)], reverts=reverts)


def test_claims_fan_out_on_pharmacy_join_but_not_on_revert_join(check):
    tables = {
        "claims": [make_claim("a", quantity=4.0), make_claim("b", "99", quantity=0.0)],
        "reverts": [make_revert("r1", "a", day(2)), make_revert("r2", "a", day(1))],
        "pharmacies": [*CHAINS, ("beta", "01")],
    }
    expected = [
        ("a", "alpha", 2.5, 2, day(1)),
        ("a", "beta", 2.5, 2, day(1)),
        ("b", None, None, 0, None),
    ]

    check(
        "claim_details",
        expected,
        "id",
        "chain",
        "unit_price",
        "reverted",
        "first_revert_ts",
        **tables,
    )
    check("known_pharmacy_claims", [("a",)], "id", **tables)
    check("active_claims", [("b",)], "id", **tables)


def test_top_quantities_break_ties_by_quantity_and_are_limited_to_five(check):
    claims = [
        make_claim("a", quantity=quantity)
        for quantity in (9.0, 9.0, 9.0, 3.0, 2.0, 0.5, 0.0, -1.0)
    ]
    expected = [
        (9.0, 1, 3 / 8),
        (-1.0, 2, 4 / 8),
        (0.0, 3, 5 / 8),
        (0.5, 4, 6 / 8),
        (2.0, 5, 7 / 8),
        (3.0, 6, 1.0),
    ]

    check(
        "quantity_frequency",
        expected,
        "quantity",
        "frequency_rank",
        "cumulative_share",
        claims=claims,
    )
    check("top_five_quantities", [("001", [9.0, -1.0, 0.0, 0.5, 2.0])], claims=claims)


def test_chain_ranking_uses_sub_cent_precision_and_sorts_nulls_last(check):
    claims = [
        make_claim("a", "01", quantity=0.0),
        make_claim("b", "02", price=1.004),
        make_claim("c", "03", price=1.001),
    ]
    expected = [
        ("001", "gamma", 1, 1.0, 1),
        ("001", "beta", 1, 1.0, 2),
        ("001", "alpha", 1, None, 3),
    ]

    check("chain_price_ranking", expected, claims=claims)


def test_median_top_chains_is_robust_to_single_outlier(check):
    claims = [make_claim("a", price=price) for price in (1.0, 2.0, 900.0)]
    claims += [
        make_claim("b", "02", price=2.0),
        make_claim("c", "02", price=3.0),
        make_claim("d", "03", price=2.51),
    ]

    check(
        "median_top_chains",
        [("001", 1, "alpha", 3, 2.0), ("001", 2, "beta", 2, 2.5)],
        claims=claims,
    )


def test_cheapest_pharmacies_returns_five_distinct_listed_pharmacies(check):
    claims = [make_claim("a", str(npi)) for npi in range(1, 7)] + [
        make_claim("b", "6", price=2.0),
        make_claim("c", "99", price=1.0),
    ]
    pharmacies = [("alpha", str(npi)) for npi in range(1, 7)] * 2
    expected = [
        ("001", 1, "6", 2, 6.0),
        *[("001", npi + 1, str(npi), 1, 10.0) for npi in range(1, 5)],
    ]

    check("cheapest_pharmacies", expected, claims=claims, pharmacies=pharmacies)


def test_most_common_quantity_includes_claims_from_unlisted_pharmacies(check):
    claims = [make_claim("a", quantity=90.0)] * 2
    claims += [
        make_claim("b", "02", price=45.0, quantity=30.0),
        make_claim("c", "99", quantity=30.0),
    ]

    check(
        "top_chains_at_common_quantity",
        [("001", 1, 30.0, "beta", 1, 45.0)],
        claims=claims,
    )


def test_recommendation_changes_reports_rank_changes_and_ignores_price_only_changes(
    check,
):
    cutoff = day(273)
    claims = [
        make_claim("a", price=1.0),
        make_claim("b", "02", price=2.0, received_at=cutoff - ONE_MICROSECOND),
        make_claim("c", ndc="002"),
    ]
    claims += [
        make_claim("later", ndc=ndc, price=5.0, received_at=cutoff)
        for ndc in ("001", "002", "003")
    ]
    expected = [("001", ["alpha", "beta"], ["beta", "alpha"]), ("003", [], ["alpha"])]

    check("recommendation_changes", expected, claims=claims)


def test_savings_are_zero_for_claim_below_cheapest_chain_mean(check):
    claims = [
        make_claim("a", price=1.0),
        make_claim("b", price=3.0),
        make_claim("c", "02", price=10.0, quantity=2.0),
    ]
    claims += [make_claim("unlisted", "99", price=2.5)]

    check(
        "savings_at_cheapest_chain",
        [("001", "alpha", 4, 16.5, 0 + 1 + 6 + 0.5)],
        claims=claims,
    )


def test_drug_price_spread_interpolates_quartiles(check):
    claims = [make_claim("a", price=price) for price in (1.0, 2.0, 4.0, 8.0, 0.0, -3.0)]

    check("drug_price_spread", [("001", 4, 1.0, 1.75, 3.0, 5.0, 8.0)], claims=claims)


def test_price_changes_ignores_sub_cent_differences(check):
    claims = [
        make_claim("a", price=1.0),
        make_claim("b", price=1.005, ts=day(1)),
        make_claim("c", price=1.015, ts=day(1)),
    ]
    claims += [
        make_claim("a", price=7.0, ts=day(2)),
        make_claim("elsewhere", "02", price=5.0, ts=day(3)),
    ]

    check(
        "price_changes", [("c", "01", "001", day(1), 1.02, 1.0, day(1))], claims=claims
    )


def test_monthly_price_change_is_null_after_month_without_claims(check):
    claims = [
        make_claim("a", price=4.0),
        make_claim("b", price=6.0, ts=day(31)),
        make_claim("c", quantity=0.0, ts=day(31)),
    ]
    claims += [make_claim("d", price=9.0, ts=day(90))] * 2
    expected = [
        ("001", JANUARY, 1, 4.0, 4.0, None, 0),
        ("001", FEBRUARY, 2, 16.0, 6.0, 2.0, 0),
        ("001", APRIL, 2, 18.0, 9.0, None, 4),
    ]

    check(
        "monthly_drug_trends",
        expected,
        claims=claims,
        reverts=[make_revert("r", "d")] * 2,
    )


def test_flat_fee_halves_unit_price_when_quantity_doubles(check):
    claims = [
        make_claim("fee", quantity=quantity) for quantity in (1.0, 2.0, 2.0, 8.0)
    ] + [make_claim("one size", ndc="003")] * 2
    claims += [
        make_claim("per unit", ndc="002", price=3 * quantity, quantity=quantity)
        for quantity in (10.0, 30.0)
    ]

    check("quantity_discounts", [("001", 4, 3, 0.5), ("002", 2, 2, 1.0)], claims=claims)


def test_floating_point_error_does_not_break_spend_ties(check):
    claims = [
        make_claim("a", price=0.3),
        make_claim("b", ndc="002", price=0.1),
        make_claim("c", "02", "002", price=0.2),
    ]
    claims += [make_claim("d", ndc="003", price=0.4), make_claim("undone", ndc="002")]
    expected = [
        ("003", 1.0, 1, 1, 0.4, 1, 0.4),
        ("001", 1.0, 1, 1, 0.3, 2, 0.7),
        ("002", 1.0, 2, 2, 0.3, 3, 1.0),
    ]

    check(
        "negotiation_targets",
        expected,
        claims=claims,
        reverts=[make_revert("r", "undone")],
    )


def test_pharmacy_scorecard_benchmarks_against_market_price_of_same_fills(check):
    claims = [
        make_claim("a", price=2.0, quantity=2.0),
        make_claim("b", "99", price=3.0),
        make_claim("c", "99", "002", price=8.0),
    ]
    expected = [("01", 1, 0.0, 2 / (2 * 2)), ("99", 2, 0.5, (3 + 8) / (2 + 8))]

    check(
        "pharmacy_scorecard",
        expected,
        claims=claims,
        reverts=[make_revert("r1", "b"), make_revert("r2", "b")],
    )


def test_revert_delay_thresholds_are_inclusive(check):
    revert_times = {
        "early": day(-1),
        "a day": day(1),
        "two weeks": day(14),
        "longer": day(14) + ONE_MICROSECOND,
    }
    claims = [make_claim(id) for id in (*revert_times, "stands")]
    reverts = [make_revert("r", id, ts) for id, ts in revert_times.items()] + [
        make_revert("again", "a day", day(99))
    ]

    check(
        "revert_delays",
        [("alpha", JANUARY, 5, 4, 2, 3, (24 + 336) / 2)],
        claims=claims,
        reverts=reverts,
    )


def test_daily_net_ledger_reverses_claim_once_and_never_before_billing(check):
    claims = [
        make_claim("a", price=100.0),
        make_claim("b", price=20.0, ts=day(1)),
        make_claim("c", price=3.0, ts=day(1)),
    ]
    reverts = [
        make_revert("r1", "a", day(4)),
        make_revert("r2", "a", day(8)),
        make_revert("early", "b"),
        make_revert("orphan", "x"),
    ]
    expected = [
        ("01", date(2025, 1, 1), 100.0, 0.0, 100.0),
        ("01", date(2025, 1, 2), 23.0, 20.0, 103.0),
        ("01", date(2025, 1, 5), 0.0, 100.0, 3.0),
    ]

    check("daily_net_ledger", expected, claims=claims, reverts=reverts)
