"""Tests for rebill and double-billing detection at time window boundaries."""

from datetime import timedelta

from rxtally.operators.billing import find_double_billed_claims
from rxtally.operators.rebills import rebill_sequences
from tests.comparison import collect_sorted_rows
from tests.warehouses import ONE_MICROSECOND, make_claim, day, make_df, make_revert


def test_rebill_must_be_strictly_after_revert_and_within_one_day(spark):
    offsets = {
        "at once": timedelta(0),
        "in time": timedelta(days=1),
        "too late": timedelta(days=1) + ONE_MICROSECOND,
    }
    claims = [make_claim(claim_id, ndc=claim_id) for claim_id in offsets]
    claims += [
        make_claim(f"after {claim_id}", ndc=claim_id, price=12.0, ts=day(1) + offset)
        for claim_id, offset in offsets.items()
    ]
    reverts = [make_revert("r", claim_id, day(1)) for claim_id in offsets]

    assert collect_sorted_rows(
        rebill_sequences(
            make_df(spark, "claims", claims), make_df(spark, "reverts", reverts)
        )
    ) == [
        ("at once", "at once", 0, 10.0, True),
        ("in time", "after in time", 1, 12.0, False),
        ("too late", "too late", 0, 10.0, True),
    ]


def test_long_and_merging_rebill_sequences_resolve_to_final_claim(spark):
    claims = [
        make_claim(f"{branch}{n:03}", price=float(n), ts=day(n / 2))
        for n in range(150)
        for branch in "ab"
    ]
    reverts = [make_revert("r", claim_id, day(-1)) for claim_id, *_ in claims]

    result_df = rebill_sequences(
        make_df(spark, "claims", claims), make_df(spark, "reverts", reverts)
    )

    expected = [
        (f"{branch}{n:03}", "a149", 149 - n, 149.0, True)
        for branch in "ab"
        for n in range(150)
    ]
    assert collect_sorted_rows(result_df) == [
        *expected[:-1],
        ("b149", "b149", 0, 149.0, True),
    ]


def test_double_billing_compares_only_non_reverted_claims(spark):
    time_window = timedelta(minutes=10)
    claims = [
        make_claim("a"),
        make_claim("a"),
        make_claim("b"),
        make_claim("cancelled", ts=day(0) + time_window / 2),
    ]
    claims += [
        make_claim("c", ts=day(0) + time_window),
        make_claim("d", ts=day(0) + 2 * time_window + ONE_MICROSECOND),
        make_claim("e", price=11.0),
    ]

    result_df = find_double_billed_claims(
        make_df(spark, "claims", claims),
        make_df(spark, "reverts", [make_revert("r", "cancelled")]),
    )

    assert collect_sorted_rows(result_df.select("id", "previous_id")) == [
        ("b", "a"),
        ("c", "b"),
    ]
