"""Tests for stored tables under repeated, interrupted and late-arriving loads."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from rxtally.datasets import CLAIMS, REVERTS
from rxtally.functions.times import timestamp_ntz_lit
from rxtally.operators.metrics import claim_metrics
from rxtally.plans.incremental import MetricsStore, union_events, run_incremental_loads
from rxtally.plans.upserts import PharmacyStore
from rxtally.queries import maintenance
from rxtally.sources.warehouse import Warehouse
from rxtally.storage.scratch import materialize, cleanup_scratch
from rxtally.storage.tables import AppendTable, TotalsTable, UpsertTable
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.warehouses import make_claim, day, make_df, make_revert

SCHEMA = "key long, value long"


def make_batch(spark, version: int):
    return spark.range(version, version + 2).selectExpr(
        "id AS key", f"{version}L AS value"
    )


def simulate_uncommitted_batch(table_path: Path, version: int) -> None:
    """Delete a batch's _SUCCESS marker to simulate a crash just before commit."""
    [marker] = table_path.rglob(f"batch-{version}-*/_SUCCESS")
    marker.unlink()


@pytest.mark.parametrize("compact_after", [2, 100])
@pytest.mark.parametrize(
    ("kind", "keys", "expected"),
    [
        (
            AppendTable,
            [],
            sorted((n + offset, n) for n in range(5) for offset in (0, 1)),
        ),
        (UpsertTable, [["key"]], [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]),
        (TotalsTable, [["key"]], [(0, 0), (1, 1), (2, 3), (3, 5), (4, 7), (5, 4)]),
    ],
)
def test_batch_merge_is_idempotent(
    spark, tmp_path, kind, keys, expected, compact_after
):
    table = kind(spark, str(tmp_path), SCHEMA, *keys, compact_after=compact_after)
    assert table.read().isEmpty()

    for version in [0, 1, 1, 2, 3, 0, 4, 4]:
        table.merge(make_batch(spark, version), version)

    assert (
        collect_sorted_rows(kind(spark, str(tmp_path), SCHEMA, *keys).read())
        == expected
    )


def test_failed_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(make_batch(spark, 0), 0)

    with pytest.raises(Exception, match="stopped"):
        table.merge(make_batch(spark, 1).filter("key = 1 OR raise_error('stopped')"), 1)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]

    table.merge(make_batch(spark, 1), 1)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 1)]


def test_writer_deletes_only_its_own_superseded_folders(spark, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA).replace(make_batch(spark, 0), 0)
    table = AppendTable(spark, str(tmp_path), SCHEMA)

    for version in range(1, 6):
        table.replace(make_batch(spark, version), version)

    assert sorted(folder.name.split("-")[1] for folder in tmp_path.iterdir()) == [
        "0",
        "4",
        "5",
    ]
    assert [
        Path(folder).name.split("-")[1] for folder in table.superseded_folders()
    ] == ["0", "4"]


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_folders(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "other job").mkdir()

    [scratch_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    cleanup_scratch(spark)

    assert scratch_file.startswith(checkpoint_dir.as_uri())
    assert not list(checkpoint_dir.glob("rxtally-*"))
    assert (checkpoint_dir / "other job").exists()


def test_incremental_metrics_resume_mid_period_and_after_crash(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir)

    def run_loads(until: float) -> MetricsStore:
        store = MetricsStore(spark, str(tmp_path))
        is_received = col("received_at") < timestamp_ntz_lit(day(until))
        run_incremental_loads(
            store,
            warehouse.raw(CLAIMS).filter(is_received),
            warehouse.raw(REVERTS).filter(is_received),
            period="year",
        )
        return store

    run_loads(until=95)
    simulate_uncommitted_batch(
        tmp_path / "totals", run_loads(until=280).last_finished()
    )
    run_loads(until=999)

    assert_same_rows(
        run_loads(until=999).read().collect(),
        claim_metrics(warehouse.claims(), warehouse.reverts()).collect(),
    )


def test_metrics_are_correct_after_repeated_compaction(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir)
    store = MetricsStore(spark, str(tmp_path / "store [a]"), compact_after=2)

    result_df = run_incremental_loads(
        store, warehouse.raw(CLAIMS), warehouse.raw(REVERTS), period="month"
    )

    assert_same_rows(
        result_df.collect(),
        claim_metrics(warehouse.claims(), warehouse.reverts()).collect(),
    )
    assert len(list((tmp_path / "store [a]/totals").iterdir())) < store.last_finished()


@pytest.mark.parametrize(
    "unwritten",
    [[], ["totals"], ["totals", "counts"], ["totals", "counts", "journal"]],
    ids=str,
)
def test_incremental_load_handles_late_reverts_and_partial_commits(
    spark, tmp_path, unwritten
):
    store = MetricsStore(spark, str(tmp_path))
    claims_df = make_df(spark, "claims", [make_claim("c", ts=day(9))])
    reverts = [make_revert("r1", "c", day(1)), make_revert("r2", "c", day(2))]

    run_incremental_loads(store, claims_df, make_df(spark, "reverts", reverts[:1]))
    for table_name in unwritten:
        simulate_uncommitted_batch(tmp_path / table_name, 1)

    assert collect_sorted_rows(
        run_incremental_loads(store, claims_df, make_df(spark, "reverts", reverts))
    ) == [("01", "001", 1, 10.0, 10.0, 2)]


def test_incremental_load_handles_split_and_late_deliveries(spark, tmp_path, settings):
    claims, reverts = [make_claim("a", ts=day(5))], [make_revert("r", "a", day(5))]

    def run_loads() -> tuple:
        store = MetricsStore(spark, str(tmp_path))
        [totals] = run_incremental_loads(
            store, make_df(spark, "claims", claims), make_df(spark, "reverts", reverts)
        ).collect()
        return totals.fills, totals.reverted, store.last_finished()

    assert run_loads() == (1, 1, 1)
    settings({"spark.sql.shuffle.partitions": 3})
    claims += [
        make_claim("a", ts=day(5)),
        make_claim("same hour", ts=day(5)),
        make_claim("older", ts=day(4)),
        make_claim(None, ts=day(4)),
    ]
    reverts += [make_revert("r", "older", day(1))]
    assert run_loads() == run_loads() == (4, 3, 2)


def test_interrupted_load_cannot_be_skipped(spark, tmp_path):
    store = MetricsStore(spark, str(tmp_path))
    events_df = union_events(
        make_df(spark, "claims", [make_claim("c")]),
        make_df(spark, "reverts", [make_revert("r", "c")]),
    )
    store.apply(1, events_df)
    simulate_uncommitted_batch(tmp_path / "totals", 1)

    with pytest.raises(ValueError, match="load 1 was interrupted"):
        store.apply(2, events_df)


def test_merge_claim_files_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    def run_merge() -> list[tuple]:
        return collect_sorted_rows(
            maintenance.merge_claim_files(spark, awkward_dir, str(tmp_path))
        )

    merged_rows = run_merge()
    assert {row[-1] for row in merged_rows} == {"inserted", "replaced", "kept"}

    simulate_uncommitted_batch(tmp_path / "claim_store/claims", 1)
    assert run_merge() == merged_rows
    assert run_merge() == [(*row[:-1], "kept") for row in merged_rows]


def test_late_pharmacy_update_does_not_overwrite_newer_update(spark, tmp_path):
    store = PharmacyStore(spark, str(tmp_path))
    store.initialize(make_df(spark, "pharmacies", [("beta", "01"), ("alpha", "01")]))
    newer_df = make_df(
        spark,
        "pharmacy_updates",
        [("gamma", "01", day(5), day(5)), (None, "01", day(6), day(6))],
    )
    older_df = make_df(
        spark,
        "pharmacy_updates",
        [("delta", "01", day(2), day(9)), ("delta", "02", day(2), day(9))],
    )

    assert collect_sorted_rows(store.apply(newer_df)) == [
        ("01", "gamma", "alpha", "changed")
    ]
    assert collect_sorted_rows(store.apply(older_df)) == [
        ("01", "gamma", "gamma", "kept"),
        ("02", "delta", None, "added"),
    ]
    assert collect_sorted_rows(store.apply(newer_df)) == [
        ("01", "gamma", "gamma", "kept"),
        ("02", "delta", "delta", "kept"),
    ]
    assert spark.read.parquet(
        str(tmp_path / "rejected_updates/1")
    ).first().bad_columns == ["chain"]
