"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import json
import logging
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxtally.datasets import CLAIMS
from rxtally.queries import catalog, streams
from rxtally.queries.sql import load_raw_statements
from rxtally.session import DEFAULT_SPARK_CONF
from rxtally.sources.deliveries import FolderSource, standard_folders
from rxtally.sources.warehouse import Warehouse
from rxtally.streaming.bundles import MAX_BUNDLE_ROWS, bundle_rows
from rxtally.streaming.events import ClaimStatusStream, DistinctEventsStream
from rxtally.streaming.files import FileIngestStream
from rxtally.streaming.job import StreamJob, read_parquet_stream
from rxtally.streaming.on_time import (
    PLACEHOLDER_IDS,
    DailyChainTotalsStream,
    RevertMatchesStream,
    Spread,
    estimate_num_buckets,
)
from rxtally.streaming.replay import replay
from rxtally.streaming.reports import MetricsStream
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.warehouses import (
    ONE_MICROSECOND,
    make_arrow_table,
    make_claim,
    make_claim_record,
    day,
    make_df,
    make_revert,
    write_files,
)


def write_stream_inputs(job: StreamJob, **rows_by_dataset) -> list:
    """Write the given rows to a new Parquet file for each job input and return the input streams."""
    folders = {
        dataset: Path(job.path, "landing", dataset.name) for dataset in job.inputs
    }
    for dataset, folder in folders.items():
        folder.mkdir(parents=True, exist_ok=True)
        table = make_arrow_table(dataset.name, rows_by_dataset.get(dataset.name, []))
        pq.write_table(table, folder / ".incoming")
        (folder / ".incoming").rename(folder / f"{len(list(folder.iterdir()))}.parquet")
    return [
        read_parquet_stream(job.spark, str(folder), dataset.event_schema)
        for dataset, folder in folders.items()
    ]


def count_state_rows(queries) -> int:
    return sum(
        state.numRowsTotal
        for query in queries
        for state in query.lastProgress.stateOperators
    )


def test_running_stream_updates_metrics_after_each_batch(spark, tmp_path):
    job = MetricsStream(spark, str(tmp_path))
    [query] = job.start(*write_stream_inputs(job, reverts=[make_revert("r1", "c")]))
    snapshots = []
    try:
        for batch in (
            {},
            {"claims": [make_claim("c"), make_claim("c")]},
            {"reverts": [make_revert("r2", "c", day(400))]},
        ):
            write_stream_inputs(job, **batch)
            query.processAllAvailable()
            snapshots.append(collect_sorted_rows(job.read()))
    finally:
        query.stop()

    assert snapshots == [
        [],
        [("01", "001", 2, 20.0, 10.0, 2)],
        [("01", "001", 2, 20.0, 10.0, 4)],
    ]


def test_claim_status_handles_out_of_order_events(spark, tmp_path):
    job = ClaimStatusStream(spark, str(tmp_path))

    job.drain(
        *write_stream_inputs(
            job,
            claims=[make_claim("a", price=5.0, ts=day(2))],
            reverts=[make_revert("r", "b")],
        )
    )
    assert collect_sorted_rows(job.read().select("id", "price", "status")) == [
        ("a", 5.0, "active"),
        ("b", None, "awaiting_claim"),
    ]

    job.drain(
        *write_stream_inputs(
            job, claims=[make_claim("a", price=7.0, ts=day(1)), make_claim("b")]
        )
    )
    assert collect_sorted_rows(job.read().select("id", "price", "status")) == [
        ("a", 7.0, "active"),
        ("b", 10.0, "reverted"),
    ]


def test_redelivered_events_are_deduplicated(spark, tmp_path):
    job = DistinctEventsStream(spark, str(tmp_path))

    for _ in range(2):
        job.drain(
            *write_stream_inputs(
                job,
                claims=[make_claim("a"), make_claim("a"), make_claim("a", price=7.0)],
                reverts=[make_revert("a", "a")],
            )
        )

    assert collect_sorted_rows(job.read().select("dataset", "price")) == [
        ("claims", 7.0),
        ("claims", 10.0),
        ("reverts", None),
    ]


def test_join_retains_state_for_allowed_lateness_then_evicts_it(spark, tmp_path):
    job = RevertMatchesStream(spark, str(tmp_path))

    def advance_event_time(day_offset: float):
        return job.drain(
            *write_stream_inputs(
                job,
                claims=[make_claim("x", ts=day(day_offset))],
                reverts=[make_revert("y", "y", day(day_offset))],
            )
        )

    job.drain(
        *write_stream_inputs(
            job,
            claims=[
                make_claim("c"),
                make_claim("c", price=None),
                make_claim("c", received_at=day(0) - ONE_MICROSECOND),
            ],
        )
    )
    advance_event_time(21)
    job.drain(
        *write_stream_inputs(
            job,
            reverts=[
                make_revert("last", "c", day(14), day(21)),
                make_revert("r", "c", day(14) - ONE_MICROSECOND, day(21)),
            ],
        )
    )
    state_row_count = count_state_rows(advance_event_time(100))

    assert collect_sorted_rows(job.read().select("claim_id", "revert_id")) == [
        ("c", "last")
    ]
    assert collect_sorted_rows(job.set_aside().select("id", "reason")) == [
        ("c", "early"),
        ("c", "invalid"),
        ("r", "late"),
    ]
    assert count_state_rows(advance_event_time(200)) == state_row_count


def test_join_supports_salting_hot_keys_on_both_sides(spark, awkward_dir, tmp_path):
    job = RevertMatchesStream(
        spark,
        str(tmp_path),
        claim_spread=Spread(3),
        revert_spread=Spread(2, ("c1", "c2"), 5),
    )

    matches_df = replay(job, *map(Warehouse(spark, awkward_dir).raw, job.inputs))

    assert_matches_sql(
        matches_df, load_raw_statements()["stream_revert_matches"], awkward_dir
    )


def test_skewed_key_is_distributed_across_state_partitions(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": 12})
    hot_id = PLACEHOLDER_IDS[-1]
    reverts = [make_revert("r", hot_id if i % 3 == 0 else f"c{i}") for i in range(3000)]
    job = RevertMatchesStream(spark, str(tmp_path))

    job.drain(*write_stream_inputs(job, claims=[make_claim(hot_id)], reverts=reverts))

    state_df = spark.read.load(
        f"{job.path}/checkpoints/matches", "statestore", joinSide="right"
    )
    rows_per_partition = [
        row[1]
        for row in state_df.filter(state_df.value.claim_id == hot_id)
        .groupBy("partition_id")
        .count()
        .collect()
    ]
    assert (
        len(rows_per_partition) >= 10
        and max(rows_per_partition) < sum(rows_per_partition) / 5
    )
    assert job.read().count() == 1000
    assert Spread.measured(make_df(spark, "reverts", reverts), "claim_id").hot_ids == (
        hot_id,
    )


def test_small_batches_produce_same_matches_with_bounded_state(
    spark, tmp_path, monkeypatch
):
    original_drain = StreamJob.drain
    state_row_counts = []
    monkeypatch.setattr(
        StreamJob,
        "drain",
        lambda job, *inputs: state_row_counts.append(
            count_state_rows(original_drain(job, *inputs))
        ),
    )
    claims_df = make_df(
        spark, "claims", [make_claim(f"c{i}", ts=day(i)) for i in range(400)]
    )
    reverts_df = make_df(
        spark, "reverts", [make_revert("r", f"c{i}", day(i + 14)) for i in range(400)]
    )
    job = RevertMatchesStream(
        spark, str(tmp_path), claim_spread=Spread(1), revert_spread=Spread(1)
    )

    matches_df = replay(
        job,
        claims_df,
        reverts_df,
        rows_per_core=160 // spark.sparkContext.defaultParallelism,
    )

    assert collect_sorted_rows(matches_df.select("claim_id")) == collect_sorted_rows(
        claims_df.select("id")
    )
    assert len(state_row_counts) >= 5 and max(state_row_counts) < 80


def test_bundling_claims_reduces_state_rows_without_changing_matches(spark, tmp_path):
    # Some claims and their reverts arrive in separate runs. Reverts fall on and just outside both join window bounds.
    claims = [make_claim(f"c{i}", ts=day(i / 32)) for i in range(1920)] * 2
    delays = {
        "before": -ONE_MICROSECOND,
        "first": 0 * ONE_MICROSECOND,
        "last": day(14) - day(0),
        "after": day(14) - day(0) + ONE_MICROSECOND,
    }
    reverts = [
        (name, f"c{i}", day(i / 32) + delay)
        for i in range(0, 1920, 37)
        for name, delay in delays.items()
    ]
    job = RevertMatchesStream(
        spark,
        str(tmp_path),
        claim_spread=Spread.measured(make_df(spark, "claims", claims), "id"),
        revert_spread=Spread(1),
        buckets=estimate_num_buckets(make_df(spark, "claims", claims)),
    )

    first_run_reverts = [make_revert(*row) for row in reverts if row[2] < day(30)]
    state_row_count = count_state_rows(
        job.drain(*write_stream_inputs(job, claims=claims, reverts=first_run_reverts))
    )
    job.drain(
        *write_stream_inputs(
            job, reverts=[make_revert(*row) for row in reverts if row[2] >= day(30)]
        )
    )

    expected = [
        (name, claim_id) for name, claim_id, _ in reverts if name in ("first", "last")
    ]
    assert sorted(
        map(tuple, job.read().select("revert_id", "claim_id").collect())
    ) == sorted(expected * 2)
    assert 0 < state_row_count < len(claims) / 10


def test_revert_matches_late_claim_bundled_with_newer_claims(spark, tmp_path):
    job = RevertMatchesStream(
        spark, str(tmp_path), claim_spread=Spread(1), revert_spread=Spread(1), buckets=1
    )

    job.drain(
        *write_stream_inputs(
            job,
            claims=[make_claim("x", ts=day(7))],
            reverts=[make_revert("r", "c", day(0)), make_revert("y", "y", day(7))],
        )
    )
    newer_claims = [make_claim("newer", ts=day(i)) for i in range(1, 20)]
    job.drain(
        *write_stream_inputs(
            job, claims=[make_claim("c", ts=day(0), received_at=day(7)), *newer_claims]
        )
    )

    assert collect_sorted_rows(job.read().select("claim_id", "revert_id")) == [
        ("c", "r")
    ]


def test_scheduled_join_checkpoints_snapshots_without_changelogs(
    spark, tmp_path, settings
):
    settings(DEFAULT_SPARK_CONF)
    job = RevertMatchesStream(spark, str(tmp_path))

    job.drain(*write_stream_inputs(job, claims=[make_claim("c")]))

    assert list(tmp_path.rglob("*.zip")) and not list(tmp_path.rglob("*.changelog"))
    assert {
        key: spark.conf.get(key) for key in DEFAULT_SPARK_CONF
    } == DEFAULT_SPARK_CONF


def test_bundles_are_bounded_and_contain_each_row_once(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    df = spark.range(9000).selectExpr("least(id % 9, 2) AS key", "id")

    bundles = bundle_rows(df, ["key"], max_bytes=40_000).collect()

    assert sorted((key, row.id) for key, bundle in bundles for row in bundle) == sorted(
        map(tuple, df.collect())
    )
    assert max(len(bundle) for _, bundle in bundles) == MAX_BUNDLE_ROWS


def test_daily_totals_are_stateless_and_count_out_of_order_claims(spark, tmp_path):
    job = DailyChainTotalsStream(
        spark, str(tmp_path), make_df(spark, "pharmacies", [("alpha", "01")])
    )

    state_row_count = count_state_rows(
        job.drain(
            *write_stream_inputs(
                job,
                claims=[
                    make_claim("c", price=0.004, ts=day(i + 0.5)) for i in range(60)
                ],
            )
        )
    )
    job.drain(
        *write_stream_inputs(
            job, claims=[make_claim("delivered out of order", price=0.004, ts=day(1))]
        )
    )

    assert (job.read().count(), state_row_count) == (60, 0)
    assert collect_sorted_rows(job.read().filter("fills > 1")) == [
        ("alpha", day(1).date(), 2, 0.01)
    ]


def test_join_quarantines_rows_behind_watermark(spark, tmp_path, caplog):
    job = RevertMatchesStream(spark, str(tmp_path))
    older_claims = [make_claim("old", ts=day(1)), make_claim("edge", ts=day(53))]

    job.drain(
        *write_stream_inputs(
            job,
            claims=[make_claim("new", ts=day(60))],
            reverts=[make_revert("r", "edge", day(60))],
        )
    )
    with caplog.at_level(logging.ERROR, "rxtally"):
        job.drain(
            *write_stream_inputs(
                job, claims=older_claims, reverts=[make_revert("s", "old", day(2))]
            )
        )

    assert collect_sorted_rows(job.read().select("claim_id")) == [("edge",)]
    assert collect_sorted_rows(job.set_aside().select("id", "reason")) == [
        ("old", "out_of_order"),
        ("s", "out_of_order"),
    ]
    assert "out of received_at order" in caplog.text


def test_ingest_quarantines_bad_input_and_continues(spark, tmp_path):
    job = FileIngestStream(spark, str(tmp_path / "job"))
    claims_json = json.dumps(
        [make_claim_record("good"), make_claim_record("bad", price="n/a")]
    )
    # The corrupt files are synthetic test data.
    files = {
        "claims/a.json": claims_json,
        "claims/cut.json": claims_json[:30],
        "reverts/empty.json": "",
    }
    source = FolderSource(spark, standard_folders(write_files(tmp_path / "in", files)))

    job.drain_folders(source)
    write_files(tmp_path / "in", {"claims/restored.json": claims_json})
    os.utime(tmp_path / "in/claims/restored.json", (1e9, 1e9))
    unreadable_df = job.drain_folders(source)

    assert collect_sorted_rows(job.read().select("id")) == [("good",)] * 2
    assert (
        collect_sorted_rows(job.load(CLAIMS).rejected().select("bad_columns"))
        == [(["price"],)] * 2
    )
    assert sorted(Path(row.file_path).name for row in unreadable_df.collect()) == [
        "cut.json",
        "empty.json",
    ]


def test_ingest_loads_files_skipped_by_stream_once_readable(spark, tmp_path):
    job = FileIngestStream(spark, str(tmp_path / "job"))
    files = {
        "claims/_b.json": json.dumps([make_claim_record("underscore")]),
        "claims/slow.json": "",
        "reverts/.keep": "",
    }
    source = FolderSource(spark, standard_folders(write_files(tmp_path / "in", files)))

    assert [
        Path(row.file_path).name for row in job.drain_folders(source).collect()
    ] == ["slow.json"]
    write_files(
        tmp_path / "in", {"claims/slow.json": json.dumps([make_claim_record("slow")])}
    )

    assert job.drain_folders(source).isEmpty()
    assert collect_sorted_rows(job.load(CLAIMS).valid()) == collect_sorted_rows(
        source.load(CLAIMS).valid()
    )
    assert collect_sorted_rows(job.read().select("id")) == [("slow",), ("underscore",)]


def test_downstream_job_can_start_on_empty_ingest_output(spark, tmp_path):
    source = FolderSource(
        spark,
        standard_folders(
            write_files(tmp_path / "in", {"claims/.keep": "", "reverts/.keep": ""})
        ),
    )
    ingest = FileIngestStream(spark, str(tmp_path / "ingest"))
    job = MetricsStream(spark, str(tmp_path / "job"))
    ingest.drain_folders(source)

    [query] = job.start(*map(ingest.events, job.inputs))
    try:
        write_files(
            tmp_path / "in",
            {
                "claims/a.json": json.dumps(
                    [make_claim_record(), make_claim_record(price=None)]
                )
            },
        )
        ingest.drain_folders(source)
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(job.read()) == [("01", "001", 1, 10.0, 10.0, 0)]


def test_path_with_glob_characters_is_rejected(spark):
    with pytest.raises(ValueError, match="wildcard"):
        MetricsStream(spark, "live[1]")
