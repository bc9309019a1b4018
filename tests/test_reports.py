"""End-to-end CLI tests from input files to output files. All input, including malformed data, is synthetic."""

import json
import os
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxtally.cli import main
from rxtally.datasets import INPUT_DATASETS
from rxtally.plans.intake import ingest_datasets
from rxtally.plans.upserts import ClaimStore
from rxtally.queries import catalog
from rxtally.sources.deliveries import FolderSource, standard_folders
from rxtally.storage.publishing import publish_json, publish_table
from rxtally.streaming.files import FileIngestStream
from rxtally.streaming.on_time import DailyChainTotalsStream, RevertMatchesStream
from rxtally.streaming.reports import MetricsStream
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.warehouses import (
    make_claim_record,
    day,
    make_df,
    make_revert_record,
    write_files,
)

INPUT_FILES = {
    "pharmacies/a.csv": "chain,npi\nalpha,01\nbeta,02\n,05\n",
    "pharmacies/b.csv": "npi,chain\n03,gamma\n04,delta\n",
    "pharmacies/c.csv": "chain,id\nomega,99\n",
    "claims/a.json": json.dumps(
        [
            make_claim_record("c01", "01", "001", price=20, quantity=10),
            make_claim_record("c02", "01", "001", price=8, quantity=2, note="x"),
            make_claim_record("c03", "02", "001", price=30, quantity=10),
            make_claim_record("c04", "03", "001", price=85, quantity=8.5),
            make_claim_record("c05", "99", "001", price=1, quantity=10),
            make_claim_record("c06", "01", "002", price=5, quantity=0),
            make_claim_record("c07", "01", "002", price="6", quantity="4"),
        ]
    ),
    "claims/b.json": json.dumps(
        [
            make_claim_record("c08", "02", "003", price=1, quantity=8),
            make_claim_record("c08", "02", "003", price=1, quantity=8),
            make_claim_record("c09", "03", "003", price=0, quantity=0),
            make_claim_record("b01", quantity="ten"),
            make_claim_record("b02", timestamp="2024-02-30T00:00:00"),
        ]
    ),
    "claims/c.json": '[{"id":"t1","npi":',
    "reverts/a.json": json.dumps(
        [
            make_revert_record(claim_id=id)
            for id in ("c01", "c01", "c08", "zzz", "b01", None)
        ]
    ),
}

EXPECTED_METRICS = [
    dict(zip(["npi", "ndc", "fills", "total_price", "avg_price", "reverted"], row))
    for row in [
        ("01", "001", 2, 28.0, 3.0, 2),
        ("01", "002", 2, 11.0, 1.5, 0),
        ("02", "001", 1, 30.0, 3.0, 0),
        ("02", "003", 2, 2.0, 0.12, 2),
        ("03", "001", 1, 85.0, 10.0, 0),
        ("03", "003", 1, 0.0, None, 0),
        ("99", "001", 1, 1.0, 0.1, 0),
    ]
]
EXPECTED_TOP_CHAINS = [
    {
        "ndc": "001",
        "chain": [
            {"name": "alpha", "avg_price": 3.0},
            {"name": "beta", "avg_price": 3.0},
        ],
    },
    {"ndc": "002", "chain": [{"name": "alpha", "avg_price": 1.5}]},
    {
        "ndc": "003",
        "chain": [
            {"name": "beta", "avg_price": 0.12},
            {"name": "gamma", "avg_price": None},
        ],
    },
]
EXPECTED_QUANTITIES = [
    {"ndc": "001", "most_prescribed_quantity": [10.0, 2.0, 8.5]},
    {"ndc": "002", "most_prescribed_quantity": [0.0, 4.0]},
    {"ndc": "003", "most_prescribed_quantity": [8.0, 0.0]},
]
EXPECTED_REPORTS = {
    "metrics.json": EXPECTED_METRICS,
    "top_chains.json": EXPECTED_TOP_CHAINS,
    "most_prescribed_quantities.json": EXPECTED_QUANTITIES,
}


@pytest.fixture
def output(spark, tmp_path) -> Path:
    return tmp_path / "output"


def run(command: str, input_dir: str, output: Path, *options: str) -> int:
    return main(
        [*command.split(), "--input", input_dir, "--output", str(output), *options]
    )


def read_reports(output: Path) -> dict[str, list]:
    return {
        report.name: [
            record
            for part in sorted(report.glob("part-*"))
            for record in json.loads(part.read_text())
        ]
        for report in output.glob("*.json")
    }


def input_files_excluding(prefix: str) -> dict[str, str]:
    return {
        name: content
        for name, content in INPUT_FILES.items()
        if not name.startswith(prefix)
    }


@pytest.mark.parametrize(
    ("command", "report"),
    list(zip(["metrics", "recommend", "common"], EXPECTED_REPORTS)),
)
def test_each_command_writes_its_report(tmp_path, output, command, report):
    assert run(command, write_files(tmp_path / "in", INPUT_FILES), output) == 0
    assert read_reports(output) == {report: EXPECTED_REPORTS[report]}


def test_all_command_writes_reports_and_quarantines_invalid_records(
    spark, tmp_path, output, caplog
):
    with caplog.at_level(logging.INFO, "rxtally"):
        run("all", write_files(tmp_path / "in", INPUT_FILES), output, "--parts", "1")

    assert read_reports(output) == EXPECTED_REPORTS
    assert len(list(output.glob("*.json/part-*"))) == 3
    quarantine = spark.read.parquet(str(output / "intake/all/rejected_rows"))
    assert collect_sorted_rows(
        quarantine.select("dataset", "row_index", "bad_columns")
    ) == [
        ("claims", 3, ["quantity"]),
        ("claims", 4, ["timestamp"]),
        ("pharmacies", 0, ["npi"]),
        ("pharmacies", 2, ["chain"]),
        ("reverts", 5, ["claim_id"]),
    ]
    assert "claims: 10 valid and 2 rejected records in 3 files" in caplog.text
    assert "claims/c.json: the array is cut off" in caplog.text
    assert "pharmacies/c.csv lacks the columns npi" in caplog.text
    assert caplog.text.count("First rows of") == 6


@pytest.mark.parametrize(
    ("missing", "expected"),
    [
        ("claims", {}),
        (
            "pharmacies",
            {
                name: rows
                for name, rows in EXPECTED_REPORTS.items()
                if name != "top_chains.json"
            },
        ),
        (
            "reverts",
            EXPECTED_REPORTS
            | {"metrics.json": [row | {"reverted": 0} for row in EXPECTED_METRICS]},
        ),
    ],
)
def test_missing_dataset_fails_validation_without_blocking_other_reports(
    tmp_path, output, missing, expected
):
    input_dir = write_files(tmp_path / "in", input_files_excluding(missing))

    assert run("validate", input_dir, output) == 1
    assert run("all", input_dir, output) == 0
    assert read_reports(output) == expected


def test_rejected_records_do_not_fail_validation(tmp_path, output):
    assert run("validate", write_files(tmp_path / "in", INPUT_FILES), output) == 0


def test_rerun_replaces_report_without_deleting_files(tmp_path, output):
    write_files(output, {"notes.txt": "mine"})
    run(
        "common",
        write_files(tmp_path / "earlier", input_files_excluding("claims/a")),
        output,
    )
    run("common", write_files(tmp_path / "later", INPUT_FILES), output)

    assert read_reports(output) == {
        "most_prescribed_quantities.json": EXPECTED_QUANTITIES
    }
    assert len(list(output.glob("_previous/*"))) == 1
    assert (output / "notes.txt").read_text() == "mine"


def test_metrics_command_combines_multiple_input_folders(tmp_path, output):
    first_dir = write_files(tmp_path / "first", input_files_excluding("claims/b"))
    second_dir = write_files(
        tmp_path / "second", {"b.json": INPUT_FILES["claims/b.json"]}
    )
    folder_args = [
        "--pharmacies",
        f"{first_dir}/pharmacies",
        "--reverts",
        f"{first_dir}/reverts",
    ]
    folder_args += [
        "--claims",
        second_dir,
        f"{first_dir}/claims",
        f"{first_dir}/missing",
    ]

    main(["metrics", "--listed-only", "--output", str(output), *folder_args])

    assert read_reports(output) == {"metrics.json": EXPECTED_METRICS[:-1]}


def test_stream_command_picks_up_new_files(spark, tmp_path, output):
    run(
        "stream metrics",
        write_files(tmp_path / "in", input_files_excluding("claims/b")),
        output,
    )
    run("stream metrics", write_files(tmp_path / "in", INPUT_FILES), output)

    assert_same_rows(
        MetricsStream(spark, str(output / "metrics")).read().collect(), EXPECTED_METRICS
    )


def write_backdated_files(folder: Path, files: dict[str, str]) -> str:
    write_files(folder, files)
    for name in files:
        os.utime(folder / name, (day(2).timestamp(),) * 2)
    return str(folder)


def test_on_time_files_are_included_regardless_of_processing_time(
    spark, tmp_path, output
):
    for job in ("ingest", "revert-matches", "daily-chain-totals"):
        run(
            f"stream {job}", write_backdated_files(tmp_path / "in", INPUT_FILES), output
        )

    matches = RevertMatchesStream(spark, str(output / "revert-matches"))
    totals = DailyChainTotalsStream(
        spark, str(output / "daily-chain-totals"), make_df(spark, "pharmacies", [])
    )
    assert collect_sorted_rows(matches.read().select("claim_id")) == [
        ("c01",),
        ("c01",),
        ("c08",),
        ("c08",),
    ]
    assert matches.set_aside().isEmpty()
    assert collect_sorted_rows(totals.read().drop("fill_date")) == [
        ("alpha", 4, 39.0),
        ("beta", 3, 32.0),
        ("gamma", 2, 85.0),
    ]


def test_long_running_stream_ingests_and_reports_same_files_as_scheduled_run(
    spark, tmp_path, output, monkeypatch
):
    def interrupt(seconds: float) -> None:
        assert seconds == 120
        raise KeyboardInterrupt

    monkeypatch.setattr("rxtally.streaming.job.sleep", interrupt)
    files = {"claims/_b.json": INPUT_FILES["claims/b.json"], "reverts/empty.json": ""}

    run(
        "stream ingest",
        write_files(tmp_path / "in", files),
        output,
        "--every",
        "2 minutes",
    )

    assert FileIngestStream(spark, str(output / "ingest")).read().count() == 3
    assert (
        spark.read.parquet(str(output / "ingest/unreadable_files"))
        .first()
        .file_path.endswith("empty.json")
    )
    assert not (output / "ingest/_previous").exists()


def test_merge_command_keeps_one_row_per_claim(spark, tmp_path, output):
    run(
        "merge-claims",
        write_files(tmp_path / "in", input_files_excluding("claims/b")),
        output,
    )
    run("merge-claims", write_files(tmp_path / "in", INPUT_FILES), output)

    outcomes = (
        ClaimStore(spark, str(output / "claim_store")).read().groupBy("outcome").count()
    )
    assert collect_sorted_rows(outcomes) == [("inserted", 2), ("kept", 7)]


def test_named_queries_can_be_listed_and_run(spark, awkward_dir, output, capsys):
    main(["list"])
    main(
        [
            "query",
            "demand_forecast",
            "--as-of",
            "2025-07-07",
            "--tables",
            awkward_dir,
            "--output",
            str(output),
        ]
    )

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    forecast = spark.read.parquet(str(output / "demand_forecast.parquet"))
    assert str(forecast.agg(F.min("week_start")).first()[0]) == "2025-07-07"


def test_loaded_datasets_can_be_queried_with_sql(spark, tmp_path, output):
    source = FolderSource(
        spark, standard_folders(write_files(tmp_path / "in", INPUT_FILES))
    )

    ingest_datasets(source, INPUT_DATASETS, str(output)).create_views()

    assert collect_sorted_rows(
        spark.sql("SELECT id FROM claims ANTI JOIN pharmacies USING (npi)")
    ) == [("c05",)]


@pytest.mark.parametrize(("size", "parts"), [(1, 4), (3, 8), (500, 7), (500, None)])
def test_report_parts_are_json_arrays_in_key_order(spark, output, size, parts):
    records = [{"key": f'{n:03} "é"\n],', "value": n or None} for n in range(size)]
    df = spark.createDataFrame(records[::-1], "key string, value long")

    published_df = publish_json(df, str(output), "report.json", ["key"], parts)

    assert read_reports(output) == {"report.json": records}
    assert_same_rows(published_df.collect(), records)


def test_failed_write_preserves_existing_table(spark, output):
    publish_table(spark.range(3), str(output), "table")

    with pytest.raises(Exception, match="stopped"):
        publish_table(
            spark.range(9).filter("id < 5 OR raise_error('stopped')"),
            str(output),
            "table",
        )

    assert spark.read.parquet(str(output / "table")).count() == 3
    assert publish_table(spark.range(9), str(output), "table").count() == 9
