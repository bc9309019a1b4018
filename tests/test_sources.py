"""Tests for reading input files. All file contents here, including the corrupt ones, are synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from rxtally.datasets import CLAIMS, INPUT_DATASETS, PHARMACIES, REVERTS
from rxtally.queries import files as file_queries
from rxtally.sources.deliveries import FolderSource, standard_folders
from rxtally.sources.records import (
    ReadOptions,
    validated_schema,
    parse_files,
    recover_files,
)
from rxtally.sources.warehouse import Warehouse
from rxtally.streaming.files import FileIngestStream
from rxtally.streaming.replay import replay
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.warehouses import (
    BASE_TIME,
    make_claim_record,
    make_df,
    make_revert_record,
    write_files,
)

CLAIM_JSON = json.dumps(make_claim_record())


def make_archive_df(spark, bodies: dict[str, str | None]):
    return make_df(
        spark, "claim_files", [(name, BASE_TIME, body) for name, body in bodies.items()]
    )


def test_json_file_must_be_a_single_valid_array(spark):
    readable = {
        "plain": f"[{CLAIM_JSON}]",
        "padded": f" \r\n[ {CLAIM_JSON} ]\t\n",
        "no records": "[]",
        "scalars": "[1, null]",
    }
    unreadable = {
        "not opened": None,
        "empty": "",
        "blank": " \n",
        "cut off": f"[{CLAIM_JSON}, {CLAIM_JSON[:20]}",
        "never closed": f"[{CLAIM_JSON}",
        "bare object": CLAIM_JSON,
        "lines": f"{CLAIM_JSON}\n{CLAIM_JSON}\n",
        "two arrays": f"[{CLAIM_JSON}]\n[{CLAIM_JSON}]",
        "arrays with a comma": f"[{CLAIM_JSON}],[1]",
        "extra bracket": f"[{CLAIM_JSON}]]",
        "closes any wrapper": f"[{CLAIM_JSON}],[1]]",
        "trailing text": f"[{CLAIM_JSON}] done",
        "trailing comma": f"[{CLAIM_JSON},]",
        "single quotes": "[{'id': 'c'}]",
        "not a number": '[{"price": NaN}]',
        "null": "null",
        "error page": "<html>timed out</html>",
    }

    parsed = parse_files(make_archive_df(spark, readable | unreadable), CLAIMS)

    assert {
        row.file_path for row in parsed.unreadable().collect() if row.reason
    } == set(unreadable)
    assert collect_sorted_rows(parsed.file_quality()) == [
        ("no records", 0, 0, 0),
        ("padded", 1, 1, 0),
        ("plain", 1, 1, 0),
        ("scalars", 2, 0, 2),
    ]


def test_numbers_in_string_fields_preserve_original_format(spark, tmp_path):
    literals = [
        "1234567890.0",
        "1.50",
        "1e3",
        "1e400",
        "-0",
        "0.12345678901234567890",
        '[1.50,"2.50"]',
        "12",
    ]
    records = [CLAIM_JSON.replace('"c"', literal) for literal in literals] + [
        CLAIM_JSON.replace('"c"', r'"say \"id\": 1.50]"')
    ]
    expected = [(text, 10.0) for text in [*literals, 'say "id": 1.50]']]
    bodies = {
        "array": f'[{",".join(records)},{{"id":2.50}}]',
        "lines": "\n".join(records),
        "broken": '[{"id":1.5,2:3}]',
    }
    files_df = make_archive_df(spark, bodies)

    parsed = parse_files(files_df, CLAIMS)
    streamed_df = replay(
        FileIngestStream(spark, str(tmp_path)), files_df, files_df.limit(0)
    )

    for df in (parsed.valid(), recover_files(files_df, CLAIMS).valid(), streamed_df):
        assert df.orderBy("row_index").select("id", "price").collect() == expected
    assert collect_sorted_rows(parsed.rejected().select("record")) == [('{"id":2.50}',)]
    assert collect_sorted_rows(parsed.unreadable().select("file_path")) == [
        ("broken",),
        ("lines",),
    ]


def test_json_records_are_cast_or_rejected_individually(spark):
    nested = {"id": "inner", "price": 0, "text": 'said "later" },{ twice ]'}
    elements = [
        make_claim_record("", 123, True, " 8.5 ", "4e0", "2025-01-01", note=nested),
        make_claim_record(price={"amount": 1}, quantity=True),
        make_claim_record(npi=None, timestamp=20250101),
        {
            name.upper() if name == "ndc" else name: value
            for name, value in make_claim_record().items()
        },
        CLAIM_JSON,
        f" {CLAIM_JSON}",
        [make_claim_record()],
        None,
        make_claim_record("{braced}", "é😀\n", price=-1, quantity=0),
    ]

    parsed = parse_files(make_archive_df(spark, {"a": json.dumps(elements)}), CLAIMS)

    assert (
        parsed.records.schema.simpleString() == validated_schema(CLAIMS).simpleString()
    )
    assert collect_sorted_rows(parsed.valid()) == [
        ("a", 0, "", "123", "true", 8.5, 4.0, BASE_TIME),
        ("a", 8, "{braced}", "é😀\n", "001", -1.0, 0.0, BASE_TIME),
    ]
    assert {
        row.row_index: row.bad_columns
        for row in parsed.rejected().collect()
        if row.record
    } == {
        1: ["price", "quantity"],
        2: ["npi", "timestamp"],
        3: ["ndc"],
        **dict.fromkeys([4, 5, 6, 7], CLAIMS.names_in_files),
    }


def test_column_is_missing_only_if_absent_from_all_records_in_file(spark):
    bodies = {
        "spread": '[{"id": null}, {"claim_id": "c", "note": {"timestamp": "2025-01-01"}}, 7]',
        "complete": json.dumps([make_revert_record(), {}]),
        "empty": "[]",
        "unreadable": "[",
    }

    assert collect_sorted_rows(
        parse_files(make_archive_df(spark, bodies), REVERTS).missing_columns()
    ) == [
        ("empty", "claim_id", 0),
        ("empty", "id", 0),
        ("empty", "timestamp", 0),
        ("spread", "timestamp", 3),
    ]


def test_fuzzed_json_parsing_matches_stdlib(spark):
    rng = random.Random(3)
    valid_json = json.dumps(
        [
            make_revert_record('a "{b', "\\"),
            7,
            make_revert_record("{", "]"),
            [{}],
            '{"id": 1}',
        ]
    )
    bodies = {}
    for i in range(1500):
        position = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *'[]{}",:\\ 1'])
        bodies[str(i)] = (
            valid_json[:position] + inserted + valid_json[position + rng.randrange(3) :]
        )
    expected = []
    for name, body in bodies.items():
        try:
            expected.append((name, len(json.loads(body))))
        except ValueError:
            continue

    result_df = (
        parse_files(make_archive_df(spark, bodies), REVERTS)
        .file_quality()
        .select("file_path", "total_rows")
    )

    assert 100 < len(expected) < 1400
    assert_same_rows(result_df.collect(), expected)


def test_csv_columns_are_resolved_by_header_per_file(spark):
    bodies = {
        "a": '\ufeff"npi",note,chain\r\n\r\n01,"two\r\nlines","the ""best"", east"\r\n02,, beta \r\n03\r\n',
        "b": '\nchain,npi\nNA,04\n"",05\n \n5" shop,0\r6',
        "wrong case": "Chain,npi\nalpha,07\n",
        "header only": "chain,npi",
        "no header": "\ufeff\r\n",
        "open quote": 'chain,npi\nalpha,"08\n',
        "too many fields": "chain,npi\nalpha,09\nbeta,10,\n",
    }

    parsed = parse_files(make_archive_df(spark, bodies), PHARMACIES)

    assert collect_sorted_rows(parsed.valid()) == [
        ("a", 0, 'the "best", east', "01"),
        ("a", 1, " beta ", "02"),
        ("b", 0, "NA", "04"),
        ("b", 3, '5" shop', "0\r6"),
    ]
    assert collect_sorted_rows(parsed.rejected()) == [
        ("a", 2, ["chain"], "03"),
        ("b", 1, ["chain"], '"",05'),
        ("b", 2, ["npi"], " "),
        ("wrong case", 0, ["chain"], "alpha,07"),
    ]
    assert collect_sorted_rows(parsed.missing_columns()) == [("wrong case", "chain", 1)]
    assert [name for name, _ in collect_sorted_rows(parsed.unreadable())] == [
        "no header",
        "open quote",
        "too many fields",
    ]


def test_fuzzed_csv_parsing_matches_stdlib(spark):
    rng = random.Random(5)
    tokens = ["a", "b", "é", " ", ",", ",", '"', '""', "\n", "\r\n"]
    bodies = {
        str(n): "chain,npi,note\n" + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for n in range(3000)
    }
    expected_valid, expected_unreadable = [], []
    for name, body in bodies.items():
        # Append a sentinel line to detect an unclosed quote, which would consume it.
        _, *records, last_row = [
            fields
            for fields in csv.reader(io.StringIO(f"{body}\nend", newline=""))
            if fields
        ]
        if last_row != ["end"] or any(len(fields) > 3 for fields in records):
            expected_unreadable.append((name,))
        else:
            expected_valid += [
                (name, n, *fields[:2])
                for n, fields in enumerate(records)
                if fields[1:] and all(fields[:2])
            ]

    parsed = parse_files(make_archive_df(spark, bodies), PHARMACIES)

    assert_same_rows(parsed.valid().collect(), expected_valid)
    assert_same_rows(
        parsed.unreadable().select("file_path").collect(), expected_unreadable
    )


def test_multi_megabyte_files_are_not_truncated(spark):
    long_name = 'say ""hello"", \n' * 50_000
    pharmacies_csv = "chain,npi\n" + "alpha,01\n" * 300_000 + f'"{long_name}",02\n'
    claims_json = json.dumps(
        [make_claim_record()] * 40_000 + [make_claim_record(id="x" * 3_000_000)]
    )

    for body, dataset, expected_count in [
        (pharmacies_csv, PHARMACIES, 300_001),
        (claims_json, CLAIMS, 40_001),
    ]:
        parsed = parse_files(make_archive_df(spark, {"a": body}), dataset)
        assert collect_sorted_rows(parsed.file_quality()) == [
            ("a", expected_count, expected_count, 0)
        ]


def test_read_options_override_default_parsing(spark):
    records = [
        make_claim_record("007", timestamp="01/01/2025"),
        make_claim_record(npi="NA"),
    ]
    options = ReadOptions(
        time_formats=("MM/dd/yyyy",), null_tokens=("NA",), strip_leading_zeros=True
    )

    parsed = parse_files(
        make_archive_df(spark, {"a": json.dumps(records)}), CLAIMS, options
    )

    assert collect_sorted_rows(parsed.valid()) == [
        ("a", 0, "007", "1", "1", 10.0, 1.0, BASE_TIME)
    ]


def test_claims_are_recovered_from_objects_and_json_lines(spark):
    lines = [
        f"{CLAIM_JSON}\r",
        "",
        f"{CLAIM_JSON},",
        f"{CLAIM_JSON} {CLAIM_JSON}",
        json.dumps(CLAIM_JSON),
        "{}",
        f" {CLAIM_JSON}",
        CLAIM_JSON[:-1],
    ]
    bodies = {
        "array": f"[\n{CLAIM_JSON}\n]",
        "cut-off array": f"[\n{CLAIM_JSON},\n{CLAIM_JSON}\n",
        "lines": "\n".join(lines),
        "not opened": None,
        "object": "\n" + json.dumps(make_claim_record(), indent=2),
    }

    recovered_df = recover_files(make_archive_df(spark, bodies), CLAIMS).valid()

    assert collect_sorted_rows(recovered_df) == [
        (name, line_index, "c", "01", "001", 10.0, 1.0, BASE_TIME)
        for name, line_index in [
            ("cut-off array", 2),
            ("lines", 0),
            ("lines", 6),
            ("object", 0),
        ]
    ]


def test_folder_source_reads_only_matching_top_level_files(spark, tmp_path):
    valid_json = f"[{CLAIM_JSON}]"
    ignored = [
        ".hidden.json",
        "upper.JSON",
        "a.json.tmp",
        "old/a.json",
        "day=1/a.json",
        "folder.json/a.json",
    ]
    files = dict.fromkeys(["a b%20[1].json", "_underscore.json", *ignored], valid_json)
    files |= {"empty é.json": "", "_empty.json": "", "binary.json": b"[\xff]"}
    files |= {
        "bad checksum.json": valid_json,
        ".bad checksum.json.crc": b"crc\0\0\0\2\0\0\0\0\0",
    }
    folder = write_files(tmp_path / "claims [2025]", files)

    parsed = FolderSource(
        spark, {"claims": [folder, f"{folder}/", str(tmp_path / "missing")]}
    ).load(CLAIMS)

    def collect_file_names(df) -> list[str]:
        return sorted(Path(row.file_path).name for row in df.collect())

    assert collect_file_names(parsed.valid()) == ["_underscore.json", "a b%20[1].json"]
    assert collect_file_names(parsed.unreadable()) == [
        "_empty.json",
        "bad checksum.json",
        "binary.json",
        "empty é.json",
    ]


@pytest.mark.parametrize("dataset", INPUT_DATASETS, ids=lambda dataset: dataset.name)
def test_folder_and_archive_sources_return_same_records(
    spark, sample_dir, tmp_path, dataset
):
    for table_path in Path(sample_dir).glob("*_files.parquet"):
        write_files(
            tmp_path,
            {
                row["file_path"]: row["body"] or ""
                for row in pq.read_table(table_path).to_pylist()
            },
        )

    folder_df = (
        FolderSource(spark, standard_folders(str(tmp_path / "input")))
        .load(dataset)
        .records
    )
    archive_df = Warehouse(spark, sample_dir).archive(dataset).load(dataset).records

    relative_path_df = folder_df.withColumn(
        "file_path", substring_index("file_path", "/", -3)
    )
    assert_same_rows(
        relative_path_df.drop("problem").collect(), archive_df.drop("problem").collect()
    )


def test_unreadable_files_query(spark, data_dir):
    result_df = (
        file_queries.unreadable_files(spark, data_dir)
        .filter("reason <> ''")
        .drop("reason")
    )

    assert_matches_sql(
        result_df,
        "SELECT dataset, file_path FROM parsed_files WHERE root = 'input' AND records IS NULL",
        data_dir,
    )


def test_rejected_rows_query(spark, data_dir):
    assert_matches_sql(
        file_queries.rejected_rows(spark, data_dir)
        .filter("record IS NOT NULL")
        .drop("record"),
        """SELECT dataset, file_path, row_index, bad_columns
           FROM file_records WHERE root = 'input' AND bad_columns <> []""",
        data_dir,
    )


def test_recovered_claims_come_only_from_skipped_files(spark, data_dir):
    recovered_df = file_queries.recover_skipped_claims(spark, data_dir)

    assert recovered_df.columns == ["file_path", "line_index", *CLAIMS.columns]
    assert recovered_df.join(
        file_queries.unreadable_files(spark, data_dir), "file_path", "left_anti"
    ).isEmpty()
