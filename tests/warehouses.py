"""Helpers for building small test warehouses. All pharmacies, claims and malformed files are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rxtally.datasets import CLAIMS, PHARMACIES, PHARMACY_UPDATES, REVERTS
from rxtally.sources.deliveries import FILES_SCHEMA

TABLE_SCHEMAS = {
    "claims": CLAIMS.event_schema,
    "reverts": REVERTS.event_schema,
    "pharmacies": PHARMACIES.schema,
    "pharmacy_updates": PHARMACY_UPDATES.event_schema,
    "claim_files": FILES_SCHEMA,
    "revert_files": FILES_SCHEMA,
    "pharmacy_files": FILES_SCHEMA,
}

BASE_TIME = datetime(2025, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset: float) -> datetime:
    return BASE_TIME + timedelta(days=offset)


def make_claim(
    id, npi="01", ndc="001", price=10.0, quantity=1.0, ts=BASE_TIME, received_at=None
) -> tuple:
    return id, npi, ndc, price, quantity, ts, received_at or ts


def make_revert(id, claim_id, ts=BASE_TIME, received_at=None) -> tuple:
    return id, claim_id, ts, received_at or ts


def make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from rows using the schema of the given warehouse table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write each file to its relative path under `base_dir` and return the directory path."""
    for relative_path, body in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(
            body.encode() if isinstance(body, str) else body
        )
    return str(base_dir)


def make_claim_record(
    id="c",
    npi="01",
    ndc="001",
    price=10,
    quantity=1,
    timestamp="2025-01-01T00:00:00",
    **extra_fields,
) -> dict:
    """Build a claim record in the source JSON format."""
    return {
        "id": id,
        "npi": npi,
        "ndc": ndc,
        "price": price,
        "quantity": quantity,
        "timestamp": timestamp,
    } | extra_fields


def make_revert_record(id="r", claim_id="c", timestamp="2025-01-01T00:00:00") -> dict:
    return {"id": id, "claim_id": claim_id, "timestamp": timestamp}


def write_warehouse(warehouse_dir: Path, **tables) -> str:
    """Write every warehouse table as Parquet, leaving unspecified tables empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            warehouse_dir / f"{table_name}.parquet",
        )
    return str(warehouse_dir)


def write_edge_case_warehouse(warehouse_dir: Path, seed: int = 7) -> str:
    """Write random low-cardinality data so that ties, duplicates, hot keys and boundary values are frequent."""
    rng = random.Random(seed)
    npis = ["01"] * 5 + [
        "02",
        "03",
        "04",
        "05",
        "06",
        "1",
        "01 ",
        "",
        "000",
        "unlisted",
    ]
    ndcs = ["001"] * 4 + ["002", "003", "1", "0-01", "", "٠١"]
    chains = [
        "alpha",
        "Alpha",
        "alpha ",
        "beta",
        "é",
        "\uffee",
        "😀",
        'the "best", east',
        "",
    ]
    prices = [
        10.0,
        10.0,
        10.0,
        20.0,
        50.0,
        2.675,
        0.125,
        13.799999999999999,
        13.8,
        0.0,
        -0.0,
        -5.0,
        9000.0,
    ]
    quantities = [1.0, 1.0, 1.0, 2.0, 8.5, 10.0, 0.0, -0.0, -1.0]
    # Month and quarter boundaries, plus the hours skipped or repeated by DST transitions.
    boundary_times = [
        "03-09T02:30",
        "03-31T23:50",
        "06-30T23:50",
        "09-30T23:50",
        "11-02T01:30",
        "11-30T00:00",
    ]
    offsets = [
        timedelta(0),
        timedelta(minutes=10),
        timedelta(days=1),
        timedelta(days=7),
        timedelta(days=14),
    ]

    def sample_offset() -> timedelta:
        return rng.choice(offsets) + rng.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND

    def sample_timestamp() -> datetime:
        start = datetime.fromisoformat(f"2025-{rng.choice(boundary_times)}")
        return (
            start + sample_offset() + rng.choice([0, 0, 0, 29, 30]) * timedelta(days=1)
        )

    def inject_dirty_data(rows: list[tuple], num_columns: int) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        for row in rng.sample(rows, len(rows) // 8):
            col_index = rng.randrange(num_columns)
            invalid_value = (
                rng.choice([None, math.nan, math.inf, -math.inf])
                if isinstance(row[col_index], float)
                else None
            )
            rows[rows.index(row)] = (
                *row[:col_index],
                invalid_value,
                *row[col_index + 1 :],
            )
        return rng.sample(rows, len(rows))

    claims = []
    for i in range(1200):
        id = "hot" if i % 3 == 0 else f"c{rng.randrange(1500)}"
        ts = sample_timestamp()
        values = map(rng.choice, (npis, ndcs, prices, quantities))
        claims.append(
            make_claim(
                id,
                *values,
                datetime(2000, 1, 1) if i % 200 == 1 else ts,
                ts + sample_offset(),
            )
        )
    claims += [
        make_claim(f"again{i}", *row[1:5], row[5] + sample_offset())
        for i, row in enumerate(rng.choices(claims, k=200))
    ]
    reverts = []
    for id, *_, received_at in rng.sample(claims, 450):
        ts = received_at + sample_offset() - sample_offset()
        claim_id = rng.choice([id] * 6 + [id.upper(), "nobody"])
        reverts.append(
            make_revert(f"r{rng.randrange(900)}", claim_id, ts, ts + sample_offset())
        )
    pharmacies = [(rng.choice(chains), rng.choice(npis[:-1])) for _ in range(24)]
    updates = [
        (
            rng.choice(chains),
            rng.choice(npis),
            sample_timestamp(),
            day(rng.choice([1, 2])),
        )
        for _ in range(90)
    ]

    def make_json_files(dataset, rows: list[tuple]) -> list[tuple]:
        records = [
            {
                name: None if value is None else str(value)
                for name, value in zip(dataset.names_in_files, row)
            }
            for row in rows
        ]
        bodies = [
            json.dumps(records[part::6] + [None, 7, {}], indent=part or None)
            for part in range(6)
        ]
        bodies += [
            "[]",
            "",
            None,
            bodies[0][:-9],
            json.dumps(records[0]),
            '[{"id": "lonely"}]',
        ]
        bodies += [bodies[1], "", '[{"ID": "renamed", "note": null}]']
        source_dirs = ["input"] * 4 + ["backfill"] * 2 + ["input"] * 9
        files = [
            (f"{source_dirs[i]}/{dataset.name}/{i}.json", day(i), body)
            for i, body in enumerate(bodies)
        ]
        ignored_paths = [".hidden.json", "upper.JSON", "old/nested.json"]
        return files + [
            (f"input/{dataset.name}/{path}", BASE_TIME, bodies[0])
            for path in ignored_paths
        ]

    pharmacy_csv = "".join(
        '{},"{}"\r\n'.format(npi, chain.replace('"', '""')) for chain, npi in pharmacies
    )
    redelivered_claims = [
        make_claim(row[0], *other_row[1:])
        for row, other_row in zip(claims[:300], claims[300:])
    ]
    return write_warehouse(
        warehouse_dir,
        claims=inject_dirty_data(claims[100:], 6),
        reverts=inject_dirty_data(reverts, 3),
        pharmacies=inject_dirty_data(pharmacies, 2),
        pharmacy_updates=inject_dirty_data(updates, 3),
        claim_files=make_json_files(
            CLAIMS, inject_dirty_data(claims[:200] + redelivered_claims, 6)
        ),
        revert_files=make_json_files(REVERTS, inject_dirty_data(reverts, 3)),
        pharmacy_files=[
            ("input/pharmacies/a.csv", BASE_TIME, f"\ufeffnpi,chain\r\n{pharmacy_csv}"),
            ("input/pharmacies/b.csv", BASE_TIME, "chain,id\nalpha,02\n"),
            ("input/pharmacies/c.csv", BASE_TIME, 'chain,npi\n"cut off,02\n'),
            ("backfill/pharmacies/d.csv", BASE_TIME, "chain,npi\n\nomega,unlisted"),
        ],
    )
