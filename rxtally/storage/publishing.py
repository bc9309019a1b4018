"""Publish reports and tables under fixed names in an output folder."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from rxtally.functions.partitions import is_first_in_partition
from rxtally.storage import filesystem

_LAST_POSITION = 2**63 - 1


def publish_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``output_dir/name``, replacing any existing one, and read it back."""
    spark = df.sparkSession
    with replacing(spark, output_dir, name) as staging_path:
        df.write.parquet(staging_path)
    return filesystem.read_parquet(spark, df.schema, f"{output_dir}/{name}")


def publish_json(
    df: DataFrame,
    output_dir: str,
    name: str,
    sort_keys: Sequence[str],
    num_parts: int | None = None,
) -> DataFrame:
    """Write ``df`` as the JSON report ``output_dir/name``, replacing any existing one, and read it back.

    The report is a folder of part files, each containing one JSON array. Read in file name order, the records
    are sorted by ``sort_keys``. Spark picks the number of parts from the data size unless ``num_parts`` is set.
    """
    spark = df.sparkSession
    partitioned_df = (
        df.repartitionByRange(num_parts, *sort_keys)
        if num_parts
        else df.repartitionByRange(*sort_keys)
    )
    with replacing(spark, output_dir, name) as staging_path:
        _to_json_array_lines(
            partitioned_df.sortWithinPartitions(*sort_keys)
        ).write.text(staging_path)
        part_files = filesystem.find_files(spark, staging_path, "part-*")
        renames = {
            part: f"{staging_path}/part-{index:05}.json"
            for index, part in enumerate(part_files)
        }
        filesystem.transfer_concurrently(spark, filesystem.move, renames)
    return spark.read.json(
        filesystem.escape_glob(f"{output_dir}/{name}"), df.schema, multiLine=True
    )


def _to_json_array_lines(df: DataFrame) -> DataFrame:
    """Serialize each partition as a JSON array, one record per line, without buffering it in memory.

    A partition's first record also emits the closing bracket, which a local sort moves to the end.
    """
    records_df = df.select(
        monotonically_increasing_id().alias("position"),
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record"),
    )
    position = col("position")
    record = col("record")
    first_row_lines = create_map(
        position, concat(lit("["), record), lit(_LAST_POSITION), lit("]")
    )
    other_row_lines = create_map(position, concat(lit(","), record))
    lines = when(is_first_in_partition(position), first_row_lines).otherwise(
        other_row_lines
    )
    return (
        records_df.select(explode(lines).alias("position", "line"))
        .sortWithinPartitions("position")
        .select("line")
    )


@contextmanager
def replacing(spark: SparkSession, output_dir: str, name: str) -> Iterator[str]:
    """Yield a staging path, then move it to ``output_dir/name`` on success.

    A failed write leaves the existing output in place. Replaced output is never
    deleted: it is archived under ``output_dir/_previous``.
    """
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    staging_path = f"{output_dir}/_writing-{version}"
    target_path = f"{output_dir}/{name}"
    try:
        yield staging_path
    except Exception:
        filesystem.remove(spark, staging_path)
        raise
    if filesystem.exists(spark, target_path):
        filesystem.move(spark, target_path, f"{output_dir}/_previous/{version}")
    filesystem.move(spark, staging_path, target_path)
