"""DataFrame utilities shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, desc, pmod, xxhash64

from rxtally.storage import filesystem
from rxtally.storage.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLING_BUCKETS = 2**40


class Workspace:
    """Stores one operator's intermediate tables in the cluster's shared checkpoint directory."""

    def __init__(self, directory: str):
        self._paths = (f"{directory}/{index}" for index in count())

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back, so the result survives executor loss."""
        path = next(self._paths)
        df.write.parquet(path)
        return filesystem.read_parquet(df.sparkSession, df.schema, path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted on exit.

    While it is open, shuffle files are cleaned up as soon as their table is written.
    """
    use_small_batches(spark)
    scratch_dir = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield Workspace(scratch_dir)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        filesystem.remove(spark, scratch_dir)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches for Python tasks to 4 MB, unless the session already sets a limit.

    Each batch has several off-heap copies, so Spark's 64 MB default costs hundreds of megabytes per core.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each non-null ``key_col`` with its maximum ``value_col``.

    Values are shuffled only if a check on the keys alone finds duplicates.
    """
    df = df.select(col(key_col).cast("long"), value_col).filter(
        col(key_col).isNotNull()
    )
    if df.groupBy(key_col).count().filter("count > 1").count() == 0:
        return df
    return df.groupBy(key_col).agg(F.max(value_col).alias(value_col))


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold_index``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold_index


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` documents by id hash and return their ``doc_id``, ``label`` and ``text``.

    Rows with a null id or label are excluded. Duplicate ids collapse to one row with the maximum label and text.
    """
    labels = labels.select("doc_id", col(label).alias("label")).dropna()
    bucket = pmod(xxhash64("doc_id"), _SAMPLING_BUCKETS)
    # Pre-filter so the row count reaching the final top-k stays near the limit, regardless of the partition count.
    fraction = min(1.0, (2 * limit + 100) / max(labels.count(), 1))
    chosen = (
        labels.filter(bucket < fraction * _SAMPLING_BUCKETS)
        .orderBy(bucket, "doc_id", desc("label"))
        .limit(limit)
    )
    chosen = chosen.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = documents.select("doc_id", "text").join(broadcast(chosen), "doc_id")
    return sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
