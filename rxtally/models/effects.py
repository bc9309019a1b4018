"""Additive drug, chain and pharmacy effects, shrunk towards zero where data is sparse."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from rxtally.operators.joins import lookup_join
from rxtally.storage.filesystem import escape_glob
from rxtally.storage.publishing import replacing
from rxtally.storage.scratch import materialize


@dataclass(frozen=True)
class Term:
    """A model term with one effect per value of ``keys``. ``prior_weight`` controls shrinkage towards zero."""

    keys: tuple[str, ...]
    prior_weight: float


@dataclass(frozen=True)
class Effects:
    """Fitted effects, stored as one lookup table per term with its key columns and ``effect``."""

    tables: dict[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, training_df: DataFrame, terms: Sequence[Term]) -> "Effects":
        """Fit effects by backfitting on a materialized DataFrame with ``target`` and ``weight`` columns.

        Each term is fitted in order to the residuals of the other terms. Repeating a term refits it,
        which better separates its effect from those of the terms fitted in between.
        """
        tables: dict[tuple[str, ...], DataFrame] = {}
        weight = col("weight")
        residual = col("target") - col("effects")
        for term in terms:
            other_effects = cls(
                {keys: table for keys, table in tables.items() if keys != term.keys}
            )
            effect = F.sum(weight * residual) / (F.sum(weight) + term.prior_weight)
            term_effects = (
                other_effects.add_to(training_df)
                .groupBy(*term.keys)
                .agg(effect.alias("effect"))
            )
            tables[term.keys] = materialize(term_effects, "effects")
        return cls(tables)

    def save(self, output_dir: str, name: str, **parameters: Any) -> None:
        """Write the effect tables and any additional model ``parameters`` to ``output_dir/name``."""
        spark = next(iter(self.tables.values())).sparkSession
        parameter_columns = [lit(value).alias(key) for key, value in parameters.items()]
        terms = lit([list(keys) for keys in self.tables]).alias("terms")
        with replacing(spark, output_dir, name) as staging_dir:
            spark.range(1, numPartitions=1).select(
                terms, *parameter_columns
            ).write.parquet(f"{staging_dir}/parameters")
            for keys, table in self.tables.items():
                table.write.parquet(f"{staging_dir}/{'-'.join(keys)}")

    @classmethod
    def load(
        cls, spark: SparkSession, output_dir: str, name: str
    ) -> tuple["Effects", Row]:
        """Load the effects and parameters written by ``save``."""
        path = escape_glob(f"{output_dir}/{name}")
        parameters = spark.read.parquet(f"{path}/parameters").first()
        tables = {
            tuple(keys): spark.read.parquet(f"{path}/{'-'.join(keys)}")
            for keys in parameters.terms
        }
        return cls(tables), parameters

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add an ``effects`` column with the sum of each row's effects. Unseen and null keys contribute zero."""
        df = df.withColumn("effects", lit(0.0))
        for keys, table in self.tables.items():
            df = (
                lookup_join(df, table, keys, "left")
                .withColumn("effects", col("effects") + zeroifnull("effect"))
                .drop("effect")
            )
        return df
