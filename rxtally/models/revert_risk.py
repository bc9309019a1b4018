"""Revert risk prediction for claims."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    exp,
    greatest,
    hour,
    least,
    lit,
    log1p,
    rint,
    weekday,
    when,
)

from rxtally.functions.times import timestamp_ntz_lit
from rxtally.models.effects import Effects, Term
from rxtally.operators.events import get_claim_outcomes, is_reverted
from rxtally.operators.joins import lookup_join
from rxtally.operators.pharmacies import get_primary_chains
from rxtally.storage.scratch import materialize

# Each prior weight is the inverse of the prior variance of the term's effects on the log-odds scale.
_TERMS = (Term(("chain",), 15.0), Term(("npi",), 8.0), Term(("ndc",), 8.0))
_MAX_LOG_ODDS = 12.0
_DAYS_TO_REVERT = 7


@dataclass(frozen=True)
class RevertModel:
    """Model of revert log-odds: logistic regression on claim features, plus chain, pharmacy and drug effects."""

    coefficients: list[float]
    effects: Effects

    @classmethod
    def fit(cls, outcomes: DataFrame, as_of: date) -> "RevertModel":
        """Fit on ``get_claim_outcomes`` rows with a ``chain`` column, using only events before ``as_of``."""
        # Recent claims are right-censored: they have had little time to be reverted. "undecided" controls for this.
        days_observed = datediff(lit(as_of), col("ts").cast("date"))
        training_df = outcomes.filter(col("ts") < timestamp_ntz_lit(as_of)).withColumns(
            {
                "label": when(
                    col("first_revert_ts") < timestamp_ntz_lit(as_of), 1.0
                ).otherwise(0.0),
                "undecided": exp(-days_observed / _DAYS_TO_REVERT),
            }
        )
        coefficients = _fit_regression(training_df)

        # Taking one Newton step from the regression fit reduces fitting the effects to weighted least squares.
        risk = _probability(_base_log_odds(coefficients))
        fisher_information = F.sum(risk * (1 - risk))
        pair_stats = training_df.groupBy("npi", "chain", "ndc").agg(
            fisher_information.alias("weight"),
            (F.sum(col("label") - risk) / fisher_information).alias("target"),
        )
        return cls(
            coefficients, Effects.fit(materialize(pair_stats, "risk-cells"), _TERMS)
        )

    def save(self, output_dir: str, name: str = "revert_model") -> None:
        self.effects.save(output_dir, name, coefficients=self.coefficients)

    @classmethod
    def load(
        cls, spark: SparkSession, output_dir: str, name: str = "revert_model"
    ) -> "RevertModel":
        effects, parameters = Effects.load(spark, output_dir, name)
        return cls(parameters.coefficients, effects)

    def predict(self, claims: DataFrame) -> DataFrame:
        """Add a ``risk`` column, strictly between 0 and 1. Requires a ``chain`` column, which may be null."""
        return (
            self.effects.add_to(claims.withColumn("undecided", lit(0.0)))
            .withColumn(
                "risk", _probability(_base_log_odds(self.coefficients) + col("effects"))
            )
            .drop("effects", "undecided")
        )


def _features() -> list[Column]:
    """Return the feature columns, discretized so that any number of claims aggregates to a few thousand rows."""
    features = [
        log1p(F.abs("price")),
        ~hour("ts").between(6, 21),
        weekday(col("ts").cast("date")) >= 5,
        col("undecided"),
    ]
    return [rint(feature.cast("double") * 10) / 10 for feature in features]


def _fit_regression(training_df: DataFrame) -> list[float]:
    """Fit a logistic regression and return the intercept followed by one coefficient per ``_features`` column."""
    features = _features()
    counts = training_df.groupBy(array(*features).alias("values"), "label").agg(
        count("*").alias("weight")
    )
    # One pseudo-observation per class keeps the coefficients finite if the training data is empty or single-class.
    prior = training_df.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * len(features)).alias("values"),
        col("id").cast("double").alias("label"),
        lit(1).alias("weight"),
    )
    examples = materialize(counts.unionByName(prior), "risk-examples")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        examples.withColumn("features", array_to_vector("values"))
    )
    return [model.intercept, *map(float, model.coefficients)]


def _base_log_odds(coefficients: list[float]) -> Column:
    return sum(
        weight * feature
        for weight, feature in zip(coefficients, [lit(1.0), *_features()], strict=True)
    )


def _probability(log_odds: Column) -> Column:
    return 1 / (
        1 + exp(-least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)))
    )


def score_revert_risk(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, as_of: date
) -> DataFrame:
    """Score claims filled on or after ``as_of``, returning ``risk`` and the actual ``reverted`` outcome."""
    outcomes = materialize(
        lookup_join(
            get_claim_outcomes(claims, reverts),
            get_primary_chains(pharmacies),
            "npi",
            "left",
        ),
        "claim-outcomes",
    )
    scored = RevertModel.fit(outcomes, as_of).predict(
        outcomes.filter(col("ts") >= timestamp_ntz_lit(as_of))
    )
    return scored.select("id", "risk", is_reverted().alias("reverted"))
