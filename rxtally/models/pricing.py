"""Unit price prediction for individual claims and for drugs that a chain has not filled yet."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    collect_list,
    count,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    sequence,
    zeroifnull,
)

from rxtally.functions.money import is_priced, log_unit_price, unit_price
from rxtally.functions.times import timestamp_ntz_lit
from rxtally.models.effects import Effects, Term
from rxtally.operators.events import deduplicate_claims
from rxtally.operators.joins import lookup_join
from rxtally.operators.ordering import with_running_sums
from rxtally.operators.pharmacies import get_primary_chains
from rxtally.storage.scratch import materialize, materialize_with_metrics

# A prior weight of 1 is equivalent to one well-observed pharmacy-drug pair.
_DRUG = Term(("ndc",), 0.0)
_CHAIN = Term(("chain",), 1.0)
CHAIN_TERMS = (_DRUG, _CHAIN, _DRUG)
PHARMACY_TERMS = (
    *CHAIN_TERMS,
    Term(("npi",), 2.0),
    Term(("ndc", "chain"), 0.7),
    Term(("ndc", "npi"), 0.7),
)


@dataclass(frozen=True)
class PriceModel:
    """Additive model of log unit price: quantity discount, inflation, and drug, chain and pharmacy effects."""

    as_of: date
    slopes: dict[str, float]
    effects: Effects

    @classmethod
    def fit(
        cls, claims: DataFrame, as_of: date, terms: Sequence[Term] = PHARMACY_TERMS
    ) -> "PriceModel":
        """Fit the model on claims with positive price and quantity and a nullable ``chain`` column.

        Slopes are estimated within pharmacy-drug pairs to avoid confounding by drug mix.
        """
        covariates = _covariates(as_of)
        agg_exprs, slope_exprs = [], {}
        for name, covariate in covariates.items():
            agg_exprs += [
                avg(covariate).alias(name),
                regr_sxy(log_unit_price(), covariate).alias(f"{name}_sxy"),
                regr_sxx(log_unit_price(), covariate).alias(f"{name}_sxx"),
            ]
            slope_exprs[name] = zeroifnull(
                F.sum(f"{name}_sxy") / (F.sum(f"{name}_sxx") + 1)
            )
        # Additional claims for a pharmacy-drug pair mostly repeat its list price, so the weight saturates.
        weight = count("*") / (count("*") + 0.5)
        pair_stats, slopes = materialize_with_metrics(
            claims.groupBy("npi", "chain", "ndc").agg(
                weight.alias("weight"),
                avg(log_unit_price()).alias("log_price"),
                *agg_exprs,
            ),
            "price-cells",
            **slope_exprs,
        )
        target = col("log_price") - sum(
            slope * col(name) for name, slope in slopes.items()
        )
        return cls(
            as_of, slopes, Effects.fit(pair_stats.withColumn("target", target), terms)
        )

    def save(self, output_dir: str, name: str = "price_model") -> None:
        self.effects.save(output_dir, name, as_of=self.as_of, **self.slopes)

    @classmethod
    def load(
        cls, spark: SparkSession, output_dir: str, name: str = "price_model"
    ) -> "PriceModel":
        effects, parameters = Effects.load(spark, output_dir, name)
        return cls(
            parameters.as_of,
            {
                covariate: parameters[covariate]
                for covariate in _covariates(parameters.as_of)
            },
            effects,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``expected_price`` and drop unseen drugs. Requires ``quantity``, ``ts`` and the model's key columns."""
        known_drugs_df = lookup_join(
            df, self.effects.tables[_DRUG.keys], "ndc", "left_semi"
        )
        linear_term = sum(
            self.slopes[name] * covariate
            for name, covariate in _covariates(self.as_of).items()
        )
        return (
            self.effects.add_to(known_drugs_df)
            .withColumn("expected_price", exp(linear_term + col("effects")))
            .drop("effects")
        )


def _covariates(as_of: date) -> dict[str, Column]:
    # Clip the time covariate so that a few timestamps that are decades off cannot flatten the trend.
    years = datediff(col("ts").cast("date"), lit(as_of)) / 365
    return {
        "log_quantity": log("quantity"),
        "years": least(greatest(years, lit(-2.0)), lit(1.0)),
    }


def predict_unit_prices(
    claims: DataFrame, pharmacies: DataFrame, as_of: date
) -> DataFrame:
    """Train on claims filled before ``as_of`` and predict unit prices for those filled on or after it."""
    priced_claims = deduplicate_claims(claims).filter(is_priced())
    enriched_claims = materialize(
        lookup_join(priced_claims, get_primary_chains(pharmacies), "npi", "left"),
        "priced-claims",
    )
    is_training = col("ts") < timestamp_ntz_lit(as_of)
    model = PriceModel.fit(enriched_claims.filter(is_training), as_of)
    return model.predict(enriched_claims.filter(~is_training)).select(
        "id", unit_price().alias("unit_price"), "expected_price"
    )


def predict_unseen_chain_prices(
    claims: DataFrame, pharmacies: DataFrame, as_of: date
) -> DataFrame:
    """Estimate each chain's unit price for every drug that only other chains filled before ``as_of``."""
    past_claims = claims.filter(is_priced() & (col("ts") < timestamp_ntz_lit(as_of)))
    training_df = lookup_join(past_claims, get_primary_chains(pharmacies), "npi")
    model = PriceModel.fit(training_df, as_of, (*CHAIN_TERMS, _CHAIN))
    unobserved_pairs = _find_unobserved_pairs(training_df).withColumn(
        "ts", timestamp_ntz_lit(as_of)
    )
    return model.predict(unobserved_pairs).select(
        "ndc", "chain", col("expected_price").alias("est_price")
    )


def _find_unobserved_pairs(claims: DataFrame) -> DataFrame:
    """Return the drug-chain pairs that have no claims, with the drug's geometric mean ``quantity``.

    Indexes the chains and explodes only the missing indices for each drug, which avoids a full cross join.
    """
    observed_pairs = materialize(
        claims.groupBy("ndc", "chain").agg(avg(log("quantity")).alias("log_quantity")),
        "filled-pairs",
    )
    chains = with_running_sums(
        observed_pairs.select("chain").distinct(), [], ["chain"], chain_no=lit(1)
    )
    missing_indices = array_except(
        sequence(lit(1), F.max("chain_no_total")), collect_list("chain_no")
    )
    unobserved_pairs = (
        lookup_join(observed_pairs, chains, "chain")
        .groupBy("ndc")
        .agg(
            exp(avg("log_quantity")).alias("quantity"), missing_indices.alias("lacking")
        )
        .select("ndc", "quantity", explode("lacking").alias("chain_no"))
    )
    return lookup_join(unobserved_pairs, chains, "chain_no").select(
        "ndc", "chain", "quantity"
    )
