"""Gap detection for pharmacy claim deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from rxtally.functions.times import MICROS_PER_HOUR, epoch_micros
from rxtally.operators.joins import lookup_join
from rxtally.operators.ordering import with_lead
from rxtally.operators.quantiles import exact_quantiles, build_histogram
from rxtally.storage.scratch import materialize_with_metrics


def delivery_gaps(
    claims: DataFrame, factor: int = 10, min_hours: int = 24, min_deliveries: int = 10
) -> DataFrame:
    """Return delivery gaps that exceed both ``min_hours`` and ``factor`` times the pharmacy's median gap.

    The gap after a pharmacy's last delivery has a null ``gap_end`` and is measured up to the latest delivery overall.
    Pharmacies with fewer than ``min_deliveries`` deliveries have no reliable baseline and are excluded.
    """
    deliveries = claims.select("npi", col("received_at").alias("gap_start")).distinct()
    start = epoch_micros(col("gap_start"))
    end = epoch_micros(col("gap_end"))
    gaps, metrics = materialize_with_metrics(
        with_lead(deliveries, ["npi"], ["gap_start"], {"gap_end": "gap_start"}),
        "gaps",
        now=zeroifnull(F.max(start)),
    )
    median_gaps = exact_quantiles(
        build_histogram(gaps.filter(end.isNotNull()), ["npi"], end - start),
        ["npi"],
        usual=0.5,
    )
    gap_micros = coalesce(end, lit(metrics["now"])) - start
    return (
        lookup_join(
            gaps.filter(gap_micros > min_hours * MICROS_PER_HOUR), median_gaps, "npi"
        )
        .filter(
            (col("weight") + 1 >= min_deliveries) & (gap_micros > factor * col("usual"))
        )
        .select(
            *gaps.columns,
            (gap_micros / MICROS_PER_HOUR).alias("gap_hours"),
            (col("usual") / MICROS_PER_HOUR).alias("usual_hours"),
        )
    )
