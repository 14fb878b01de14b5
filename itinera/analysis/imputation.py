"""Impute movement counts suppressed by the provider, mostly for falling below the privacy threshold."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from itinera.functions.numeric import positive_or_null, ratio, rounded, sum_where
from itinera.operators.flows import by_date
from itinera.operators.joins import with_group_totals
from itinera.operators.provinces import FLOW_KEYS, movement_by_province
from itinera.session import materialize
from itinera.sources.datasets import MOVEMENT

PRIVACY_THRESHOLD = 10.0
_QUANTILES = (0.1, 0.3, 0.5, 0.7, 0.9)


def _with_expected_counts(records: DataFrame, threshold: float) -> DataFrame:
    """Compute ``expected`` counts: each baseline scaled by its origin's daily observed-to-baseline ratio.

    The ratio uses only high-volume routes, since suppression of low counts would bias it upwards on small
    routes. Origins with little data are shrunk towards the national ratio. To reduce shuffle size, only records
    with a null count are carried in full, in the ``missing`` struct; the rest carry just their keys and baseline.
    """
    start_key, end_key = MOVEMENT.keys
    group_keys = ["date", "stays"]
    keyed = records.select(
        "*", by_date(), (F.col(start_key) == F.col(end_key)).alias("stays")
    )
    is_reliable = F.isnotnull("n_crisis") & (F.col("n_baseline") >= 5 * threshold)
    origins = keyed.groupBy(*group_keys, start_key).agg(
        sum_where(is_reliable, "n_crisis").alias("seen"),
        sum_where(is_reliable, "n_baseline").alias("usual"),
    )
    with_prior = with_group_totals(
        origins,
        group_keys,
        overall=F.coalesce(ratio(F.sum("seen"), F.sum("usual")), F.lit(1.0)),
    )
    scale = (F.col("seen") + threshold * F.col("overall")) / (
        F.col("usual") + threshold
    )
    scale_factors = materialize(
        with_prior.select(*group_keys, start_key, scale.alias("scale"))
    )
    missing_record = F.when(F.isnull("n_crisis"), F.struct(*records.columns))
    baselines = keyed.select(
        *group_keys, start_key, "n_baseline", missing_record.alias("missing")
    )
    # The scale factor table grows with the input. Both sides read directly from a shuffle, so AQE can split skewed origins.
    joined = baselines.join(
        scale_factors.hint("shuffle_hash"), [*group_keys, start_key]
    )
    return joined.select(
        "missing",
        positive_or_null(positive_or_null("n_baseline") * F.col("scale")).alias(
            "expected"
        ),
    )


def _truncated_mean(dispersion: float) -> Column:
    """Approximate the mean of a count, conditional on being below the threshold, by averaging a few quantiles."""
    probabilities = [quantile * F.col("chance_small") for quantile in _QUANTILES]
    return (
        F.col("expected")
        * sum(F.pow(p / (1 - p), dispersion) for p in probabilities)
        / len(probabilities)
    )


def with_estimates(
    records: DataFrame, threshold: float = PRIVACY_THRESHOLD
) -> DataFrame:
    """Add an ``estimate`` to each movement record whose ``n_crisis`` is null.

    Counts are modelled as log-logistic around their expected value, with dispersion matching Poisson noise
    at the threshold. Missingness rates for small and large counts are estimated from the data. Bayes' rule
    then gives each record's probability of being suppressed as a small count versus missing at random.
    """
    dispersion = math.sqrt(3 / threshold) / math.pi
    prob_small = F.col("chance_small")
    is_missing = F.isnotnull("missing")
    odds_large = F.pow(F.col("expected") / threshold, 1 / dispersion)
    observation = Observation()
    scored = (
        _with_expected_counts(records, threshold)
        .withColumn("chance_small", 1 / (1 + odds_large))
        .observe(
            observation,
            F.avg(F.when(prob_small < 0.01, is_missing.cast("double"))).alias(
                "if_large"
            ),
            F.avg(F.when(prob_small > 0.5, is_missing.cast("double"))).alias(
                "if_small"
            ),
        )
    )
    missing = materialize(scored.filter(is_missing))
    missing_rates = observation.get
    w_small = (missing_rates["if_small"] or 1.0) * prob_small
    w_large = (missing_rates["if_large"] or 0.0) * (1 - prob_small)
    mean = ratio(
        w_small * _truncated_mean(dispersion)
        + w_large * F.greatest("expected", F.lit(threshold)),
        w_small + w_large,
    )
    imputed = missing.select(
        "missing.*", F.coalesce(mean, F.lit(threshold / 2)).alias("estimate")
    )
    observed = records.filter(F.isnotnull("n_crisis")).dropna(
        subset=["date_time", MOVEMENT.keys[0]]
    )
    return observed.unionByName(imputed, allowMissingColumns=True)


def impute_outflows(
    movement: DataFrame, lookup: DataFrame, threshold: float = PRIVACY_THRESHOLD
) -> DataFrame:
    """Compute the ``observed`` outflow, the ``imputed`` outflow and their sum per date and origin.

    ``movement`` must be typed and still include rows with null ``n_crisis``. ``observed`` equals the daily
    outflow total. Each record is imputed once, and only if its count is missing from every delivery.
    """
    records = (
        movement.dropna(subset=list(MOVEMENT.keys))
        .groupBy("date_time", *MOVEMENT.keys)
        .agg(
            F.sum("n_crisis").alias("delivered"),
            *[F.avg(name).alias(name) for name in MOVEMENT.measures]
        )
    )
    slot_flows = (
        movement_by_province(with_estimates(materialize(records), threshold), lookup)
        .groupBy(*FLOW_KEYS)
        .agg(
            rounded(F.sum("delivered")).alias("observed"),
            F.count("estimate").alias("n_withheld"),
            F.sum("estimate").alias("imputed"),
        )
    )
    totals = [
        sum_where(F.isnotnull(name), name).alias(name)
        for name in ("observed", "n_withheld", "imputed")
    ]
    daily_outflows = slot_flows.groupBy(
        by_date(), F.col("start_id").alias("province_id")
    ).agg(*totals)
    return daily_outflows.withColumn("completed", F.col("observed") + F.col("imputed"))
