"""Seven-day case forecasts per province, based on the recent trend and mobility changes.

The model extrapolates the recent growth rate and adjusts it for mobility changes not yet reflected in
case counts. The size and lag of that effect are fitted by a pooled regression over all provinces and past
days. Levels and trends use medians because duplicate file deliveries double the counts for individual days.
"""

import logging

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from itinera.analysis.epidemic import (
    PROVINCE_DAY_KEYS,
    daily_cases,
    full_outer_join_tables,
)
from itinera.analysis.mobility import mobility_ratios
from itinera.operators.regression import least_squares
from itinera.operators.series import calendar_window, value_at_day_offset, array_median
from itinera.session import materialize, materialize_with_metrics
from itinera.sources.warehouse import Warehouse

HORIZON_DAYS = 7
# Mobility lags, in days, for the distributed-lag regression.
TRAVEL_LAGS = (1, 4, 7)
FEATURES = tuple(f"travel_change_{lag}" for lag in TRAVEL_LAGS)
# Epidemics do not sustain doubling times under two days, so steeper changes are treated as noise.
_MAX_DAILY_LOG_GROWTH = 0.35
# Deviation from the trend at which a sample's regression weight is halved. Larger ones are downweighted further.
_TYPICAL_TREND_CHANGE = 0.2
# Damping factor applied to the growth rate for each day beyond the training horizon.
_DAMPING = 0.8

log = logging.getLogger(__name__)


def _lag_by_days(col_name: str, days: int) -> Column:
    return value_at_day_offset(col_name, -days, ["province_id"])


def _trailing_window(days: int) -> WindowSpec:
    return calendar_window(["province_id"]).rangeBetween(1 - days, 0)


def _rolling_median(value: Column | str, days: int) -> Column:
    return array_median(F.collect_list(value).over(_trailing_window(days)))


def _build_forecast_inputs(history: DataFrame) -> DataFrame:
    """Build point-in-time model inputs and future ``outcomes`` for each day with case data.

    The inputs are the smoothed log ``level``, its daily ``trend`` and lagged mobility (``travels``, most recent first).
    """
    ratio = F.col("mobility_ratio")
    # Log-scale mobility above the baseline so that a faulty baseline cannot dominate.
    scaled_ratio = F.when(
        F.abs(ratio) > 1, F.signum(ratio) * (1 + F.log(F.abs(ratio)))
    ).otherwise(ratio)
    log_series = history.withColumns(
        {
            "log_cases": F.when(
                F.isnotnull("cases"), F.log1p(F.greatest("cases", F.lit(0)))
            ),
            "steady_ratio": _rolling_median(scaled_ratio, 3),
        }
    )
    diffs = log_series.withColumns(
        {
            "step": F.col("log_cases") - _lag_by_days("log_cases", 1),
            "travel": F.avg("steady_ratio").over(_trailing_window(5)),
        }
    )
    trends = diffs.withColumn(
        "trend", F.coalesce(_rolling_median("step", 5), F.lit(0.0))
    )
    extrapolated_levels = F.array(
        *[_lag_by_days("log_cases", lag) + lag * F.col("trend") for lag in range(3)]
    )
    inputs = trends.withColumns(
        {
            "level": array_median(F.array_compact(extrapolated_levels)),
            "travels": F.array(
                *[_lag_by_days("travel", lag) for lag in range(max(TRAVEL_LAGS) + 2)]
            ),
        }
    )
    province_window = calendar_window(["province_id"])
    outcome = F.struct(F.col("date").alias("later"), "log_cases")
    return inputs.dropna(subset="cases").select(
        *PROVINCE_DAY_KEYS,
        "cases",
        "level",
        "trend",
        "travels",
        F.collect_list(outcome)
        .over(province_window.rangeBetween(1, HORIZON_DAYS))
        .alias("outcomes"),
        F.lead("date").over(province_window).isNull().alias("is_latest"),
    )


def _with_features(inputs: DataFrame, horizon: Column) -> DataFrame:
    """Add one feature per lag: mean lagged mobility over the horizon minus the mobility underlying the current trend."""
    mobility = F.col("travels")
    days_ahead = range(1, HORIZON_DAYS + 1)

    def compute_mobility_change(lag: int) -> Column:
        lagged_values = [
            F.when(F.col("horizon") >= day, mobility[max(lag - day, 0)]).otherwise(0)
            for day in days_ahead
        ]
        return F.coalesce(
            sum(lagged_values) / F.col("horizon") - mobility[lag + 1], F.lit(0.0)
        )

    return inputs.withColumn("horizon", horizon).withColumns(
        dict(zip(FEATURES, map(compute_mobility_change, TRAVEL_LAGS)))
    )


def _fit_trend_adjustment(inputs: DataFrame) -> Column:
    """Fit the deviation of daily growth from the trend and return it as an expression over the features.

    Samples are weighted by case level, since forecast error is measured in cases, and outliers are
    downweighted. The adjustment is 0 if there is no training data.
    """
    samples = _with_features(
        inputs.select("*", F.inline("outcomes")), F.datediff("later", "date")
    )
    deviation = (F.col("log_cases") - F.col("level")) / F.col("horizon") - F.col(
        "trend"
    )
    weighted = samples.withColumns(
        {
            "turn": deviation,
            "weight": F.exp("level") / (1 + (deviation / _TYPICAL_TREND_CHANGE) ** 4),
        }
    )
    fit = least_squares(
        weighted, [], FEATURES, "turn", weight="weight", ridge=0.01
    ).first()
    return (
        fit.intercept + sum(fit.slopes[name] * F.col(name) for name in FEATURES)
        if fit
        else F.lit(0.0)
    )


def forecast(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``naive`` (last observed value) and ``predicted`` forecasts to future target dates for provinces with history.

    ``history`` has ``cases`` and ``mobility_ratio`` per date and province, either of which may be null.
    """
    inputs = materialize(_build_forecast_inputs(history))
    latest = inputs.filter("is_latest").withColumnsRenamed(
        {"date": "known_until", "cases": "naive"}
    )
    days_ahead = F.datediff("date", "known_until")
    features = _with_features(
        targets.join(latest, "province_id"), F.least(days_ahead, F.lit(HORIZON_DAYS))
    )
    damped_days = (
        _DAMPING * (1 - F.pow(_DAMPING, days_ahead - F.col("horizon"))) / (1 - _DAMPING)
    )
    max_growth = F.lit(_MAX_DAILY_LOG_GROWTH)
    growth = F.least(
        F.greatest(F.col("trend") + _fit_trend_adjustment(inputs), -max_growth),
        max_growth,
    )
    predicted = F.greatest(
        F.expm1(F.col("level") + growth * (F.col("horizon") + damped_days)), F.lit(0.0)
    )
    return features.select(*targets.columns, "naive", predicted.alias("predicted"))


def forecast_holdout(flows: DataFrame, cases: DataFrame) -> DataFrame:
    """Hold out the last week of cases, forecast it from earlier data, and include the ``actual`` values."""
    case_counts, metrics = materialize_with_metrics(
        daily_cases(cases), day=F.max(F.unix_date("date"))
    )
    is_train = F.unix_date("date") <= F.lit(metrics["day"]).cast("int") - HORIZON_DAYS
    history = full_outer_join_tables(
        case_counts, mobility_ratios(flows).select(*PROVINCE_DAY_KEYS, "mobility_ratio")
    ).filter(is_train)
    return forecast(
        history, case_counts.filter(~is_train).withColumnRenamed("cases", "actual")
    )


def write_forecasts_with_metrics(
    forecasts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write holdout forecasts, then write and log the mean absolute error of the model and the naive baseline."""
    stored = warehouse.replace("case_forecast", forecasts)
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("predicted", "naive")
    ]
    summary = warehouse.replace(
        "case_forecast_errors",
        stored.select(F.count("*").alias("n_forecasts"), *mae_exprs),
    )
    log.info(
        "%s held-out forecasts: mean absolute error %s, against %s for the naive one.",
        *summary.first(),
    )
    return stored
