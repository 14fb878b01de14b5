"""Estimate the effect of reduced mobility on case growth.

Lockdown timing and intensity varied by province. The difference-in-differences estimator regresses each
province's week-on-week change in case growth on its lagged change in mobility, relative to the other
provinces on the same date. This removes province and date fixed effects, but does not control for
local interventions that coincided with the drop in mobility.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.analysis.epidemic import (
    PROVINCE_DAY_KEYS,
    daily_cases,
    full_outer_join_tables,
)
from itinera.analysis.mobility import mobility_ratios
from itinera.functions.numeric import positive_or_null, ratio
from itinera.operators.joins import with_group_totals
from itinera.operators.series import calendar_window, value_at_day_offset
from itinera.session import materialize

_NORMAL_95 = 1.959964
# Variance component of the change in log growth that does not shrink as case counts increase.
_BASE_VARIANCE = 0.1
# With only two provinces, the demeaned values mirror each other and the clustered standard error is uninformative.
_MIN_PROVINCES = 3


def _t_quantile_95(degrees_of_freedom: Column) -> Column:
    """Approximate the two-sided 95% critical value of Student's t using the Cornish-Fisher expansion."""
    z = _NORMAL_95
    inverse_dof = ratio(F.lit(1), degrees_of_freedom)
    terms = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    ]
    return z + sum(
        term * F.pow(inverse_dof, power) for power, term in enumerate(terms, 1)
    )


def _build_panel(flows: DataFrame, cases: DataFrame) -> DataFrame:
    """Return ``cases`` and the trailing 7-day mean mobility ratio (``travel``) per date and province."""
    joined = full_outer_join_tables(
        daily_cases(cases),
        mobility_ratios(flows).select(*PROVINCE_DAY_KEYS, "mobility_ratio"),
    )
    rolling_mobility = F.avg("mobility_ratio").over(
        calendar_window(["province_id"]).rangeBetween(-6, 0)
    )
    return joined.select(*PROVINCE_DAY_KEYS, "cases", rolling_mobility.alias("travel"))


def _lag_by_days(col_name: str, days: int) -> Column:
    return value_at_day_offset(col_name, -days, ["province_id"])


def _weekly_changes(panel: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Compute weekly changes in mobility (``x``) and daily growth (``y``) per province, date and lag, with precision weights."""
    current, lag_7d, lag_14d = (
        positive_or_null(_lag_by_days("cases", days)) for days in (0, 7, 14)
    )
    lag_structs = [
        F.struct(
            F.lit(lag).alias("lag_days"),
            (_lag_by_days("travel", lag) - _lag_by_days("travel", lag + 7)).alias("x"),
        )
        for lag in lags
    ]
    changes = panel.select(
        *PROVINCE_DAY_KEYS,
        ((F.log(current) - 2 * F.log(lag_7d) + F.log(lag_14d)) / 7).alias("y"),
        (1 / (1 / current + 4 / lag_7d + 1 / lag_14d + _BASE_VARIANCE)).alias("weight"),
        F.array(*lag_structs).alias("per_lag"),
    )
    return changes.select(
        *PROVINCE_DAY_KEYS, "y", "weight", F.inline("per_lag")
    ).dropna()


def _mean_peak_mobility_drop(panel: DataFrame, population: DataFrame) -> float | None:
    """Return the population-weighted mean of each province's largest weekly mobility drop from baseline."""
    peak_drops = panel.groupBy("province_id").agg((1 - F.min("travel")).alias("fall"))
    residents = population.groupBy("province_id").agg(
        positive_or_null(F.avg(F.coalesce("n_baseline", "n_crisis"))).alias("n")
    )
    joined = peak_drops.join(residents, "province_id").dropna()
    return joined.select(ratio(F.sum(F.col("fall") * F.col("n")), F.sum("n"))).first()[
        0
    ]


def _fit_lag_regressions(changes: DataFrame) -> DataFrame:
    """Fit a weighted regression of ``y`` on ``x`` per lag, with date fixed effects and province-clustered standard errors."""
    weight = F.col("weight")
    means = {
        f"mean_{name}": F.sum(weight * F.col(name)) / F.sum(weight) for name in "xy"
    }
    x, y = (F.col(name) - F.col(f"mean_{name}") for name in "xy")
    province_stats = (
        with_group_totals(changes, ["lag_days", "date"], **means)
        .groupBy("lag_days", "province_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(weight * x * x).alias("xx"),
            F.sum(weight * x * y).alias("xy"),
            F.sum(weight * y * y).alias("yy"),
        )
    )
    xx = F.col("xx")
    xy = F.col("xy")
    n_provinces = F.count("*")
    sum_xx = F.when(F.sum(xx) > 1e-12, F.sum(xx))
    effect = F.sum(xy) / sum_xx
    # Sum of (xy - effect * xx)^2 over provinces, expanded so it can be computed in a single aggregation.
    sum_squared_scores = F.abs(
        F.sum(xy * xy) - 2 * effect * F.sum(xx * xy) + effect * effect * F.sum(xx * xx)
    )
    std_error = (
        F.sqrt(sum_squared_scores * ratio(n_provinces, n_provinces - 1)) / sum_xx
    )
    return province_stats.groupBy("lag_days").agg(
        n_provinces.alias("n_provinces"),
        F.sum("n").alias("n_observations"),
        effect.alias("effect"),
        F.when(F.count_if(xx > 1e-12) >= _MIN_PROVINCES, std_error).alias("std_error"),
        ratio(effect * F.sum(xy), F.sum("yy")).alias("r_squared"),
    )


def estimate_lockdown_effect(
    flows: DataFrame,
    population: DataFrame,
    cases: DataFrame,
    lags: Sequence[int] = (3, 5, 7, 10, 14),
) -> DataFrame:
    """Estimate the lockdown effect, returning one row per candidate lag between mobility and reported cases.

    ``effect`` is the increase in daily case growth rate at baseline mobility relative to zero mobility, with
    ``std_error`` clustered by province. ``growth_reduction`` is ``effect`` times the observed ``travel_fall``.
    Its 95% confidence interval is null if there are too few provinces. ``r_squared`` shows which lag fits best.
    """
    panel = materialize(_build_panel(flows, cases))
    mobility_drop = F.lit(_mean_peak_mobility_drop(panel, population)).cast("double")
    reduction = mobility_drop * F.col("effect")
    margin = (
        F.abs(mobility_drop)
        * _t_quantile_95(F.col("n_provinces") - 1)
        * F.col("std_error")
    )
    return _fit_lag_regressions(materialize(_weekly_changes(panel, lags))).withColumns(
        {
            "travel_fall": mobility_drop,
            "growth_reduction": reduction,
            "reduction_low": reduction - margin,
            "reduction_high": reduction + margin,
        }
    )
