"""Time series operations. A series has one row per time step, so its size is bounded by the date range."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from itinera.session import materialize_with_metrics


def materialize_with_dates(df: DataFrame) -> tuple[DataFrame, list[datetime.date]]:
    """Materialize ``df`` and return it with its distinct ``date`` values in ascending order."""
    materialized, metrics = materialize_with_metrics(
        df, dates=F.collect_set(F.col("date").cast("string"))
    )
    return materialized, sorted(map(datetime.date.fromisoformat, metrics["dates"]))


def calendar_window(keys: Sequence[str], date_col: str = "date") -> WindowSpec:
    """Return a window over each series whose range frames are measured in calendar days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(date_col))


def value_at_day_offset(
    value: Column | str, days: int, keys: Sequence[str], date_col: str = "date"
) -> Column:
    """Return the series' value exactly ``days`` later (earlier if negative), or null if that day is missing."""
    return F.max(value).over(calendar_window(keys, date_col).rangeBetween(days, days))


def array_median(values: Column) -> Column:
    """Return the median of a short array without nulls, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def with_run_id(df: DataFrame, keys: Sequence[str], step: Column) -> DataFrame:
    """Add a ``run`` ID shared by rows of a series with consecutive integer steps (gaps and islands)."""
    return df.withColumn(
        "run", step - F.row_number().over(Window.partitionBy(*keys).orderBy(step))
    )


def join_as_of(
    df: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add to each row the value columns of the latest ``history`` row at or before its time.

    Both sides are unioned and sorted, and the history values are forward-filled, so the join never
    fans out. Rows that precede all history get nulls.
    """
    value_columns = [name for name in history.columns if name not in (*keys, time_col)]
    history_entries = history.select(
        *keys, time_col, F.struct(*value_columns).alias("_entry")
    )
    combined = df.unionByName(history_entries, allowMissingColumns=True)
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, F.isnull("_entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        combined.withColumn(
            "_latest", F.last("_entry", ignorenulls=True).over(fill_window)
        )
        .filter(F.isnull("_entry"))
        .select(*df.columns, "_latest.*")
    )
