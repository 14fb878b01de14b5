"""Cleaning rules that filter raw rows, cast them to typed columns and report rejection reasons.

Raw rows contain a dataset's required columns as strings, plus ``file_name``. The same rules apply to
tables, delivered files and streams.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.evaluation import evaluate_once
from itinera.functions.fields import (
    is_missing,
    is_number,
    parse_date,
    parse_time,
    text_or_null,
)
from itinera.functions.file_names import (
    INDICATORS,
    extract_file_date,
    health_file_name,
    health_indicator,
    health_province,
)
from itinera.operators.joins import skew_join
from itinera.sources.datasets import HEALTH, Dataset

KEPT = "kept"
OUT_OF_SCOPE = "out_of_scope"
NO_MEASURE = "no_measure"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"


def in_country(dataset: Dataset) -> Column:
    """Return a predicate matching raw rows in the dataset's country."""
    return F.col("country") == dataset.country if dataset.country else F.lit(True)


def _time_text(dataset: Dataset) -> Column:
    return (
        F.col(dataset.time_field)
        if dataset.time_field
        else extract_file_date(F.col("file_name"))
    )


def row_time(dataset: Dataset) -> Column:
    """Parse a raw row's time, returning null if it is missing or invalid."""
    return (parse_date if dataset.daily else parse_time)(_time_text(dataset))


def _has_valid_measures(dataset: Dataset) -> Column:
    return reduce(
        and_,
        [is_missing(F.col(name)) | is_number(F.col(name)) for name in dataset.measures],
    )


def typed_columns(dataset: Dataset) -> list[Column]:
    """Return expressions that cast raw rows to the typed schema. The rows must be well-formed."""
    return [
        _time_text(dataset).try_cast("timestamp_ntz").alias("date_time"),
        *[text_or_null(F.col(key)).alias(key) for key in dataset.keys],
        *[
            text_or_null(F.col(name)).try_cast("float").alias(name)
            for name in dataset.measures
        ],
    ]


def select_well_formed(
    raw_df: DataFrame, dataset: Dataset, carry: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the rows in the dataset's country that have a valid time and numeric or missing measures."""
    is_valid = row_time(dataset).isNotNull() & _has_valid_measures(dataset)
    return raw_df.filter(in_country(dataset) & is_valid).select(
        *carry, *typed_columns(dataset)
    )


def clean(raw_df: DataFrame, dataset: Dataset, carry: Sequence[str] = ()) -> DataFrame:
    """Return the rows from :func:`select_well_formed` whose main measure is present.

    Duplicates are preserved. ``carry`` lists additional raw columns to pass through.
    """
    return select_well_formed(
        raw_df.filter(F.col(dataset.main_measure) != ""), dataset, carry
    )


def defect(dataset: Dataset) -> Column:
    """Return the reason a raw row is malformed, or null if it is well-formed."""
    return F.when(row_time(dataset).isNull(), BAD_TIME).when(
        ~_has_valid_measures(dataset), BAD_NUMBER
    )


def outcome(dataset: Dataset, in_scope: Column | None = None) -> Column:
    """Return a raw row's first rejection reason, or ``kept``. Requires the ``defect`` column.

    ``in_scope`` overrides the default country filter.
    """
    in_scope = in_country(dataset) if in_scope is None else in_scope
    return (
        F.when(~in_scope.eqNullSafe(True), OUT_OF_SCOPE)
        .when(is_missing(F.col(dataset.main_measure)), NO_MEASURE)
        .otherwise(F.coalesce("defect", F.lit(KEPT)))
    )


def validate_rows(
    raw_df: DataFrame, dataset: Dataset, in_scope: Column | None = None
) -> DataFrame:
    """Annotate every raw row with its :func:`defect` and :func:`outcome` under the rules of :func:`clean`."""
    validated = raw_df.select("*", evaluate_once(defect(dataset).alias("defect")))
    return validated.withColumn("outcome", outcome(dataset, in_scope))


def allowed_provinces(allow_list: DataFrame) -> DataFrame:
    """Return the distinct ``province`` names in an allow-list."""
    names = allow_list.select(F.explode(F.split("name_list", ",")).alias("province"))
    return names.filter(F.col("province") != "").distinct()


def expected_health_files(allow_list: DataFrame) -> DataFrame:
    """Return the ``province``, ``indicator`` and ``file_name`` of each file expected for an allow-list."""
    combinations = allowed_provinces(allow_list).withColumn(
        "indicator", F.explode(F.lit(list(INDICATORS)))
    )
    return combinations.withColumn(
        "file_name", health_file_name(F.col("province"), F.col("indicator"))
    )


def with_health_source(df: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Add ``province`` and ``indicator`` parsed from ``file_name``, and a ``listed`` flag for allow-listed files."""
    file_name = F.col("file_name")
    parsed = df.withColumns(
        {
            "province": health_province(file_name),
            "indicator": health_indicator(file_name),
        }
    )
    allowed = allowed_provinces(allow_list).withColumn("listed", F.lit(True))
    return skew_join(parsed, allowed, ["province"], "left").withColumn(
        "listed", F.isnotnull("listed")
    )


def clean_health(
    raw_df: DataFrame,
    allow_list: DataFrame,
    indicators: Sequence[str] = INDICATORS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Clean the allow-listed health series into ``indicator``, ``province``, ``date_time`` and ``cases``."""
    suffix_filters = [
        F.col("file_name").endswith(f"_{indicator}.csv") for indicator in indicators
    ]
    allowed = with_health_source(
        raw_df.filter(reduce(or_, suffix_filters)), allow_list
    ).filter("listed")
    series = clean(allowed, HEALTH, carry=[*carry, "indicator", "province"])
    return series.withColumnRenamed(HEALTH.main_measure, "cases")
