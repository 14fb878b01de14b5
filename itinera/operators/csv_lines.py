"""Parse delivered files into validated, typed lines, resolving each CSV's columns from its own header."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.csv_text import column_names, split_fields, unquote
from itinera.functions.evaluation import evaluate_once
from itinera.functions.file_names import base_name, parent_folder
from itinera.operators import cleaning
from itinera.operators.cleaning import KEPT, with_health_source
from itinera.operators.joins import skew_join
from itinera.operators.ranking import first_per_key
from itinera.session import materialize
from itinera.sources.datasets import HEALTH, Dataset
from itinera.sources.deliveries import DeliveredFiles, file_verdict
from itinera.sources.unpacking import CSV, ZIP

BAD_SHAPE = "bad_shape"
EMPTY = "empty"
MISSING_COLUMNS = "absent_columns"
NO_VALID_DATE = "no_valid_date"
NOT_LISTED = "not_listed"

ITEM_KEYS = ("file_path", "member")

ItemFilter = Callable[[DataFrame], DataFrame]


def _no_filter(items: DataFrame) -> DataFrame:
    return items


def _dispatch_by_dataset(
    datasets: Sequence[Dataset], build_expression: Callable[[Dataset], Column]
) -> Column:
    """Select the expression for the dataset that matches each row's ``folder``."""
    return F.coalesce(
        *[
            F.when(F.col("folder") == dataset.folder, build_expression(dataset))
            for dataset in datasets
        ]
    )


def _field_names(datasets: Sequence[Dataset]) -> list[str]:
    return sorted({name for dataset in datasets for name in dataset.fields})


def _is_undated(dataset: Dataset) -> Column:
    return F.lit(False) if dataset.time_field else cleaning.row_time(dataset).isNull()


def _parse_header(items: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Add metadata from each item's file name and header, including validation errors and field ``positions``."""
    path, names = F.col("file_path"), F.col("names")
    missing = F.array_except(
        _dispatch_by_dataset(
            datasets, lambda dataset: F.lit(sorted(dataset.needed_columns))
        ),
        names,
    )
    problem = (
        F.when(F.col("verdict") != CSV, F.nullif("verdict", F.lit(ZIP)))
        .when(F.col("header_line") == "", EMPTY)
        .when(F.size(missing) > 0, MISSING_COLUMNS)
        .when(_dispatch_by_dataset(datasets, _is_undated), NO_VALID_DATE)
    )
    parsed = items.select(
        "*",
        parent_folder(path).alias("folder"),
        F.when(F.col("member") == "", base_name(path))
        .otherwise(F.col("member"))
        .alias("file_name"),
        column_names(F.col("header_line")).alias("names"),
    )
    return parsed.select(
        "*",
        F.array_join(names, ",").alias("header"),
        F.array_join(missing, ",").alias("absent_columns"),
        problem.alias("problem"),
        F.size(names).alias("n_columns"),
        F.transform(
            F.lit(_field_names(datasets)),
            lambda name: F.array_position(names, name) - 1,
        ).alias("positions"),
    ).drop("names", "header_line")


def _parse_lines(
    files: DeliveredFiles, datasets: Sequence[Dataset], item_filter: ItemFilter
) -> DataFrame:
    """Parse lines into string fields, setting ``whole`` to whether the field count matches the header."""
    lines = files.lines(
        datasets, lambda items: _parse_header(item_filter(items), datasets)
    )
    split_lines = lines.select(
        "*", evaluate_once(split_fields(F.col("line")).alias("fields"))
    )
    fields = {
        name: unquote(F.get("fields", F.col("positions")[index].cast("int")))
        for index, name in enumerate(_field_names(datasets))
    }
    parsed = split_lines.withColumns(
        {**fields, "whole": F.size("fields") == F.col("n_columns")}
    )
    return parsed.drop("fields", "positions", "n_columns")


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("absent_columns") == "")


def read_raw_lines(files: DeliveredFiles, dataset: Dataset) -> DataFrame:
    """Like :func:`read_validated_lines`, but mark every parseable data line as ``kept``, regardless of its values."""
    lines = _parse_lines(files, [dataset], _no_filter)
    return lines.withColumns(
        {
            "problem": F.nullif("problem", F.lit(NO_VALID_DATE)),
            "defect": F.when(_is_data_line() & ~F.col("whole"), BAD_SHAPE),
            "kept": _is_data_line() & F.col("whole"),
        }
    )


def read_validated_lines(
    files: DeliveredFiles,
    datasets: Sequence[Dataset],
    item_filter: ItemFilter = _no_filter,
) -> DataFrame:
    """Return one row per line of the datasets' CSVs. Every item, CSV or not, has a row with ``line_no`` 1.

    Item columns: ``file_path``, ``member``, ``delivered_at``, ``verdict``, ``header``,
    ``absent_columns`` and ``problem`` (why it yields no rows, or null). Line columns: ``line_no``,
    ``line``, its fields as strings, ``defect`` (why it is malformed, or null) and ``kept``.
    ``item_filter`` may add columns to the items, and change their verdict to skip them.
    """
    defect = F.when(
        F.col("whole"), _dispatch_by_dataset(datasets, cleaning.defect)
    ).otherwise(BAD_SHAPE)
    lines = _parse_lines(files, datasets, item_filter)
    validated = lines.select(
        "*", evaluate_once(F.when(_is_data_line(), defect).alias("defect"))
    )
    return validated.withColumn(
        "kept",
        _is_data_line() & (_dispatch_by_dataset(datasets, cleaning.outcome) == KEPT),
    )


def read_typed_lines(
    files: DeliveredFiles, dataset: Dataset, item_filter: ItemFilter = _no_filter
) -> DataFrame:
    """Like :func:`read_validated_lines`, but cast the fields to typed columns, valid only for ``kept`` lines."""
    lines = read_validated_lines(files, [dataset], item_filter)
    return lines.select(
        *lines.drop(*dataset.fields).columns, *cleaning.typed_columns(dataset)
    )


def read_health_lines(
    files: DeliveredFiles, allow_list: DataFrame, dataset: Dataset = HEALTH
) -> DataFrame:
    """Run :func:`read_typed_lines` on allow-listed health files, with ``indicator``, ``province`` and ``cases``."""

    def apply_allow_list(items: DataFrame) -> DataFrame:
        annotated = with_health_source(
            items.withColumn("file_name", base_name(F.col("file_path"))), allow_list
        )
        is_unlisted = (F.col("verdict") == CSV) & ~F.col("listed")
        verdict = F.when(is_unlisted, NOT_LISTED).otherwise(F.col("verdict"))
        return annotated.withColumn("verdict", verdict).drop("file_name", "listed")

    return read_typed_lines(files, dataset, apply_allow_list).withColumnRenamed(
        dataset.main_measure, "cases"
    )


def with_logged_delivery_times(
    df: DataFrame, delivery_log: DataFrame | None
) -> DataFrame:
    """Override ``delivered_at`` with the earliest time in the delivery log for the row's ``file_path``, if any."""
    if delivery_log is None:
        return df
    logged_times = delivery_log.groupBy("file_path").agg(
        F.min("delivered_at").alias("logged_at")
    )
    joined = skew_join(df, logged_times, ["file_path"], "left")
    return joined.withColumn(
        "delivered_at", F.coalesce("logged_at", "delivered_at")
    ).select(*df.columns)


def find_redelivered_csvs(
    files: DeliveredFiles, dataset: Dataset, delivery_log: DataFrame | None = None
) -> DataFrame:
    """Return the CSVs that are byte-identical duplicates of an earlier delivery, each with its ``original``.

    The original has the earliest delivery time, with ties broken by the smallest path and member name. Times
    come from :func:`with_logged_delivery_times`.
    """
    csvs = files.items(file_verdict([dataset]), digests=True).filter(
        F.col("verdict") == CSV
    )
    csvs = materialize(
        with_logged_delivery_times(
            csvs.select("content_md5", "delivered_at", *ITEM_KEYS), delivery_log
        )
    )
    originals = first_per_key(csvs, ["content_md5"], ["delivered_at", *ITEM_KEYS])
    joined = skew_join(
        csvs,
        originals.select("content_md5", F.struct(*ITEM_KEYS).alias("original")),
        ["content_md5"],
    )
    return joined.filter(F.struct(*ITEM_KEYS) != F.col("original")).select(
        *ITEM_KEYS, "content_md5", "original"
    )
