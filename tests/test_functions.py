"""Edge-case tests for the column expressions."""

import csv
from collections.abc import Callable
from datetime import datetime
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from itinera.functions import (
    csv_text,
    fields,
    file_names,
    geo,
    numeric,
    periods,
    spelling,
)
from tests.support import at, create_df, great_circle_km, date_for_day


@pytest.fixture
def evaluate(spark) -> Callable:
    """Return a helper that evaluates a column expression on values of one type, or tuples of several types."""

    def evaluate_expression(expression: Callable, values, *data_types: str) -> list:
        rows = [value if len(data_types) > 1 else (value,) for value in values]
        input_df = create_df(
            spark,
            rows,
            ", ".join(
                f"c{index} {data_type}" for index, data_type in enumerate(data_types)
            ),
        )
        return [
            row[0]
            for row in input_df.select(
                expression(*map(F.col, input_df.columns))
            ).collect()
        ]

    return evaluate_expression


def test_parse_number_returns_nearest_float(evaluate):
    cases = {
        "12": 12,
        "-0.5": -0.5,
        "007": 7,
        "2.5E+1": 25,
        "1e-60": 0,
        "16777217": 16777216,
        "999999999": 1e9,
    }
    assert evaluate(fields.parse_number, cases, "string") == list(cases.values())


def test_parse_number_is_stricter_than_cast(evaluate):
    invalid_numbers = [
        None,
        "",
        " 1",
        "1\n",
        "+1",
        ".5",
        "5.",
        "1f",
        "NaN",
        "inf",
        "1e",
        "1e9",
        "-1000000000",
        "1e999",
        "٣",
    ]
    assert set(evaluate(fields.parse_number, invalid_numbers, "string")) == {None}


def test_timestamp_and_date_parsing_requires_exact_format_and_valid_values(evaluate):
    invalid_timestamps = [
        "2023-02-29 08:00",
        "2024-03-01 24:00",
        "2024-03-01 08:60",
        "2024-03-01 08:00\n",
        "2024-03-01 8:00",
    ]
    dst_gap_time = datetime(2024, 3, 31, 2, 30)
    assert (
        evaluate(fields.parse_time, ["2024-03-31 02:30", *invalid_timestamps], "string")
        == [dst_gap_time] + [None] * 5
    )
    dates = ["2024-02-29", "2024-2-29", "2024-02-29 00:00", "0000-01-01"]
    assert evaluate(fields.parse_date, dates, "string") == [
        datetime(2024, 2, 29),
        None,
        None,
        None,
    ]


def test_rounds_half_to_even(evaluate):
    assert evaluate(
        numeric.rounded, [0.5, 1.5, 2.5, 2.7, -2.5, 3e9, None], "double"
    ) == [0, 2, 2, 3, -2, 3e9, None]


def test_ratio_is_null_for_zero_or_null_denominator(evaluate):
    assert evaluate(
        numeric.ratio, [(1, 4), (1, 0), (0, 0), (1, None)], "long", "long"
    ) == [0.25, None, None, None]


def test_fraction_digits_preserve_exact_ordering(evaluate):
    large_int = 10**17
    pairs = [
        (1, 3),
        (2, 6),
        (large_int, 3 * large_int + 1),
        (large_int + 1, large_int),
        (large_int + 2, large_int + 1),
        (-1, 3),
        (-4, 3),
        (0, 5),
        (7, 1),
    ]
    digits = dict(zip(pairs, evaluate(numeric.fraction_digits, pairs, "long", "long")))
    for left, right in product(pairs, repeat=2):
        assert (digits[left] < digits[right]) == (Fraction(*left) < Fraction(*right))


def test_line_splitting_matches_csv_module(evaluate):
    cells = [
        "",
        "a",
        " é ",
        '""',
        '"a,b"',
        '"say ""hi"", ok"',
        '""""',
        'in"side',
        "back\\",
    ]
    lines = [",".join(row) for row in product(cells, repeat=3)] + ['a,"cut, off']
    assert evaluate(csv_text.column_names, lines, "string") == [
        next(csv.reader([line])) for line in lines
    ]


def test_splits_line_with_very_long_quoted_field(evaluate):
    long_field = '12.5 41.9, "x" ' * 20_000
    line = '1,"' + long_field.replace('"', '""') + '",2'
    assert evaluate(csv_text.column_names, [line], "string") == [["1", long_field, "2"]]


def test_health_province_preserves_underscores(evaluate):
    cases = {
        "iss_bydate_reggio_emilia_terapia_intensiva.csv": "reggio_emilia",
        "iss_bydate_a_positivi_deceduti.csv": "a_positivi",
        "iss_bydate__positivi.csv": "",
        "iss_bydate_roma_positivi.CSV": "",
    }
    assert evaluate(file_names.health_province, cases, "string") == list(cases.values())


def test_slots_and_weeks_ignore_session_time_zone(evaluate):
    timestamps = [at(54, 16), at(55), at(55, 8), datetime(1969, 12, 31, 16)]
    slots = evaluate(periods.slot_number, timestamps, "timestamp_ntz")
    assert [slots[1] - slots[0], slots[2] - slots[1], slots[3]] == [1, 1, -1]
    assert evaluate(periods.slot_time, slots, "long") == timestamps
    assert evaluate(
        periods.week_start, [date_for_day(0), date_for_day(6), date_for_day(7)], "date"
    ) == [date_for_day(0), date_for_day(0), date_for_day(7)]


def test_great_circle_distance_handles_antimeridian_and_antipodes(evaluate):
    point_pairs = [
        ((45, 9), (41.9, 12.5)),
        ((0, 179.9), (0, -179.9)),
        ((90, 0), (-90, 0)),
        ((10, 10), (10, 10)),
    ]
    point_type = "struct<latitude: double, longitude: double>"
    assert evaluate(
        geo.great_circle_km, point_pairs, point_type, point_type
    ) == pytest.approx([great_circle_km(*pair) for pair in point_pairs])


def test_quadkey_interleaves_column_and_row(evaluate):
    def decode_quadkey(quadkey):
        return F.array(
            geo.tile_column(geo.tile_code(quadkey)),
            geo.tile_row(geo.tile_code(quadkey)),
        )

    cases = {"00000000000213": [3, 5], "1" * 14: [16383, 0], "2" + "0" * 13: [0, 8192]}
    assert evaluate(decode_quadkey, cases, "string") == list(cases.values())


def test_normalization_strips_accents_lowercases_and_trims(evaluate):
    assert evaluate(spelling.folded, [" Forlì ", "FORLÌ", "a  b", None], "string") == [
        "forli",
        "forli",
        "a  b",
        None,
    ]


def test_strings_share_pattern_iff_within_one_edit(evaluate):
    def is_within_one_edit(left: str, right: str) -> bool:
        while left and left[0] == right[:1]:
            left, right = left[1:], right[1:]
        return left[1:] in (right, right[1:]) or left == right[1:]

    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("1:\U0001f600", repeat=length)
    ]
    pattern_sets = [
        set(map(bytes, patterns))
        for patterns in evaluate(spelling.one_edit_patterns, texts, "string")
    ]
    for (left, left_patterns), (right, right_patterns) in product(
        zip(texts, pattern_sets), repeat=2
    ):
        assert bool(left_patterns & right_patterns) == is_within_one_edit(
            left, right
        ), (left, right)
