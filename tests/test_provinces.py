"""Unit tests for the preparation stage, using small inputs with hand-computed results."""

from itinera.operators import flows, provinces
from itinera.sources.datasets import MOVEMENT, POPULATION
from itinera.sources.raw_tables import LOOKUP_SCHEMA
from tests.support import FLOW_SCHEMA, assert_rows_equal, at, create_df, date_for_day

LOOKUP = [
    ("1|2", "Napoli|Ischia", None, "NA"),
    ("3|3", "Forlì|Ischia", "", "FC"),
    ("4||5", None, None, "AO"),
]


def test_alias_table_keeps_empty_and_duplicate_aliases(spark):
    lookup = create_df(spark, LOOKUP, LOOKUP_SCHEMA)
    expected_ids = [
        ("1", "NA"),
        ("2", "NA"),
        ("3", "FC"),
        ("3", "FC"),
        ("4", "AO"),
        ("", "AO"),
        ("5", "AO"),
    ]
    assert_rows_equal(
        provinces.alias_table(lookup, provinces.POLYGON_IDS), expected_ids
    )
    assert_rows_equal(
        provinces.alias_table(lookup, provinces.HEALTH_NAMES), [("", "FC")]
    )


def test_flows_are_summed_before_rounding(spark):
    movement = [
        (at(0), "1", "2", None, 1.25),
        (at(0), "2", "2", None, 1.25),
        (at(0), "3", "3", 1.0, 2.0),
        (at(0), "1", "4", None, 0.75),
        (at(0), "2", "5", 0.5, 0.75),
        (at(0), "01", "2", 9.0, 9.0),
        (at(0), None, "2", 9.0, 9.0),
    ]
    actual = provinces.consolidate_flows(
        create_df(spark, movement, MOVEMENT.schema),
        create_df(spark, LOOKUP, LOOKUP_SCHEMA),
    )
    assert_rows_equal(
        actual,
        [
            (at(0), "NA", "NA", 2, None),
            (at(0), "FC", "FC", 8, 4),
            (at(0), "NA", "AO", 2, 0),
        ],
    )


def test_daily_flows_sum_rounded_slot_counts(spark):
    movement = create_df(
        spark,
        [(at(0, hour), "1", "4", 1.5, 0.5) for hour in (0, 8, 16)],
        MOVEMENT.schema,
    )
    slot_flows = provinces.consolidate_flows(
        movement, create_df(spark, LOOKUP, LOOKUP_SCHEMA)
    )
    assert_rows_equal(flows.daily(slot_flows), [(date_for_day(0), "NA", "AO", 0, 6)])


def test_shared_alias_counts_fully_in_both_provinces(spark):
    rows = [
        (at(0), "Ischia", 1, 2, 3, None),
        (at(0), "Napoli", 1, 1.5, 4, None),
        (at(0), "forlì", 1, 1, 1, 1),
    ]
    actual = provinces.consolidate_population(
        create_df(spark, rows, POPULATION.schema),
        create_df(spark, LOOKUP, LOOKUP_SCHEMA),
    )
    assert_rows_equal(
        actual, [(at(0), "NA", 2, 4, 7, None), (at(0), "FC", 1, 2, 3, None)]
    )


def test_probabilities_are_ratios_of_sums_and_null_for_zero_or_null_totals(spark):
    rows = [
        (at(0), "A", "A", 3, None),
        (at(0), "A", "B", 1, 5),
        (at(1), "A", "B", 4, 5),
        (at(0), "B", "A", 0, None),
    ]
    slot_flows = create_df(spark, rows, FLOW_SCHEMA)
    expected_first_day = [
        (date_for_day(0), "A", "A", 0.75, None),
        (date_for_day(0), "A", "B", 0.25, 1),
        (date_for_day(0), "B", "A", None, None),
    ]
    assert_rows_equal(
        flows.daily_probabilities(slot_flows),
        [*expected_first_day, (date_for_day(1), "A", "B", 1, 1)],
    )
    expected_overall = [
        ("A", "A", 0.375, None),
        ("A", "B", 0.625, 1),
        ("B", "A", None, None),
    ]
    assert_rows_equal(flows.overall_probabilities(slot_flows), expected_overall)


def test_centred_week_window_spans_calendar_days_not_rows(spark):
    rows = [
        (at(day), "A", "B", count, None)
        for day, count in ((0, 1), (3, 3), (5, 4), (9, 7))
    ]
    shares = flows.week_shares(
        create_df(spark, [*rows, (at(1), "B", "A", 50, 0)], FLOW_SCHEMA)
    )
    expected = [
        (date_for_day(day), "A", "B", share, None)
        for day, share in ((0, 1 / 4), (3, 3 / 8), (5, 4 / 7), (9, 1))
    ]
    assert_rows_equal(shares, [*expected, (date_for_day(1), "B", "A", 1, None)])
