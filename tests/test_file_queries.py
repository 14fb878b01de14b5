"""Tests for delivery audits and merges, checked against a brute-force reference that reads each file."""

import hashlib
from collections import Counter

import pytest

from itinera.functions.file_names import INDICATORS
from itinera.plans import queries as plans
from itinera.sources.datasets import HEALTH, MOBILITY_DATASETS, MOVEMENT
from tests.brute_force import files
from tests.support import assert_rows_equal, query_cleaned_tables


@pytest.mark.query("delivery_file_report")
def test_delivery_file_report(result, data_dir):
    expected = []
    for file in files.read_delivered_files(data_dir):
        verdict = "wrong_folder"
        if file.folder == HEALTH.folder:
            verdict = "csv" if files.health_source(file) else "other"
        elif file.folder in [dataset.folder for dataset in MOBILITY_DATASETS]:
            verdict = {".csv": "csv", ".zip": "zip"}.get(file.name[-4:], "other")
        if verdict == "zip" and files.read_archive_members(file) is None:
            verdict = "unreadable_zip"
        expected.append((file.file_path, "", len(file.content), verdict))
        for entry in files.read_archive_members(file) if verdict == "zip" else []:
            member_verdict = (
                "nested"
                if "/" in entry.member
                else "csv" if entry.member.endswith(".csv") else "other"
            )
            expected.append(
                (entry.file_path, entry.member, len(entry.content), member_verdict)
            )
    assert_rows_equal(result, expected)


@pytest.mark.query("duplicate_delivery_files")
def test_duplicate_delivery_files(result, data_dir):
    entries = []
    for file in files.read_delivered_files(data_dir):
        entries += (
            (files.read_archive_members(file) or [])
            if file.name.endswith(".zip")
            else [file]
        )
    content_counts = Counter(entry.content for entry in entries if entry.content)
    expected = [
        (
            entry.file_path,
            entry.member,
            hashlib.md5(entry.content).hexdigest(),
            content_counts[entry.content],
        )
        for entry in entries
        if content_counts[entry.content] > 1
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("csv_load_validation")
def test_csv_load_validation(result, data_dir):
    expected = []
    for dataset in MOBILITY_DATASETS:
        for csv_file in files.read_dataset_csvs(data_dir, dataset):
            header, lines = files.read_header_and_rows(csv_file)
            missing_columns = sorted(set(dataset.needed_columns) - set(header))
            validated_lines = list(files.validate_lines(csv_file, dataset))
            n_malformed = (
                None
                if missing_columns
                else sum(line.typed is None for line in validated_lines)
            )
            n_kept = (
                None if missing_columns else sum(line.kept for line in validated_lines)
            )
            file_metadata = (
                csv_file.file_path,
                csv_file.member,
                ",".join(header),
                ",".join(missing_columns),
            )
            expected.append(
                (*file_metadata, len(lines), n_malformed, n_kept, n_malformed == 0)
            )
    assert_rows_equal(result, expected)


@pytest.mark.query("missing_health_files")
def test_missing_health_files(result, data_dir):
    required_keys = {
        (name, indicator)
        for name in files.read_allowed_names(data_dir)
        for indicator in INDICATORS
    }
    delivered_files = {
        files.health_source(csv_file)[::-1]: csv_file
        for csv_file in files.read_dataset_csvs(data_dir, HEALTH)
    }
    expected = [
        *[(*key, "absent") for key in required_keys - set(delivered_files)],
        *[(*key, "not_listed") for key in set(delivered_files) - required_keys],
        *[
            (*key, "empty")
            for key in required_keys & set(delivered_files)
            if not files.read_header_and_rows(delivered_files[key])[1]
        ],
    ]
    assert_rows_equal(result, expected)


def test_upsert_movement_deliveries_initial_run_and_rerun(spark, data_dir, warehouse):
    stored_rows = query_cleaned_tables(
        data_dir,
        f"SELECT {', '.join(MOVEMENT.columns)} FROM movement ORDER BY delivered_at, file_name, line_no",
    )
    existing, incoming = (
        {row[:3]: row[3:] for row in rows if None not in row[:3]}
        for rows in (stored_rows, files.load_typed_table(data_dir, MOVEMENT))
    )
    merged = existing | incoming
    for previous in (existing, merged):
        expected = [
            (
                *key,
                *values,
                (
                    "kept"
                    if key not in incoming
                    else "updated" if key in previous else "inserted"
                ),
            )
            for key, values in merged.items()
        ]
        assert_rows_equal(
            plans.upsert_movement_deliveries(spark, data_dir, warehouse.folder),
            expected,
        )


def test_merge_health_revisions_initial_run_and_rerun(spark, data_dir, warehouse):
    stored_rows = query_cleaned_tables(
        data_dir,
        "SELECT indicator, province, date_time, casi_media7gg FROM health ORDER BY delivered_at, file_name, line_no",
    )
    existing, incoming = (
        {
            (indicator, province, time.date()): cases
            for indicator, province, time, cases in rows
        }
        for rows in (stored_rows, files.load_health_table(data_dir))
    )
    merged = existing | incoming
    for previous in (existing, merged):
        matched_actions = {
            key: "confirmed" if previous[key] == incoming[key] else "revised"
            for key in previous.keys() & incoming.keys()
        }
        expected = [
            (
                *key,
                cases,
                previous.get(key),
                matched_actions.get(key, "inserted" if key in incoming else "kept"),
            )
            for key, cases in merged.items()
        ]
        assert_rows_equal(
            plans.merge_health_revisions(spark, data_dir, warehouse.folder), expected
        )
