"""End-to-end CLI tests, from synthetic input files to analysis results."""

import csv
import os
from pathlib import Path

import pytest

from itinera import catalog, cli
from itinera.plans import database, prepare, refresh
from itinera.sources.datasets import HEALTH, MOVEMENT
from itinera.sources.lookups import LOOKUP_COLUMNS
from itinera.sources.warehouse import Warehouse
from tests.brute_force import files
from tests.made_up_tables import ALLOW_LIST, LOOKUP
from tests.support import assert_rows_equal, date_for_day, collect_rows, write_tree


@pytest.fixture(scope="module")
def site(spark, dirty_dir, tmp_path_factory) -> Path:
    """Create a folder with a delivery and its manually maintained lookups, then run ingest, prepare and extract."""
    folder = tmp_path_factory.mktemp("site")
    write_tree(
        folder / "raw",
        {
            file.file_path: file.content
            for file in files.read_delivered_files(dirty_dir)
        },
    )
    (folder / "names.txt").write_text("\n".join(names for names, in ALLOW_LIST))
    with open(folder / "lookup.csv", "w", encoding="utf-8", newline="") as lookup_file:
        csv.writer(lookup_file).writerows([LOOKUP_COLUMNS, *LOOKUP])
    input_args = [
        f"--raw={folder}/raw",
        f"--lookup={folder}/lookup.csv",
        f"--allow-list={folder}/names.txt",
    ]
    cli.main(["ingest", *input_args, f"--warehouse={folder}/warehouse"])
    cli.main(["prepare", f"--warehouse={folder}/warehouse"])
    cli.main(["extract", *input_args, f"--data={folder}/tables"])
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "province_day_panel",
        "flow_distance_bands",
        "tile_nearest_region",
        "health_indicator_panel",
    ],
)
def test_warehouse_and_raw_table_results_match(spark, site, name):
    cli.main(["run", name, f"--data={site}/warehouse", f"--output={site}/output"])
    stored_rows = collect_rows(spark.read.parquet(f"{site}/output/_results/{name}"))
    assert stored_rows
    assert_rows_equal(
        stored_rows, catalog.discover_queries()[name](spark, f"{site}/tables")
    )


def test_province_table_can_be_rebuilt_in_place(spark, site):
    warehouse = Warehouse(spark, f"{site}/warehouse")
    original_rows = collect_rows(warehouse.read("movement_prov"))
    cli.main(
        [
            "run",
            "province_flows",
            f"--data={warehouse.folder}",
            f"--output={warehouse.folder}",
        ]
    )
    assert_rows_equal(warehouse.read("movement_prov"), original_rows)


def test_sql_command_queries_tables_and_views(site, capsys):
    format_sum_query = "(SELECT sum(n_crisis) FROM {})".format
    statement = f"SELECT {format_sum_query('movement_prov')} = {format_sum_query('movement_prov_totalday')} AS agree"
    cli.main(["sql", statement, f"--warehouse={site}/warehouse"])
    assert "|true |" in capsys.readouterr().out


def test_check_audits_delivery_without_loading_it(site, warehouse):
    options = [
        f"--raw={site}/raw",
        f"--allow-list={site}/names.txt",
        f"--warehouse={warehouse.folder}",
    ]
    cli.main(["check", *options, "--datasets", "movement_adm", "iss"])
    audits = ["csv_checks", "duplicates", "files", "health_problems"]
    assert warehouse.tables() == [f"delivery_{name}" for name in audits]
    problems_df = warehouse.read("delivery_health_problems").filter(
        "province = 'napoli'"
    )
    assert_rows_equal(problems_df, [("napoli", "deceduti", "empty")])


@pytest.mark.parametrize("command", ["resume", "watch"])
def test_loads_with_folder_and_country_overrides(spark, tmp_path, command):
    lines = [
        ",".join(MOVEMENT.needed_columns),
        "IT,2024-02-05 08:00,1,2,,3",
        "FR,2024-02-05 08:00,1,2,,4",
    ]
    write_tree(tmp_path, {"raw/[Old] Moves (v2)/a.csv": "\n".join(lines).encode()})
    options = [
        "--dataset=movement_adm",
        "--folder=movement_adm=[Old] Moves (v2)",
        "--country=FR",
    ]
    cli.main(
        [
            command,
            f"--raw={tmp_path}/raw",
            f"--warehouse={tmp_path}/warehouse",
            *options,
        ]
    )
    assert_rows_equal(
        Warehouse(spark, f"{tmp_path}/warehouse")
        .read("movement_adm")
        .select("n_crisis"),
        [(4,)],
    )


def test_registered_database_is_visible_in_new_session_and_views_reflect_inserts(
    spark, site, tmp_path
):
    cli.main(
        ["prepare", f"--warehouse={site}/warehouse", f"--output={tmp_path}/it's here"]
    )
    warehouse = Warehouse(spark, f"{tmp_path}/it's here")
    for _ in range(2):
        database.register(warehouse, "registered")
    new_session = spark.newSession()
    new_flow = "TIMESTAMP_NTZ '2030-01-01', 'A', 'B', 5, 0, DATE '2030-01-01'"
    new_session.sql(f"INSERT INTO registered.movement_prov VALUES ({new_flow})")
    for name, build_view in prepare.MOVEMENT_VIEWS.items():
        expected_df = build_view(warehouse.read(prepare.FLOWS_TABLE))
        assert new_session.table(f"registered.{name}").dtypes == expected_df.dtypes
        assert_rows_equal(new_session.table(f"registered.{name}"), expected_df)
    assert (
        new_session.table("registered.movement_prov_totalday")
        .filter("date = '2030-01-01'")
        .count()
        == 1
    )


def test_register_rejects_path_with_glob_characters(warehouse):
    with pytest.raises(ValueError, match="pattern"):
        database.register(warehouse, "misread")


def write_movement_file(folder: Path, name: str, mtime: int, *lines: str) -> None:
    write_tree(
        folder / MOVEMENT.folder,
        {name: "\n".join([",".join(MOVEMENT.needed_columns), *lines]).encode()},
    )
    os.utime(folder / MOVEMENT.folder / name, (mtime, mtime))


def test_merge_upserts_deliveries_from_raw_folders(site, warehouse, tmp_path):
    for delivery_no in (1, 2):
        raw_dir = tmp_path / f"raw{delivery_no}"
        write_movement_file(
            raw_dir,
            "a.csv",
            delivery_no,
            f"IT,2024-02-05 08:00,1,2,,{delivery_no}",
            f"IT,2024-02-05 08:00,{delivery_no},9,,5",
        )
        health_csv = b"data,casi_media7gg\n2024-02-05,%d" % delivery_no
        write_tree(
            raw_dir / HEALTH.folder, {"iss_bydate_napoli_positivi.csv": health_csv}
        )
        cli.main(
            [
                "merge",
                f"--raw={raw_dir}",
                f"--allow-list={site}/names.txt",
                f"--warehouse={warehouse.folder}",
            ]
        )
    movement_df = warehouse.read("movement_current").select(
        *MOVEMENT.keys, "n_crisis", "action"
    )
    assert_rows_equal(
        movement_df,
        [("1", "2", 2, "updated"), ("1", "9", 5, "kept"), ("2", "9", 5, "inserted")],
    )
    assert_rows_equal(
        warehouse.read("health_current").select("cases", "previous_cases", "action"),
        [(2, 1, "revised")],
    )


def test_extract_reports_rejected_data_and_produces_refresh_input(
    spark, warehouse, tmp_path
):
    write_movement_file(
        tmp_path / "raw",
        "early.csv",
        0,
        "IT,2024-02-05 08:00,1,1,,1",
        "IT,2024-02-06 08:00,1,1,,2",
        "IT,cut",
    )
    write_movement_file(
        tmp_path / "raw", "late.csv", 10**9, "IT,2024-02-06 08:00,1,1,,4"
    )
    write_tree(tmp_path / "raw" / MOVEMENT.folder, {"narrow.csv": b"country\nIT"})
    write_tree(
        tmp_path,
        {
            "lookup.csv": ",".join(LOOKUP_COLUMNS).encode() + b"\n1,,,A",
            "names.txt": b"a",
        },
    )
    input_args = [
        f"--raw={tmp_path}/raw",
        f"--lookup={tmp_path}/lookup.csv",
        f"--allow-list={tmp_path}/names.txt",
    ]
    cli.main(
        ["extract", *input_args, "--datasets=movement_adm", f"--data={tmp_path}/tables"]
    )
    extracted_tables = Warehouse(spark, f"{tmp_path}/tables")
    assert_rows_equal(
        extracted_tables.read("movement_rows_quarantine").select("line_no", "reason"),
        [(4, "bad_shape")],
    )
    assert_rows_equal(
        extracted_tables.read("movement_rows_skipped_files").select("reason"),
        [("absent_columns",)],
    )
    cli.main(
        [
            "refresh",
            f"--data={extracted_tables.folder}",
            f"--warehouse={warehouse.folder}",
            "--since=2000-01-01",
        ]
    )
    daily_flows_df = refresh.stored_daily_flows(warehouse).select(
        "date", "n_crisis", "refreshed"
    )
    assert_rows_equal(
        daily_flows_df, [(date_for_day(0), 1, False), (date_for_day(1), 6, True)]
    )


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.discover_queries()
    )
