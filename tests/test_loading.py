"""Tests for file ingestion, its quarantine and audit tables, and failure recovery.

All input files are synthetic, and some are deliberately corrupted.
"""

import logging
import os
import time
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from itinera.operators.provinces import sum_by_key
from itinera.plans import ingest
from itinera.plans.resumable import ResumableLoad
from itinera.session import shared_folder
from itinera.sources import manifest
from itinera.sources.datasets import (
    COLOCATION,
    HEALTH,
    MOVEMENT,
    TILE_MOVEMENT,
    TILE_POPULATION,
)
from itinera.sources.filesystem import escape_glob, list_folder
from itinera.sources.folders import DeliveryFolder
from itinera.sources.lookups import read_allow_list, read_lookup_csv
from itinera.sources.merged import MergedTable
from itinera.sources.raw_tables import ALLOW_LIST_SCHEMA, LOOKUP_SCHEMA
from itinera.sources.warehouse import Warehouse
from itinera.streaming.movement import ingest_files
from tests.support import (
    Stop,
    assert_rows_equal,
    at,
    create_df,
    settings,
    inject_write_failure,
    write_tree,
    create_zip,
)

HEADER = "country,date_time,start_polygon_id,end_polygon_id,n_baseline,n_crisis"


def movement_csv(*counts: object) -> bytes:
    return "\n".join(
        [HEADER, *[f"IT,2024-02-05 08:00,1,2,,{count}" for count in counts]]
    ).encode()


def collect_crisis_counts(df) -> list[float]:
    return sorted(row.n_crisis for row in df.collect())


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "raw [2024]"


@pytest.fixture
def delivery(spark, root) -> DeliveryFolder:
    return DeliveryFolder(spark, str(root))


def test_load_quarantines_invalid_rows_and_reports_skipped_files(
    delivery, root, warehouse
):
    reordered_csv = b"n_crisis,x,n_baseline,end_polygon_id,start_polygon_id,date_time,country\n2,,9,b,a,2024-02-05 16:00,IT"
    archive = create_zip(
        {"good.csv": movement_csv(3), "bad.csv": movement_csv(4444)}, zipfile.ZIP_STORED
    )
    files = {
        "a.csv": movement_csv(1, "", "<10", "5,6") + b"\n\nIT,2024-02-30 08:00,1,2,,7",
        "b.zip": create_zip({"b.csv": reordered_csv, "inner/c.csv": reordered_csv}),
        "damaged.zip": archive.replace(b"4444", b"5555"),
        "cut.zip": archive[:-9],
        "narrow.csv": b"country,date_time,n_crisis,n_baseline\nIT,2024-02-05 08:00,1,1",
        "notes.txt": b"x",
        "void.csv": b"",
        "old/a.csv": movement_csv(8),
    }
    write_tree(root / MOVEMENT.folder, files)
    valid_rows = [
        (at(0, 8), "1", "2", None, 1),
        (at(0, 16), "a", "b", 9, 2),
        (at(0, 8), "1", "2", None, 3),
    ]
    for _ in range(2):
        assert_rows_equal(
            ingest.load_dataset(delivery, MOVEMENT, warehouse), valid_rows
        )
    quarantine_df = warehouse.read("movement_adm_quarantine").select(
        "line_no", "reason", F.right("line", F.lit(3))
    )
    assert_rows_equal(
        quarantine_df,
        [(4, "bad_number", "<10"), (5, "bad_shape", "5,6"), (7, "bad_time", ",,7")],
    )
    relative_path = F.substring_index("file_path", "v1/", -1)
    assert_rows_equal(
        warehouse.read("movement_adm_skipped_files").select(
            relative_path, "member", "reason"
        ),
        [
            ("b.zip", "inner/c.csv", "nested"),
            ("damaged.zip", "bad.csv", "unreadable_member"),
            ("cut.zip", "", "unreadable_zip"),
            ("narrow.csv", "", "absent_columns"),
            ("notes.txt", "", "other"),
            ("void.csv", "", "empty"),
            ("old/a.csv", "", "wrong_folder"),
        ],
    )


def test_reports_corrupt_zip_member_for_each_compression_method(
    delivery, root, warehouse
):
    methods = (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)
    files = {}
    for method in methods:
        archive = bytearray(
            create_zip(
                {"bad.csv": movement_csv(0), "good.csv": movement_csv(method)}, method
            )
        )
        archive[archive.index(b"bad.csv") + 20] ^= 0xFF
        files[f"{method}.zip"] = bytes(archive)
    write_tree(root / MOVEMENT.folder, files)
    assert collect_crisis_counts(
        ingest.load_dataset(delivery, MOVEMENT, warehouse)
    ) == sorted(methods)
    skipped_df = warehouse.read("movement_adm_skipped_files").select("member", "reason")
    assert_rows_equal(skipped_df, [("bad.csv", "unreadable_member")] * len(methods))


def test_preserves_line_numbers_when_large_files_span_partitions(
    spark, root, warehouse
):
    counts = ["junk" if line_no % 97 == 0 else line_no for line_no in range(2, 1500)]
    csv_bytes = b"\xef\xbb\xbf" + movement_csv(*counts).replace(b"\n", b"\r\n")
    files = {
        "5% + [a].csv": csv_bytes,
        "b.zip": create_zip({"1.csv": csv_bytes, "2.csv": csv_bytes}),
        "c.txt": csv_bytes,
        "old/d.csv": csv_bytes,
    }
    write_tree(root / MOVEMENT.folder, files | {"small.csv": movement_csv(1)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert (
            spark.read.text(
                escape_glob(str(root / MOVEMENT.folder / "5% + [a].csv"))
            ).rdd.getNumPartitions()
            > 5
        )
        loaded_df = ingest.load_dataset(
            DeliveryFolder(spark, str(root)), MOVEMENT, warehouse
        )
    assert collect_crisis_counts(loaded_df) == sorted(
        [1] + 3 * [count for count in counts if count != "junk"]
    )
    quarantine_df = warehouse.read("movement_adm_quarantine").select("line_no")
    assert_rows_equal(
        quarantine_df, 3 * [(line_no,) for line_no in range(97, 1500, 97)]
    )
    assert_rows_equal(
        warehouse.read("movement_adm_skipped_files").select("reason"),
        [("other",), ("wrong_folder",)],
    )


def test_loads_hidden_files_and_reports_empty_or_misplaced_files(
    spark, delivery, root, warehouse, monkeypatch
):
    monkeypatch.setattr(manifest, "_FILES_AT_ONCE", 2)
    nested_files = {
        "old/x.csv": b"x",
        "old/_y.csv": b"x",
        "old/e.csv": b"",
        "_tmp/a:b/.z": b"x",
    }
    valid_files = {
        ".x; length=1.csv": b"\n\r\n" + movement_csv(1),
        "8:00 5%.zip": create_zip({"a.csv": movement_csv(2)}),
    }
    write_tree(
        root / MOVEMENT.folder,
        nested_files
        | valid_files
        | {"_a=b.csv": movement_csv(3), "blank.csv": b"\n\n"},
    )
    misplaced_files = {
        f"{MOVEMENT.folder} draft/a.csv": movement_csv(9),
        "_top.txt": b"",
    }
    write_tree(root, misplaced_files)
    lookups = create_df(spark, [], LOOKUP_SCHEMA), create_df(
        spark, [], ALLOW_LIST_SCHEMA
    )
    ingest.load_delivery(delivery, *lookups, warehouse, [MOVEMENT])
    assert collect_crisis_counts(warehouse.read(MOVEMENT.table)) == [1, 2, 3]
    skipped_df = warehouse.read("movement_adm_skipped_files").select(
        F.substring_index("file_path", "v1/", -1), "reason"
    )
    assert_rows_equal(
        skipped_df,
        [("blank.csv", "empty"), *[(name, "wrong_folder") for name in nested_files]],
    )
    assert_rows_equal(
        warehouse.read(ingest.SKIPPED_FILES_TABLE),
        [(name, "wrong_folder") for name in misplaced_files],
    )


def test_tile_movement_uses_dataset_column_order(delivery, root, warehouse):
    csv_bytes = b"n_baseline,n_crisis,end_quadkey,start_quadkey,date_time,country\n9,2,031,012,2024-02-05 08:00,IT"
    write_tree(
        root / TILE_MOVEMENT.folder,
        {"a.csv": csv_bytes, "b.zip": create_zip({"b.csv": csv_bytes})},
    )
    loaded_df = ingest.load_dataset(delivery, TILE_MOVEMENT, warehouse)
    assert loaded_df.columns == [
        "date_time",
        "start_quadkey",
        "end_quadkey",
        "n_crisis",
        "n_baseline",
    ]
    assert_rows_equal(loaded_df, [(at(0, 8), "012", "031", 2, 9)] * 2)


def test_load_places_keeps_first_delivered_record_regardless_of_mtime(
    spark, delivery, root, warehouse
):
    archives = {
        f"{n}.zip": create_zip(
            {"a.csv": b"country,quadkey,lat,lon\nIT,01,%d,x\nIT,02" % n}
        )
        for n in (1, 2, 3)
    }
    write_tree(
        root / TILE_POPULATION.folder,
        archives | {"0.csv": b"country,quadkey,lat\nIT,01,7"},
    )
    os.utime(root / TILE_POPULATION.folder / "1.zip", (1e9, 1e9))
    delivery_times = [
        (f"{TILE_POPULATION.folder}/{n}.zip", at(day))
        for n, day in ((1, 5), (2, 4), (3, 4))
    ]
    delivery_log_df = create_df(
        spark, delivery_times, "file_path string, delivered_at timestamp_ntz"
    )
    assert_rows_equal(
        ingest.load_places(delivery, warehouse, [TILE_POPULATION], delivery_log_df)[
            "ref_tile"
        ],
        [("01", 2, None)],
    )
    assert_rows_equal(
        warehouse.read("ref_tile_quarantine").select("line"), [("IT,02",)] * 3
    )
    assert_rows_equal(
        warehouse.read("ref_tile_skipped_files").select("absent_columns"), [("lon",)]
    )


def test_load_cleans_up_shared_folder(spark, delivery, root, warehouse):
    write_tree(
        root / MOVEMENT.folder, {"a.csv": movement_csv(1), "_b.csv": movement_csv(2)}
    )
    files_before = list_folder(spark, shared_folder(spark))
    assert collect_crisis_counts(
        ingest.load_dataset(delivery, MOVEMENT, warehouse)
    ) == [1, 2]
    assert list_folder(spark, shared_folder(spark)) == files_before
    assert (root / MOVEMENT.folder / "_b.csv").exists()


def test_missing_folder_warns_and_writes_table_with_expected_schema(
    spark, delivery, warehouse, caplog
):
    with caplog.at_level(logging.WARNING, "itinera"):
        ingest.load_dataset(delivery, MOVEMENT, warehouse)
    assert "No files in" in caplog.text
    assert (
        warehouse.read(MOVEMENT.table).schema
        == create_df(spark, [], MOVEMENT.schema).schema
    )


def test_reports_colocation_files_without_date_in_name(delivery, root, warehouse):
    csv_bytes = b"country,polygon1_id,polygon2_id,link_value\nIT,1,2,2.5e-1"
    write_tree(
        root / COLOCATION.folder,
        {
            "x_2024-01-01.zip": create_zip(
                {"c_2024-02-05.csv": csv_bytes, "c_new.csv": csv_bytes}
            )
        },
    )
    assert_rows_equal(
        ingest.load_dataset(delivery, COLOCATION, warehouse), [(at(0), "1", "2", 0.25)]
    )
    assert_rows_equal(
        warehouse.read("colocation_skipped_files").select("member", "reason"),
        [("c_new.csv", "no_valid_date")],
    )


def test_load_health_distinguishes_missing_from_empty_files(
    spark, delivery, root, warehouse
):
    csv_bytes = b"casi,data,casi_media7gg\n<5,2024-02-05,2.5"
    files = {
        f"iss_bydate_{name}_positivi.csv": csv_bytes
        for name in ("la_spezia", "unlisted")
    }
    write_tree(root / HEALTH.folder, files | {"iss_bydate_la_spezia_ricoveri.csv": b""})
    tables = ingest.load_health(
        delivery,
        create_df(spark, [("la_spezia,la_spezia",)], "name_list string"),
        warehouse,
    )
    assert_rows_equal(
        ingest.union_indicator_tables(tables), [("positivi", "la_spezia", at(0), 2.5)]
    )
    assert_rows_equal(
        warehouse.read("iss_absent_files").select("indicator"),
        [("deceduti",), ("terapia_intensiva",)],
    )


def test_lookup_and_allow_list_values_are_read_verbatim(spark, tmp_path):
    lookup_csv = '\ufeffprovince_id,fb_province_id,fb_province_name,iss_province_name\r\nNA,007," L\'Aquila,\n""x""",\r\n'
    write_tree(
        tmp_path,
        {
            "lookup.csv": lookup_csv.encode(),
            "names.txt": "\ufeffroma,forlì\r\n".encode(),
        },
    )
    assert_rows_equal(
        read_lookup_csv(spark, str(tmp_path / "lookup.csv")),
        [("007", ' L\'Aquila,\n"x"', None, "NA")],
    )
    assert_rows_equal(
        read_allow_list(spark, str(tmp_path / "names.txt")), [("roma,forlì",)]
    )


@pytest.mark.parametrize(
    "table", ["movement_adm", "movement_adm_quarantine", "movement_adm_loaded_files"]
)
def test_interrupted_load_resumes_and_ingests_each_file_exactly_once(
    delivery, root, warehouse, table
):
    write_tree(
        root / MOVEMENT.folder,
        {f"{count}.csv": movement_csv(count) for count in (2, 3, 4)},
    )
    load = ResumableLoad(delivery, MOVEMENT, warehouse, files_per_batch=2)
    assert load.run(max_batches=1) == 2
    with inject_write_failure(Warehouse, "write", before=table), pytest.raises(Stop):
        load.run()
    assert collect_crisis_counts(load.rows()) == [2, 3]
    write_tree(
        root / MOVEMENT.folder, {"1.csv": movement_csv(1), "2.csv": movement_csv(99)}
    )
    assert [load.run(), load.run()] == [2, 0]
    assert (
        collect_crisis_counts(load.rows())
        == collect_crisis_counts(warehouse.read(MOVEMENT.table))
        == [1, 2, 3, 4]
    )


def test_stream_ingests_each_file_exactly_once_after_failure(delivery, root, warehouse):
    def ingest_available_files():
        ingest_files(delivery, MOVEMENT, warehouse).awaitTermination()

    ingest_available_files()
    write_tree(
        root / MOVEMENT.folder,
        {"a.csv": movement_csv(1), "_b.csv": movement_csv(2, "junk")},
    )
    ingest_available_files()
    write_tree(
        root / MOVEMENT.folder,
        {"c.zip": create_zip({"a.csv": movement_csv(1)}), "_d.csv": movement_csv(3)},
    )
    os.utime(root / MOVEMENT.folder / "c.zip", (1e9, 1e9))
    with inject_write_failure(
        Warehouse, "write", before="movement_adm_quarantine"
    ), pytest.raises(Exception, match="Stop"):
        ingest_available_files()
    ingest_available_files()
    assert collect_crisis_counts(warehouse.read(MOVEMENT.table)) == [1, 1, 2, 3]
    assert warehouse.read("movement_adm_quarantine").count() == 1


def test_stream_ingests_hidden_file_once_without_other_new_files(
    delivery, root, warehouse
):
    for files in ({"a.csv": movement_csv(1)}, {"_b.csv": movement_csv(2)}, {}):
        write_tree(root / MOVEMENT.folder, files)
        ingest_files(delivery, MOVEMENT, warehouse).awaitTermination()
    assert collect_crisis_counts(warehouse.read(MOVEMENT.table)) == [1, 2]


def test_stream_ingests_file_added_after_startup(delivery, root, warehouse):
    write_tree(root, {"incoming.csv": movement_csv(7)})
    (root / MOVEMENT.folder).mkdir(parents=True)
    stream = ingest_files(delivery, MOVEMENT, warehouse, every="1 second")
    deadline = time.monotonic() + 120
    try:
        while not stream.lastProgress and time.monotonic() < deadline:
            time.sleep(0.1)
        (root / "incoming.csv").rename(root / MOVEMENT.folder / "_late.csv")
        first_batch = warehouse.for_batch("stream", 0)
        while (
            not first_batch.is_complete("movement_adm_loaded_files")
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        stream.stop()
    assert collect_crisis_counts(warehouse.read(MOVEMENT.table)) == [7]


def test_resumable_load_rejects_table_written_by_full_load(spark, delivery, warehouse):
    warehouse.write(MOVEMENT.table, create_df(spark, [], MOVEMENT.schema))
    with pytest.raises(ValueError, match="another kind of load"):
        ResumableLoad(delivery, MOVEMENT, warehouse).run()


def test_interrupted_merge_leaves_table_readable_and_completes_on_retry(
    spark, warehouse
):
    table = MergedTable(warehouse, "totals", "part string, n bigint", "part")

    def merge_rows(*rows, batch_id, constraint=F.lit(True)):
        def combine(existing_df, updates_df):
            return sum_by_key(existing_df.union(updates_df), ["part"], ["n"]).filter(
                F.assert_true(constraint).isNull()
            )

        return table.merge(create_df(spark, rows, table.schema), combine, batch_id)

    table.create(create_df(spark, [("a", 1), ("b", 1)], table.schema))
    unaffected_partition_files = set(Path(warehouse.path("totals/part=b")).iterdir())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        merge_rows(("a", 10), batch_id=0, constraint=F.col("n") < 0)
    with inject_write_failure(
        Warehouse, "replace_partitions", before="totals"
    ), pytest.raises(Stop):
        merge_rows(("a", 10), batch_id=0)
    assert_rows_equal(table.read(), [("a", 1), ("b", 1)])
    assert merge_rows(("a", 10), batch_id=0) == ["a"]
    assert merge_rows(("a", 100), ("c", 5), batch_id=1) == ["a", "c"]
    assert_rows_equal(table.read(), [("a", 111), ("b", 1), ("c", 5)])
    assert (
        set(Path(warehouse.path("totals/part=b")).iterdir())
        == unaffected_partition_files
    )
