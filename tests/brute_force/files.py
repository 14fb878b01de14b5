"""Reference implementation that parses delivered files one at a time with the standard library."""

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from itinera.sources.datasets import HEALTH, Dataset


class Item(NamedTuple):
    """A standalone file (with an empty ``member``) or an archive member."""

    delivered_at: datetime
    file_path: str
    member: str
    content: bytes

    @property
    def folder(self) -> str:
        return self.file_path.rpartition("/")[0]

    @property
    def name(self) -> str:
        return self.member or self.file_path.rpartition("/")[2]


class Line(NamedTuple):
    typed: tuple | None
    """The parsed values, or None if the line is malformed."""
    kept: bool


def read_delivered_files(folder: str) -> list[Item]:
    rows = pq.read_table(f"{folder}/drop_files.parquet").to_pylist()
    return [
        Item(row["delivered_at"], row["file_path"], "", row["file_bytes"])
        for row in rows
    ]


def read_allowed_names(folder: str) -> set[str]:
    name_lists = pq.read_table(f"{folder}/province_allow_list.parquet")[
        "name_list"
    ].to_pylist()
    return {name for names in name_lists for name in names.split(",") if name}


def read_archive_members(file: Item) -> list[Item] | None:
    """Return the archive's members, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file.content))
    except zipfile.BadZipFile:
        return None
    names = [name for name in archive.namelist() if not name.endswith("/")]
    return [file._replace(member=name, content=archive.read(name)) for name in names]


def health_source(item: Item) -> tuple[str, str] | None:
    """Parse the indicator and province from a health file's name."""
    match = re.fullmatch(
        r"iss_bydate_(.+)_(positivi|ricoveri|terapia_intensiva|deceduti)\.csv",
        item.name,
    )
    return match and (match[2], match[1])


def read_dataset_csvs(folder: str, dataset: Dataset) -> list[Item]:
    """Return a dataset's CSVs in delivery order."""
    files = [
        file for file in read_delivered_files(folder) if file.folder == dataset.folder
    ]
    if dataset is HEALTH:
        return sorted(filter(health_source, files))
    unpacked = [
        member
        for file in files
        if file.name.endswith(".zip")
        for member in read_archive_members(file) or []
    ]
    return sorted(
        item
        for item in files + unpacked
        if item.name.endswith(".csv") and "/" not in item.member
    )


def read_header_and_rows(item: Item) -> tuple[list[str], list[list[str]]]:
    lines = [
        next(csv.reader([line]))
        for line in re.split(r"\r?\n", item.content.decode("utf-8-sig"))
        if line
    ]
    return (lines[0], lines[1:]) if lines else ([], [])


def number(text: str) -> float | None:
    if text and not (
        re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text)
        and abs(float(text)) < 1e9
    ):
        raise ValueError(text)
    return float(np.float32(text)) if text else None


def _parse_timestamp(text: str, time_format: str) -> datetime:
    if datetime.strptime(text, time_format).strftime(time_format) != text:
        raise ValueError(text)
    return datetime.strptime(text, time_format)


def validate_lines(item: Item, dataset: Dataset) -> Iterator[Line]:
    header, rows = read_header_and_rows(item)
    for values in rows if set(dataset.needed_columns) <= set(header) else []:
        try:
            fields = dict(zip(header, values, strict=True))
            raw_timestamp = (
                fields[dataset.time_field]
                if dataset.time_field
                else item.name.rpartition("_")[2][:-4]
            )
            parsed = (
                _parse_timestamp(
                    raw_timestamp, "%Y-%m-%d" if dataset.daily else "%Y-%m-%d %H:%M"
                ),
                *[fields[key] or None for key in dataset.keys],
                *[number(fields[measure]) for measure in dataset.measures],
            )
        except ValueError:
            yield Line(None, False)
        else:
            yield Line(
                parsed,
                (dataset is HEALTH or fields["country"] == "IT")
                and fields[dataset.main_measure] != "",
            )


def get_valid_rows(items: list[Item], dataset: Dataset) -> list[tuple[Item, tuple]]:
    return [
        (item, line.typed)
        for item in items
        for line in validate_lines(item, dataset)
        if line.kept
    ]


def load_typed_table(folder: str, dataset: Dataset) -> list[tuple]:
    return [
        row for _, row in get_valid_rows(read_dataset_csvs(folder, dataset), dataset)
    ]


def load_health_table(folder: str) -> list[tuple]:
    """Return (indicator, province, time, cases) rows for the provinces on the allow list."""
    allowed_names = read_allowed_names(folder)
    allowed_items = [
        item
        for item in read_dataset_csvs(folder, HEALTH)
        if health_source(item)[1] in allowed_names
    ]
    return [
        (*health_source(item), *row)
        for item, row in get_valid_rows(allowed_items, HEALTH)
    ]
