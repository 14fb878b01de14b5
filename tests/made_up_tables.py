"""Small raw tables covering the data quality issues the jobs must handle. All data is synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from itinera.functions.file_names import INDICATORS
from itinera.sources.datasets import (
    COLOCATION,
    DATASETS,
    HEALTH,
    MOBILITY_FOLDER,
    MOVEMENT,
    POPULATION,
    TILE_MOVEMENT,
    TILE_POPULATION,
    Dataset,
)
from itinera.sources.raw_tables import ALLOW_LIST_SCHEMA, FILES_SCHEMA, LOOKUP_SCHEMA
from tests.support import create_arrow_table, sample_folder, create_zip

FOLDER_KINDS = ("sample", "dirty", "empty")
SCHEMAS = {
    **{dataset.raw_table: dataset.raw_schema for dataset in DATASETS},
    "province_lookup": LOOKUP_SCHEMA,
    "province_allow_list": ALLOW_LIST_SCHEMA,
    "drop_files": FILES_SCHEMA,
}

# The date range covers a leap day, the default refresh cutoff and the start of daylight saving time.
FIRST_DAY, N_DAYS = datetime(2024, 2, 26), 37

LOOKUP = [
    ("1|2", "Napoli|Ischia, l'isola", "napoli", "NA"),
    ("3|3", 'Forlì "alta"|Forlì "alta"', "forli_cesena|cesena", "FC"),
    ("4||5", "Aosta||Courmayeur", "aosta||", "NULL"),
    ("5|6", "Aosta|Sud\U0001f600", "aosta|sud_terapia_intensiva", "\U0001f600"),
    ("007", " Bari", "bari", "Ａ"),
    ("8", "", None, "007"),
    ("9", "Enna", "enna", "EN"),
    ("10", "Lodi", "lodi", "LO"),
    (None, None, "", "ZZ"),
]
ALLOW_LIST = [
    ("napoli,forli_cesena,,cesena,napoli",),
    ("aosta,sud_terapia_intensiva,enna,lodi,atlantide",),
    ("",),
]

_POLYGONS = ["1", "2", "3", "4", "5", "6", "007", "8", "9", "10", "7", "1 "]
_NAMES = [
    "Napoli",
    "Ischia, l'isola",
    'Forlì "alta"',
    "Aosta",
    "Courmayeur",
    "Sud\U0001f600",
    " Bari",
    "Enna",
    "Lodi",
]
_MISSPELLED_NAMES = [
    "NAPOLI ",
    'Forli\u0300 "alta"',
    "Aostaa",
    "osta",
    "Sud\U0001f601",
    "Bari",
    "Ennaaa",
    "Loid",
    " ",
    "É",
]
_HEALTH_NAMES = [
    "napoli",
    "forli_cesena",
    "cesena",
    "aosta",
    "sud_terapia_intensiva",
    "enna",
    "bari",
    "atlantide",
]
_INVALID_NUMBERS = [
    "\\N",
    "NaN",
    "12,5",
    "<10",
    "1e9",
    " 4",
    "4\t",
    "+3",
    ".5",
    "5.",
    "1d",
    "Infinity",
    "0x1F",
    "٣",
]
_EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-3.5",
    "2.5e1",
    "1E-2",
    "0012",
    "12.0",
    "0.5",
    "1.5",
    "2.5",
    "16777217",
    "0000000001",
]
_INVALID_TIMESTAMPS = [
    "2024-02-30 08:00",
    "2024-03-01 24:00",
    "2024-03-01T08:00",
    "2024-03-01 08:00:00",
    "2024-3-1 8:00",
]
_INVALID_DATES = ["2023-02-29", "2024-13-01", "20240301", "2024-03-01 ", "2024-03"]


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all raw tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _quadkey(column: int, row: int) -> str:
    return "".join(
        str((column >> bit & 1) + 2 * (row >> bit & 1)) for bit in reversed(range(14))
    )


class _DirtyDataGenerator:
    """Generates each dataset's records as dictionaries of raw strings, injecting invalid values into some."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        # Cover the centre of the map, where adjacent tiles share no quadkey prefix, and the map edges.
        cells = [(8190 + dx, 8190 + dy) for dx in range(4) for dy in range(3)] + [
            (0, 0),
            (16383, 0),
        ]
        self.tiles = [_quadkey(*cell) for cell in cells] + ["1202", "0000000000000x"]

    def number(self, base_value: float) -> str | None:
        draw = self.random.random()
        if draw < 0.14:
            return self.random.choice(
                ["", None]
                if draw < 0.06
                else _INVALID_NUMBERS if draw < 0.09 else _EDGE_CASE_NUMBERS
            )
        return f"{round(base_value * self.random.uniform(0.8, 1.2) * 4) / 4:g}"

    def sometimes(self, value: str, invalid_values: Sequence[str]) -> str | None:
        return (
            self.random.choice([*invalid_values, "", None])
            if self.random.random() < 0.04
            else value
        )

    def times(self, days: Iterable[int]) -> Iterator[tuple[int, datetime]]:
        for day in days:
            for hours in (0, 8, 16, *([2.5] if day % 17 == 0 else [])):
                if day != 9 and self.random.random() < 0.95:
                    yield day, FIRST_DAY + timedelta(days=day, hours=hours)

    def record(
        self,
        dataset: Dataset,
        time: datetime,
        keys: Sequence[str],
        baseline: float,
        crisis: float,
    ) -> dict:
        return {
            "file_name": f"{dataset.table}_{time:%Y-%m-%d_%H%M}.csv",
            "time": time,
            "country": self.sometimes("IT", ["FR", "it", "IT "]),
            "date_time": self.sometimes(f"{time:%Y-%m-%d %H:%M}", _INVALID_TIMESTAMPS),
            **{name: self.sometimes(key, []) for name, key in zip(dataset.keys, keys)},
            **{
                name: self.number(crisis if "crisis" in name else baseline)
                for name in dataset.measures
            },
        }

    def movement(self, days: Iterable[int]) -> Iterator[dict]:
        for day, time in self.times(days):
            for start_index, start_id in enumerate(_POLYGONS):
                for end_index in (
                    range(len(_POLYGONS))
                    if start_index == 0
                    else (
                        start_index,
                        start_index ^ 1,
                        (start_index + 2) % len(_POLYGONS),
                    )
                ):
                    baseline = (
                        900
                        if start_index == end_index
                        else 130 if end_index == start_index ^ 1 else 12
                    )
                    crisis_factor = (
                        1
                        if start_index == end_index or day < 14 + start_index % 3
                        else 3 if day == 25 + start_index else 0.4
                    )
                    if start_id != "10" and self.random.random() < 0.8:
                        yield self.record(
                            MOVEMENT,
                            time,
                            (start_id, _POLYGONS[end_index]),
                            baseline,
                            baseline * crisis_factor,
                        )

    def population(self, days: Iterable[int]) -> Iterator[dict]:
        for day, time in self.times(days):
            for name in [*_NAMES, self.random.choice(_MISSPELLED_NAMES)]:
                if self.random.random() < 0.85 and (name != "Enna" or 5 < day < 30):
                    yield self.record(
                        POPULATION, time, [name], 1000, 1000 if day < 14 else 800
                    )

    def tile_population(self, days: Iterable[int]) -> Iterator[dict]:
        for _, time in self.times(days):
            for index, tile in enumerate(self.tiles):
                yield self.record(TILE_POPULATION, time, [tile], 3, 3) | {
                    "lat": self.sometimes(f"{44 + index / 8}", ["91", "n/a"]),
                    "lon": f"{179.9 - index % 3 / 9}",
                }

    def tile_movement(self, days: Iterable[int]) -> Iterator[dict]:
        for _, time in self.times(days):
            for _ in range(40):
                endpoints = self.random.choices(self.tiles, k=2)
                yield self.record(
                    TILE_MOVEMENT, time, endpoints, 9, self.random.paretovariate(1)
                )

    def colocation(self, days: Iterable[int]) -> Iterator[dict]:
        for day in days:
            time = FIRST_DAY + timedelta(days=day)
            file_name = f"colocation_{'2024-02-30' if day == 17 else time.date()}.csv"
            for index, polygon in enumerate(_POLYGONS):
                latitude = f"{44 + index // 2 * index / 40}"
                for other_polygon in self.random.sample(_POLYGONS, 4):
                    yield self.record(
                        COLOCATION, time, (polygon, other_polygon), 1, 1
                    ) | {
                        "file_name": file_name,
                        "link_value": self.sometimes(
                            f"{self.random.random() / 1e4:.3e}", _INVALID_NUMBERS
                        ),
                        "polygon1_name": self.sometimes(
                            _NAMES[index % len(_NAMES)], []
                        ),
                        "latitude_1": (
                            "n/a" if index == 7 else self.sometimes(latitude, ["91"])
                        ),
                        "longitude_1": ["179.95", "-179.99"][index % 2],
                    }

    def health(self, days: Sequence[int]) -> Iterator[dict]:
        file_names = [
            f"iss_bydate_{name}_{indicator}.csv"
            for name in _HEALTH_NAMES
            for indicator in INDICATORS
        ]
        invalid_file_names = [
            "iss_bydate__positivi.csv",
            "iss_bydate_napoli_guariti.csv",
            "old_iss_bydate_napoli_positivi.csv",
        ]
        for index, file_name in enumerate(file_names[:-2] + invalid_file_names):
            for day in days:
                time = FIRST_DAY + timedelta(days=day)
                yield {
                    "file_name": file_name,
                    "time": FIRST_DAY + timedelta(days=days[-1]),
                    "data": self.sometimes(f"{time:%Y-%m-%d}", _INVALID_DATES),
                    "casi_media7gg": self.number(
                        60 * math.exp(-(((day - 16 - index // 4) / 8) ** 2))
                    ),
                }

    def rows(self, dataset: Dataset, records: Iterable[dict]) -> list[tuple]:
        """Convert records to raw table rows, simulating late, duplicate and revised file deliveries."""
        rows = []
        for file_name, file_records in _group_by_file(records).items():
            delay = timedelta(
                hours=self.random.choice([-1, 30, 30, 72, 400]),
                microseconds=self.random.choice([0, 5]),
            )
            for offset_hours in self.random.choice(
                [[0]] * 12 + [[0, 0], [0, 50], [0, 99]]
            ):
                for line_no, record in enumerate(file_records, 2):
                    record = record | (
                        {dataset.main_measure: self.number(20)}
                        if offset_hours == 99
                        else {}
                    )
                    delivered_at = (
                        record["time"] + delay + timedelta(hours=offset_hours)
                    )
                    rows.append(
                        (
                            file_name,
                            line_no,
                            delivered_at,
                            *[record[field] for field in dataset.fields],
                        )
                    )
        self.random.shuffle(rows)
        return rows

    def csv_bytes(
        self, dataset: Dataset, records: Sequence[dict], without: str | None = None
    ) -> bytes:
        """Serialize records as CSV with random column order, quoting and line endings, and some ragged rows."""
        header = [name for name in (*dataset.fields, "note, extra") if name != without]
        self.random.shuffle(header)
        buffer = io.StringIO(newline="")
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = self.random.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
        writer.writerow(header)
        for record in records:
            fields = [
                record.get(name, self.random.choice(["", 'a "b", c', "\\", "\u2028"]))
                or ""
                for name in header
            ]
            writer.writerow(
                self.random.choice([fields] * 30 + [fields[:-1], [*fields, ""], []])
            )
        content = self.random.choice(["", "\ufeff"]) + buffer.getvalue()
        return self.random.choice(
            [content, content, content.rstrip("\r\n"), content[:-6]]
        ).encode()

    def delivered_files(
        self, dataset: Dataset, records: Iterable[dict]
    ) -> dict[str, bytes]:
        """Build a dataset's delivery files: standalone CSVs, ZIP archives, duplicates and unrelated files."""
        records_by_file = _group_by_file(records)
        csvs = {
            name: self.csv_bytes(dataset, file_records)
            for name, file_records in records_by_file.items()
        }
        first, second, third, *rest = csvs
        archive = create_zip({name: csvs[name] for name in (second, third, *rest)})
        edge_case_members = {
            f"inner/{first}": csvs[first],
            "inner/": b"",
            "read.me": b"x",
            "x.CSV": csvs[first],
            "void.csv": b"",
        }
        return {
            first: csvs[first],
            f"50% + [copy] {{a}}_{first}": csvs[first],
            f"_hidden_{second}": csvs[second],
            f"at 08:00_{third}": self.csv_bytes(dataset, records_by_file[third]),
            f"short_{first}": self.csv_bytes(
                dataset, records_by_file[first], without=dataset.main_measure
            ),
            f"header_{first}": ",".join(dataset.needed_columns).encode(),
            f"empty_{first}": b"",
            "empty.zip": b"",
            "nothing.zip": create_zip({}),
            "week.zip": archive,
            "mixed.zip": create_zip(
                {second: csvs[second], "inner.zip": archive, **edge_case_members}
            ),
            "cut.zip": archive[:-30],
            "week.ZIP": archive,
            "notes.txt": b"x",
            f"old.csv/{first}": csvs[first],
            "old.csv/week.zip": archive,
        }

    def drop_files(self) -> list[tuple]:
        days = range(N_DAYS - 2, N_DAYS + 2)
        health_files = {
            name: self.csv_bytes(HEALTH, records)
            for name, records in _group_by_file(self.health(days)).items()
        }
        health_files["iss_bydate_napoli_deceduti.csv"] = b""
        health_files["iss_bydate_enna_deceduti.csv"] = b"data,casi_media7gg\r\n\r\n"
        health_files["iss_bydate_enna_ricoveri.csv"] = b"data,casi\n2024-03-01,4\n"
        health_files["old/iss_bydate_lodi_positivi.csv"] = health_files[
            "iss_bydate_napoli_positivi.csv"
        ]
        files_by_folder = {
            MOVEMENT.folder: self.delivered_files(MOVEMENT, self.movement(days)),
            POPULATION.folder: self.delivered_files(POPULATION, self.population(days)),
            TILE_POPULATION.folder: self.delivered_files(
                TILE_POPULATION, self.tile_population(days)
            ),
            COLOCATION.folder: self.delivered_files(
                COLOCATION, self.colocation([3, 10, 17, 24])
            ),
            HEALTH.folder: health_files,
            MOBILITY_FOLDER: {"stray.csv": b"x"},
        }
        return [
            (
                f"{folder}/{name}",
                FIRST_DAY + timedelta(hours=self.random.randrange(3)),
                content,
            )
            for folder, files in files_by_folder.items()
            for name, content in files.items()
        ]


def _group_by_file(records: Iterable[dict]) -> dict[str, list[dict]]:
    records_by_file = {}
    for record in records:
        records_by_file.setdefault(record["file_name"], []).append(record)
    return records_by_file


def generate_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _DirtyDataGenerator(seed)
    days = range(N_DAYS)
    records_by_dataset = {
        MOVEMENT: generator.movement(days),
        POPULATION: generator.population(days),
        TILE_POPULATION: generator.tile_population(range(4)),
        TILE_MOVEMENT: generator.tile_movement(range(4)),
        COLOCATION: generator.colocation(range(3, N_DAYS, 7)),
        HEALTH: generator.health(days),
    }
    rows_by_table = {
        dataset.raw_table: generator.rows(dataset, records)
        for dataset, records in records_by_dataset.items()
    }
    return rows_by_table | {
        "province_lookup": LOOKUP,
        "province_allow_list": ALLOW_LIST,
        "drop_files": generator.drop_files(),
    }


def prepare_raw_folder(kind: str, tmp_dir: Path) -> str:
    """Return the raw table folder for one of the ``FOLDER_KINDS``, generating its tables if needed."""
    if kind == "sample":
        return sample_folder("sf0.01")
    return write_tables(tmp_dir, **(generate_dirty_tables() if kind == "dirty" else {}))
