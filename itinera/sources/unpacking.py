"""Extract delivered files on the executors, since Spark has no data source for zip archives.

Python only decompresses members and splits CSVs into line-aligned blocks, so no member is ever fully
loaded into memory. Parsing, validating and casting the lines is left to the JVM.

The ``files`` DataFrame has the columns ``file_path``, ``delivered_at``, ``file_bytes`` and ``verdict``.
"""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from itinera.session import pickle_module_by_value

CSV = "csv"
ZIP = "zip"
OTHER = "other"
NESTED = "nested"
UNREADABLE_ZIP = "unreadable_zip"
UNREADABLE_MEMBER = "unreadable_member"

BLOCK_BYTES = 4 << 20

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Raised by zipfile for corrupt, encrypted or unsupported data. Archives are in memory, so OSError comes from bzip2.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    RuntimeError,
    ValueError,
)
_ITEM_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "member": pa.string(),
        "delivered_at": pa.timestamp("us"),
        "n_bytes": pa.int64(),
        "verdict": pa.string(),
        "content_md5": pa.string(),
        "header_line": pa.binary(),
        "first_line_no": pa.int64(),
        "text": pa.binary(),
    }
)

Opener = Callable[[], BinaryIO]
Reader = Callable[[dict, Opener], Iterator[dict]]


def _iter_blocks(item: dict, stream: BinaryIO) -> Iterator[dict]:
    """Yield line-aligned blocks, each with the header. The header line is blanked in the first block's text."""
    text = b"\n"
    header = stream.readline().removeprefix(_BYTE_ORDER_MARK)
    line_no = 1
    while header and not header.strip(b"\r\n"):
        text, header = text + b"\n", stream.readline()
    while text := text + stream.read(BLOCK_BYTES) + stream.readline():
        yield item | {
            "header_line": header.rstrip(b"\r\n"),
            "first_line_no": line_no,
            "text": text,
        }
        text, line_no = b"", line_no + text.count(b"\n")


def _is_intact(open_member: Opener) -> bool:
    try:
        with open_member() as stream:
            while stream.read(BLOCK_BYTES):
                pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return False
    return True


def _read_item_metadata(item: dict, _: Opener) -> Iterator[dict]:
    yield item


def _read_item_digest(item: dict, open_item: Opener) -> Iterator[dict]:
    if item["verdict"] not in (ZIP, UNREADABLE_ZIP):
        try:
            with open_item() as stream:
                item = item | {
                    "content_md5": hashlib.file_digest(stream, "md5").hexdigest()
                }
        except _CORRUPT_ARCHIVE_ERRORS:
            item = item | {"verdict": UNREADABLE_MEMBER}
    yield item


def _read_item_blocks(item: dict, open_item: Opener) -> Iterator[dict]:
    if item["verdict"] != CSV:
        yield item
    # A member's checksum is only verified at EOF, so read it through once before emitting any lines.
    elif item["member"] and not _is_intact(open_item):
        yield item | {"verdict": UNREADABLE_MEMBER}
    else:
        with open_item() as stream:
            yield from _iter_blocks(item, stream)


def _iter_file_items(file: dict, read_item: Reader) -> Iterator[dict]:
    file_item = file | {"member": "", "n_bytes": len(file["file_bytes"])}
    open_file = partial(io.BytesIO, file["file_bytes"])
    if file["verdict"] != ZIP:
        yield from read_item(file_item, open_file)
        return
    with open_file() as stream:
        try:
            archive = zipfile.ZipFile(stream)
            members = [entry for entry in archive.infolist() if not entry.is_dir()]
        except _CORRUPT_ARCHIVE_ERRORS:
            file_item["verdict"], members = UNREADABLE_ZIP, []
        yield from read_item(file_item, open_file)
        for entry in members:
            name = entry.filename
            verdict = NESTED if "/" in name else CSV if name.endswith(".csv") else OTHER
            item = file_item | {
                "member": name,
                "n_bytes": entry.file_size,
                "verdict": verdict,
            }
            yield from read_item(item, partial(archive.open, entry))


def _unpack(files: DataFrame, read_item: Reader) -> DataFrame:
    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, buffered_bytes = [], 0
        for batch in batches:
            for item in (
                item
                for file in batch.to_pylist()
                for item in _iter_file_items(file, read_item)
            ):
                items.append({name: item.get(name) for name in _ITEM_SCHEMA.names})
                buffered_bytes += len(item.get("text", b"")) + len(item["file_path"])
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(items, _ITEM_SCHEMA)
                    items, buffered_bytes = [], 0
        if items:
            yield pa.RecordBatch.from_pylist(items, _ITEM_SCHEMA)

    unpacked = files.mapInArrow(
        unpack_batches, from_arrow_schema(_ITEM_SCHEMA, prefer_timestamp_ntz=True)
    )
    return unpacked.withColumns(
        {name: F.col(name).cast("string") for name in ("header_line", "text")}
    )


def list_items(files: DataFrame, digests: bool = False) -> DataFrame:
    """Return one row per file and per member of a readable archive, with ``content_md5`` if ``digests`` is set."""
    items = _unpack(files, _read_item_digest if digests else _read_item_metadata)
    return items.drop(
        "header_line", "first_line_no", "text", *([] if digests else ["content_md5"])
    )


def read_blocks(files: DataFrame) -> DataFrame:
    """Like :func:`list_items`, but return one row per block of a CSV's ``text``."""
    return _unpack(files, _read_item_blocks).drop("content_md5")


pickle_module_by_value(__name__)
