"""Pack line prefix postings so that those sent to the same task are shuffled as one row.

A line has roughly one posting per five words, each only about 50 bytes. As individual rows they would
cost more to sort and convert than to filter. Each word is therefore assigned a shuffle key (its *route*),
and one packed row (a *parcel*) holds a route's postings from a few thousand lines. The more routes a
corpus needs, the smaller its parcels get, down to one posting each.
"""

import numpy as np
import pyarrow as pa

from itinera.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from itinera.llm.set_filters import N_BUCKETS, PREFIX_WORD

PARCEL_SCHEMA = "route long, postings binary, sketches binary"
POSTING = np.dtype(
    [
        ("doc", "<i8"),
        ("line", "<i8"),
        ("group", "<i4"),
        ("previous", "<i4"),
        ("position", "<i4"),
        ("size", "<i4"),
        ("sketch_bytes", "<i2"),
    ]
)


def prefix_words(profiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened prefix words of all lines and the prefix length of each line."""
    data, offsets = to_byte_buffer(profiles["prefix"])
    return data.view(PREFIX_WORD), np.diff(offsets) // PREFIX_WORD.itemsize


def packed_bytes(profiles: pa.RecordBatch) -> np.ndarray:
    """Return the packed size of each line's postings in bytes."""
    return prefix_words(profiles)[1] * (
        np.diff(to_byte_buffer(profiles["sketch"])[1]) + POSTING.itemsize
    )


def pack_postings(
    profiles: pa.RecordBatch,
    n_routes: int,
    hot_cells: np.ndarray,
    pass_index: int = 0,
    n_passes: int = 1,
) -> pa.RecordBatch:
    """Pack postings into one row per non-empty route. Hot words are salted across all routes to avoid skew.

    Each word is assigned to one of ``n_passes`` passes, and only the words in pass ``pass_index`` are packed.
    """
    words, n_words = prefix_words(profiles)
    rows = np.repeat(np.arange(len(profiles), dtype=np.int32), n_words)
    positions = concat_ranges(0, n_words)
    line_columns = {name: profiles[name].to_numpy() for name in ("doc", "line", "size")}
    salts = mix64(
        mix64(line_columns["doc"].view(np.uint64))
        + line_columns["line"].view(np.uint64)
    ).astype(np.uint32)
    selected = np.flatnonzero(words.view(np.uint32) % n_routes % n_passes == pass_index)
    routes = (
        np.where(
            hot_cells[words[selected] & (N_BUCKETS - 1)],
            salts[rows[selected]],
            words[selected].view(np.uint32),
        )
        % n_routes
    )
    route_order = np.argsort(routes.astype(np.min_scalar_type(n_routes)), kind="stable")
    order = selected[route_order]
    rows, routes = rows[order], routes[route_order]

    sketches, sketch_offsets = to_byte_buffer(profiles["sketch"].take(rows))
    postings = np.empty(len(rows), POSTING)
    for name, values in line_columns.items():
        postings[name] = values[rows]
    postings["group"], postings["position"] = words[order], positions[order]
    postings["previous"] = np.where(positions, np.roll(words, 1), 0)[order]
    postings["sketch_bytes"] = np.diff(sketch_offsets)
    route_offsets = np.append(np.flatnonzero(run_starts(routes)), len(routes))
    return pa.record_batch(
        {
            "route": routes[route_offsets[:-1]].astype(np.int64),
            "postings": to_binary_array(
                postings.view(np.uint8), route_offsets * POSTING.itemsize
            ).cast(pa.binary()),
            "sketches": to_binary_array(sketches, sketch_offsets[route_offsets]).cast(
                pa.binary()
            ),
        }
    )


def unpack(parcels: pa.RecordBatch) -> pa.RecordBatch:
    """Unpack to one row per posting. ``group`` is its word and ``previous`` is the preceding word in the prefix."""
    postings = to_byte_buffer(parcels["postings"])[0].view(POSTING)
    columns = {name: postings[name].copy() for name in POSTING.names}
    sketches = to_binary_array(
        to_byte_buffer(parcels["sketches"])[0],
        lengths_to_offsets(columns.pop("sketch_bytes")),
    )
    return pa.record_batch(columns | {"sketch": sketches.cast(pa.binary())})
