"""Array and string column expressions that run in near-linear time in the length of a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, including inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _short_running_totals(values: Column) -> Column:
    initial = F.array(F.lit(0)).cast("array<int>")
    return F.aggregate(
        values,
        initial,
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )


def running_totals(values: Column) -> Column:
    """Return the n + 1 prefix sums of an array of n integers, starting with 0.

    Every append copies the array, so the sums are computed within blocks of about sqrt(n) values and then
    across the blocks.
    """

    def compute_prefix_sums(values: Column) -> Column:
        n_values = F.size(values)
        block_size = F.sqrt(n_values).cast("int") + 1

        def add_block_offsets(blocks: Column, offsets: Column) -> Column:
            def get_prefix_sum(n: Column) -> Column:
                block_index = (n / block_size).cast("int")
                return offsets[block_index] + blocks[block_index][n % block_size]

            return F.transform(F.sequence(F.lit(0), n_values), get_prefix_sum)

        def merge_blocks(blocks: Column) -> Column:
            offsets = _short_running_totals(
                F.transform(blocks, lambda totals: F.element_at(totals, -1))
            )
            return let(offsets, lambda offsets: add_block_offsets(blocks, offsets))

        starts = F.sequence(F.lit(1), n_values + 1, block_size)
        return let(
            F.transform(
                starts,
                lambda start: _short_running_totals(F.slice(values, start, block_size)),
            ),
            merge_blocks,
        )

    return let(values, compute_prefix_sums)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring for each span, from ``start`` to ``end`` (exclusive) in zero-based code points.

    A UTF-8 substring scans from the start of the text, so the text is sliced as fixed-width UTF-32 instead.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
