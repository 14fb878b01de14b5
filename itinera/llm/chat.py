"""Conversations as training text, with a loss mask and a list of attachments, in built-in functions only.

A turn is a list of typed parts. A visitor turns each part into text or into a placeholder, and the
turns are joined in this template::

    <|im_start|>user
    What is this?<|image_1|><|im_end|>
    <|im_start|>assistant
    A tram.<|im_end|>

All control strings start with ``<|``. Within texts and roles a backslash is put after every ``<`` that
stands before a bar, before a backslash or at the end, so that no content can spell one, not even across
two parts. Taking that backslash away restores the content.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.expressions import let, running_totals, extract_span_texts

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ROLE_BREAK = "<|line_break|>"
# The fields of a part. Those that its type does not use are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "ref": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def escape(text: Column) -> Column:
    """A text in which no control string is left. Null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def content_part(kind: str, **fields: Column) -> Column:
    """A part of some type, from those of ``PART_FIELDS`` that it uses."""
    given = {"type": F.lit(kind), **fields}
    values = [
        F.lit(given.get(name)).cast(sql_type).alias(name)
        for name, sql_type in PART_FIELDS.items()
    ]
    return F.struct(*values)


def _make_fragment(
    markup: Column,
    kind: Column | None = None,
    ref: Column | None = None,
    n_tokens: Column | None = None,
) -> Column:
    """A stretch of the output: a mark of the template (no kind), a text, or an attachment (no markup yet)."""
    fields = {"markup": markup, "type": kind, "ref": ref}
    texts = [F.lit(value).cast("string").alias(name) for name, value in fields.items()]
    return F.struct(*texts, F.lit(n_tokens).cast("long").alias("n_tokens"))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of part, and knows into how many tokens a model expands an attachment.

    An attachment of an unknown type, or whose size is missing or not positive, takes ``default_tokens``.
    For another model, change the rates or override a method.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 768
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """The piece of output for a part. One without a type is text."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when(kind == "document", self.document(part))
            .otherwise(self.attachment("attachment", part, F.lit(None)))
        )

    def text(self, part: Column) -> Column:
        """The text itself, escaped."""
        return _make_fragment(escape(part["text"]), F.lit("text"))

    def image(self, part: Column) -> Column:
        """A token for each square patch."""
        across, down = (
            F.when(part[side] > 0, F.ceil(part[side] / self.patch_pixels))
            for side in ("width", "height")
        )
        return self.attachment("image", part, across * down)

    def audio(self, part: Column) -> Column:
        """Tokens in proportion to the duration."""
        return self.attachment(
            "audio", part, F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        """Tokens in proportion to the pages."""
        return self.attachment(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        """A placeholder that stands for ``n_tokens`` tokens."""
        plausible = F.when(n_tokens.between(1, 2**31), n_tokens).otherwise(
            self.default_tokens
        )
        return _make_fragment(F.lit(None), F.lit(kind), part["ref"], plausible)


def _with_running_totals(
    pieces: Column,
    measure: Callable[[Column], Column],
    update: Callable[[Column, Column, Column], Column],
) -> Column:
    """Update each piece with the sum of a measure over the pieces before it, and over those up to it."""

    def updated(pieces: Column) -> Column:
        totals = running_totals(F.transform(pieces, measure))
        return let(
            totals,
            lambda sums: F.transform(
                pieces, lambda piece, n: update(piece, sums[n], sums[n + 1])
            ),
        )

    return let(pieces, updated)


def _with_placeholder(piece: Column, _: Column, number: Column) -> Column:
    placeholder = F.format_string("<|%s_%d|>", piece["type"], number)
    return piece.withField("markup", F.coalesce(piece["markup"], placeholder))


def _with_offsets(piece: Column, start: Column, end: Column) -> Column:
    return piece.withField("start", start).withField("end", end)


def _select_fields(pieces: Column, *fields: str) -> Column:
    return F.transform(
        pieces, lambda piece: F.struct(*[piece[name].alias(name) for name in fields])
    )


def _assemble_fragments(pieces: Column) -> Column:
    """The text of a list of pieces, with numbered placeholders, and where its losses and attachments lie."""

    def outputs(pieces: Column) -> Column:
        trained = F.filter(
            pieces, lambda piece: piece["trained"] & (piece["type"] == "text")
        )
        attached = F.filter(pieces, lambda piece: piece["type"] != "text")
        return F.struct(
            F.array_join(pieces["markup"], "").alias("formatted"),
            _select_fields(trained, "start", "end").alias("loss_spans"),
            _select_fields(
                attached, "turn", "type", "ref", "start", "end", "n_tokens"
            ).alias("attachments"),
        )

    numbered = _with_running_totals(
        pieces, lambda piece: F.isnull(piece["markup"]).cast("int"), _with_placeholder
    )
    return let(
        _with_running_totals(
            numbered, lambda piece: F.length(piece["markup"]), _with_offsets
        ),
        outputs,
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    *,
    turns_per_segment: int | None = 1024,
    trained_role: str = "assistant",
    key: str = "conv_id",
) -> DataFrame:
    """Format rows of ``turn``, ``role`` and ``parts`` into one row per ``conv_id`` and ``segment``.

    ``formatted`` is the text. ``loss_spans`` covers each text of the trained role, and ``attachments``
    lists the placeholders in order, with turn, type, reference, place and ``n_tokens``; their sum is
    ``attachment_tokens``. Places are code points from 0, with exclusive ends.

    A segment holds ``turns_per_segment`` consecutive turn numbers, which spreads an endless conversation
    over many rows and tasks; with None a conversation is one segment, 0.

    Rows are ordered by turn, those without one last in segment 0, and then by role and content; repeated
    rows all stay. A null role, text or list of parts is empty, and null is an id like any other.
    """
    visitor, turn = visitor or PartVisitor(), F.col("turn").cast("long")
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK))
    opening = F.array(_make_fragment(F.concat(F.lit(TURN_START), role, F.lit("\n"))))
    closing = F.array(_make_fragment(F.lit(TURN_END)))
    content = F.coalesce(
        F.transform("parts", lambda part: visitor.visit(part)), F.array()
    )
    trained = F.col("role").eqNullSafe(trained_role)
    pieces = F.transform(
        F.concat(opening, content, closing),
        lambda piece: piece.withField("turn", turn).withField("trained", trained),
    )
    segment = (
        F.floor(F.coalesce(turn, F.lit(0)) / turns_per_segment)
        if turns_per_segment
        else F.lit(0).cast("long")
    )
    rendered = turns.select(
        F.col(key).alias("conv_id"),
        segment.alias("segment"),
        F.struct(
            F.isnull(turn).alias("last"), turn.alias("turn"), pieces.alias("pieces")
        ).alias("turn"),
    )
    grouped = rendered.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    assembled = grouped.select(
        "conv_id",
        "segment",
        F.inline(F.array(_assemble_fragments(F.flatten("turns.pieces")))),
    )
    no_tokens = F.lit(0).cast("long")
    return assembled.withColumn(
        "attachment_tokens",
        F.aggregate("attachments.n_tokens", no_tokens, lambda a, b: a + b),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn, read back from a formatted text. Placeholders stay as they are."""

    def parsed(turn: Column) -> Column:
        def fields(halves: Column) -> Column:
            role = unescape(F.replace(halves[0], F.lit(ROLE_BREAK), F.lit("\n")))
            return F.struct(role.alias("role"), unescape(halves[1]).alias("text"))

        return let(F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2), fields)

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN_END}\E"), lambda turn: turn != ""),
        parsed,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(
        F.transform(
            extract_span_texts(formatted, loss_spans), lambda text: unescape(text)
        ),
        "",
    )
