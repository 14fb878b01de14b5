"""Weakly supervised PII detection using only built-in Spark functions.

The labelers in ``pii_labelers`` vote on every candidate span in the corpus. Spark counts each combination
of votes and context features (at most 1,024 per PII kind). From these counts, ``label_model`` estimates
each labeler's reliability, and a logistic classifier is trained on the resulting labels. The classifier
also uses context features that no labeler votes on. Inference is one expression per row, with no shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.expressions import let, running_totals, extract_span_texts
from itinera.llm.label_model import ABSTAIN, AGAINST, IN_FAVOUR, LabelModel
from itinera.llm.logistic import fit_logistic
from itinera.llm.pii_labelers import PII_KINDS, PiiKind

LABELERS = ("regex", "gazetteer", "context")
# Context features: patterns matched against the text before a span or the character after it.
_FEATURE_PATTERNS = (
    ("before", r"[:=]\s*[\"']?\z"),
    ("before", r"(?:^|[.!?]\s|\n)\z"),
    ("before", r"[/\\]\z"),
    ("after", r"[\p{L}\p{N}/]"),
)
# A candidate's features are packed into one integer: two bits per vote, then one per context feature.
_N_FEATURES = 2 * len(LABELERS) + len(_FEATURE_PATTERNS)
_CONTEXT_CHARS = 48
# _FENCE delimits matches. Any occurrence already in the text is first replaced with _FILLER.
_FENCE, _FILLER = "\x00", "\x01"
_L2_PENALTY = 0.01


def _dispatch_by_kind(kind_id: Column, build_expr) -> Column:
    """Evaluate the expression that ``build_expr`` returns for the PII kind at index ``kind_id``."""
    return F.coalesce(
        *[
            F.when(kind_id == index, build_expr(kind))
            for index, kind in enumerate(PII_KINDS)
        ]
    )


def _encode_features(kind_id: Column, match: Column) -> Column:
    def get_votes(kind: PiiKind) -> Column:
        return F.array(
            kind.regex(match["span"]),
            kind.gazetteer(match["span"]),
            kind.context(match["before"]),
        )

    def encode_vote(vote: Column, labeler_id: Column) -> Column:
        return F.when(vote, IN_FAVOUR).when(~vote, AGAINST).otherwise(ABSTAIN) * F.pow(
            4, labeler_id
        ).cast("int")

    context_flags = (
        match[side].rlike(pattern).cast("int") * 2**bit
        for bit, (side, pattern) in enumerate(_FEATURE_PATTERNS)
    )
    context_bits = reduce(add, context_flags) * 4 ** len(LABELERS)
    return F.aggregate(
        F.transform(_dispatch_by_kind(kind_id, get_votes), encode_vote),
        context_bits,
        lambda acc, x: acc + x,
    )


def _candidates(text: Column) -> Column:
    """Return each candidate's ``kind`` (index), ``start``, ``end`` and ``features``, ordered by kind and start."""

    def split_on_matches(prepared: Column) -> Column:
        """Split the text once per PII kind, leaving the matches at odd indices."""

        def split_for_kind(kind: PiiKind) -> Column:
            may_match = (
                prepared["has_digit"]
                if kind.sign == "0"
                else prepared["text"].contains(kind.sign)
            )
            delimited = F.regexp_replace(
                prepared["text"], kind.pattern, f"{_FENCE}$0{_FENCE}"
            )
            return F.when(may_match, F.split(delimited, _FENCE))

        return F.array(*map(split_for_kind, PII_KINDS))

    def extract_candidates(parts: Column, kind_id: Column) -> Column:
        def build_candidate(offsets: Column, index: Column) -> Column:
            match = F.struct(
                F.right(parts[index - 1], F.lit(_CONTEXT_CHARS)).alias("before"),
                parts[index].alias("span"),
                F.left(parts[index + 1], F.lit(1)).alias("after"),
            )
            features = let(match, lambda match: _encode_features(kind_id, match)).alias(
                "features"
            )
            start = offsets[index].alias("start")
            end = offsets[index + 1].alias("end")
            return F.struct(kind_id.alias("kind"), start, end, features)

        def build_candidates(offsets: Column) -> Column:
            match_indices = F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2))
            return F.transform(
                match_indices, lambda index: build_candidate(offsets, index)
            )

        return F.when(
            F.size(parts) > 1,
            let(
                running_totals(F.transform(parts, lambda part: F.length(part))),
                build_candidates,
            ),
        )

    sanitised = F.replace(
        F.coalesce(text.cast("string"), F.lit("")), F.lit(_FENCE), F.lit(_FILLER)
    )
    prepared = F.struct(sanitised.alias("text"), text.rlike("[0-9]").alias("has_digit"))
    return F.flatten(
        F.array_compact(
            F.transform(let(prepared, split_on_matches), extract_candidates)
        )
    )


@dataclass(frozen=True)
class SpanClassifier:
    """The fitted label model and logistic regression coefficients for one PII kind."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, counts: dict[int, int]) -> "SpanClassifier":
        """Fit the label model and the classifier from the count of each feature bitmask."""
        labeler_ids = np.arange(len(LABELERS))
        # Add a pseudo-count for every vote combination so the classifier generalises to unseen texts.
        all_votes = (
            np.array(list(product((ABSTAIN, IN_FAVOUR, AGAINST), repeat=len(LABELERS))))
            @ 4**labeler_ids
        )
        features = np.array([*sorted(counts), *all_votes])
        sample_weights = np.array(
            [*(counts[bitmask] for bitmask in sorted(counts)), *np.ones(len(all_votes))]
        )
        votes = features[:, None] >> 2 * labeler_ids & 3
        bits = features[:, None] >> np.arange(_N_FEATURES) & 1
        label_model = LabelModel.fit(
            votes[: len(counts)], sample_weights[: len(counts)]
        )
        labels = label_model.training_labels(votes)
        return cls(
            label_model,
            *fit_logistic(bits.astype(float), labels, sample_weights, _L2_PENALTY),
        )


def fit_span_classifiers(
    docs: DataFrame, text: str = "text"
) -> dict[str, SpanClassifier]:
    """Fit one classifier per PII kind from the votes on all texts. An empty corpus falls back to the priors."""
    counts = {kind_id: {} for kind_id in range(len(PII_KINDS))}
    candidates = docs.select(F.inline(_candidates(F.col(text))))
    for kind_id, features, n_spans in (
        candidates.groupBy("kind", "features").count().collect()
    ):
        counts[kind_id][features] = n_spans
    return {
        kind.name: SpanClassifier.fit(counts[kind_id])
        for kind_id, kind in enumerate(PII_KINDS)
    }


def detect_pii_spans(
    text: Column, classifiers: dict[str, SpanClassifier], threshold: float = 0.5
) -> Column:
    """Return a text's PII spans as structs of ``kind``, ``start``, ``end``, ``base`` and ``confidence``.

    Offsets are zero-based code points with exclusive ends, and spans are ordered by kind and start. Spans of
    one kind are leftmost, non-overlapping matches; spans of different kinds may overlap. Well-formed spans of
    the base kinds are always kept; other kinds are kept when their confidence is at least ``threshold``.
    Null or empty text has no spans.
    """
    coefficients = [
        [classifiers[kind.name].intercept, *classifiers[kind.name].weights.tolist()]
        for kind in PII_KINDS
    ]
    names = F.lit([kind.name for kind in PII_KINDS])
    is_base = F.lit([kind.base for kind in PII_KINDS])

    def classify_candidate(candidate: Column) -> Column:
        kind_id = candidate["kind"]
        features = candidate["features"]
        terms = F.transform(
            F.lit(coefficients)[kind_id],
            lambda weight, bit: weight * F.getbit(2 * features + 1, bit),
        )
        confidence = 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x))
        )

        def build_span(confidence: Column) -> Column:
            is_accepted = F.when(is_base[kind_id], features % 4 == IN_FAVOUR).otherwise(
                confidence >= threshold
            )
            offsets = [candidate[name].alias(name) for name in ("start", "end")]
            fields = (
                names[kind_id].alias("kind"),
                *offsets,
                is_base[kind_id].alias("base"),
                confidence.alias("confidence"),
            )
            return F.when(is_accepted, F.struct(*fields))

        return let(confidence, build_span)

    return F.array_compact(F.transform(_candidates(text), classify_candidate))


def with_pii_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace ``spans`` using classifiers fitted on these documents; see :func:`detect_pii_spans`.

    All rows and other columns are preserved, and duplicate rows get the same spans.
    """
    return docs.withColumn(
        "spans", detect_pii_spans(F.col(text), fit_span_classifiers(docs, text))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets. Overlapping spans are merged; null text stays null."""

    def replace_spans(sorted_starts: Column, ends: Column) -> Column:
        def build_gap(prev_end: Column, index: Column) -> Column:
            next_span = F.get(sorted_starts, index)
            start = F.coalesce(next_span["start"], F.length(text))
            label = F.when(
                start >= prev_end, F.concat(F.lit("["), next_span["kind"], F.lit("]"))
            )
            return F.struct(
                prev_end.alias("start"),
                F.greatest(start, prev_end).alias("end"),
                label.alias("label"),
            )

        def concat_gaps(gaps: Column) -> Column:
            parts = F.zip_with(
                extract_span_texts(text, gaps),
                gaps["label"],
                lambda gap_text, label: F.concat_ws("", gap_text, label),
            )
            return F.when(text.isNotNull(), F.array_join(parts, ""))

        return let(F.transform(ends, build_gap), concat_gaps)

    def sort_and_replace(spans: Column) -> Column:
        starts = F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"), span["kind"].alias("kind")
            ),
        )
        ends = F.sort_array(F.array_append(spans["end"], 0))
        return let(
            F.sort_array(starts),
            lambda sorted_starts: replace_spans(sorted_starts, ends),
        )

    return let(spans, sort_and_replace)
