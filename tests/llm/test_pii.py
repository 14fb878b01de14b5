"""Tests for PII detection, checked against reference regular expressions and injected spans. All PII is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.llm import queries
from itinera.llm.label_model import LabelModel
from itinera.llm.pii import redact, with_pii_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_FOLDER,
    create_docs_df,
    get_executed_plan,
    query_sample,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
PII_EXAMPLES = [
    ("name", "Dear {}, thank you", "John Smith"),
    ("name", "Yesterday {} arrived", "Maria Rossi"),
    ("name", "ask Dr. {} about it", "Quilla T. Vantongeren"),
    ("address", "he lives at {} now", "12 Maple Street"),
    ("local_phone", "please call {} today", "(212) 555-0147"),
    ("national_id", "SSN: {}", "123-45-6789"),
    ("iban", "to account {}, please", "DE89 3704 0044 0532 0130 00"),
    ("secret", 'token = "{}"', "0123456789abcdef0123456789abcdef01234567"),
]
NON_PII_TEXTS = [
    "under the General Public License and The The Of Of",
    "Green Tea and Black Coffee at Peter College",
    "commit 0123456789abcdef0123456789abcdef01234567 of a-very-long-address-of-2024",
    "order 000-12-3456 and tracking XY12 3456 7890 1234 5678, see page 12 Green Tea",
]


def base_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans_per_text(spark, texts: list[str | None]) -> list[list[tuple]]:
    rows = sorted(
        collect_rows(
            with_pii_spans(create_docs_df(spark, texts)).select("doc_id", "spans")
        )
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for _, spans in rows
    ]


def test_query_detects_base_spans_without_shuffle_or_python_udfs(spark):
    result = queries.personal_data(spark, SAMPLE_FOLDER)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    actual = {row[0]: row[1:] for row in collect_rows(result)}
    texts = dict(query_sample("SELECT doc_id, text FROM documents"))
    assert actual.keys() == texts.keys()
    for doc_id, (*counts, digest, actual_spans) in actual.items():
        expected_spans = [
            ":".join(map(str, span)) for span in base_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in BASE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        secret_spans = [
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer("(?i)[0-9a-f]{40}", texts[doc_id])
        ]
        assert actual_spans == ",".join(expected_spans + secret_spans)


def test_base_spans_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [*"a@..-+ ()_%\n🙂\x000", "1", "25", "256", "007", "b.c", "x@y.z"]
    fragments += ["4111 1111", "11111111", "1.2.3.4", "+39 02"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)),
    ]
    expected = list(map(base_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(BASE_DETECTORS)
    assert [
        [span for span in spans if span[0] in BASE_DETECTORS]
        for spans in detect_spans_per_text(spark, texts)
    ] == expected


def test_handles_long_repetitive_texts_and_many_spans(spark):
    runs = [unit * 200_000 for unit in ("a", "1", "1 ", "Ab ", "aB1", "(")]
    texts = [f"@+1 x{run}x a@b.it" for run in runs] + [
        "a@b" + ".c" * 200_000,
        "é a@b.it" * 20_000,
    ]
    *trailing_spans, long_domain_spans, repeated_spans = [
        [span for span in spans if span[0] in BASE_DETECTORS]
        for spans in detect_spans_per_text(spark, texts)
    ]
    assert trailing_spans == [
        [("email", len(text) - 6, len(text))] for text in texts[: len(runs)]
    ]
    assert long_domain_spans == [("email", 0, 400_003)]
    assert repeated_spans == [("email", 8 * n + 2, 8 * n + 8) for n in range(20_000)]


@pytest.mark.parametrize("n_harmless", [1, 300])
def test_classifier_detects_injected_pii_without_false_positives(spark, n_harmless):
    texts = [
        template.format(value) for _, template, value in PII_EXAMPLES
    ] + NON_PII_TEXTS * n_harmless
    expected = [
        [(kind, template.index("{"), template.index("{") + len(value))]
        for kind, template, value in PII_EXAMPLES
    ]
    assert (
        detect_spans_per_text(spark, texts)
        == expected + [[]] * len(NON_PII_TEXTS) * n_harmless
    )


def test_expectation_maximisation_recovers_true_reliabilities():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array(
        [
            [[0.3, 0.02, 0.68], [0.05, 0.9, 0.05]],
            [[0.6, 0.1, 0.3], [0.1, 0.85, 0.05]],
            [[0.5, 0.05, 0.45], [0.25, 0.7, 0.05]],
            [[0.3, 0.4, 0.3], [0.3, 0.4, 0.3]],
        ]
    )
    true_labels = (rng.random(50_000) < 0.3).astype(int)
    votes = (
        rng.random((len(true_labels), 4, 1))
        > true_reliabilities.cumsum(axis=2).transpose(1, 0, 2)[true_labels]
    ).sum(axis=2)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prevalence == pytest.approx(0.3, abs=0.02)
    assert model.reliabilities == pytest.approx(true_reliabilities, abs=0.03)


def test_redaction_handles_overlaps_duplicate_rows_null_ids_and_column_name_collisions(
    spark,
):
    rows = [
        (None, "🙂 a@b.it, 10.1.2.3!"),
        (None, "🙂 a@b.it, 10.1.2.3!"),
        (1, "to 1.2.3.4x@b.it."),
        (2, None),
        (3, ""),
    ]
    result = with_pii_spans(
        create_df(spark, rows, "doc_id long, text string").withColumn("spans", F.lit(0))
    )
    expected = [
        (None, "🙂 [email], [ip]!"),
        (None, "🙂 [email], [ip]!"),
        (1, "to [email]."),
        (2, None),
        (3, ""),
    ]
    assert_rows_equal(
        result.select("doc_id", redact(F.col("text"), F.col("spans"))), expected
    )


def test_handles_empty_input(spark):
    assert detect_spans_per_text(spark, []) == []
