"""Tests for chat formatting: templating, attachments and round-trip parsing. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from itinera.llm import queries
from itinera.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from itinera.llm.expressions import running_totals
from itinera.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_FOLDER,
    get_executed_plan,
    query_sample,
)
from tests.support import assert_rows_equal, create_df, collect_rows

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(f"{name}: {sql_type}" for name, sql_type in PART_FIELDS.items())
TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected digests for each conversation. Rows must already be in turn order."""
    conversations, expected = defaultdict(list), []
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        conversation_hash = hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_text = "".join(text for role, text in turns if role == "assistant")
        loss_hash = hashlib.sha256(loss_text.encode())
        expected.append(
            (
                conv_id,
                len(turns),
                conversation_hash.hexdigest(),
                len(loss_text),
                loss_hash.hexdigest(),
            )
        )
    return expected


def test_sample_conversations_round_trip_with_one_shuffle_and_no_python_udfs(spark):
    result = queries.conversation_digests(
        read_table(spark, SAMPLE_FOLDER, "conversations")
    )
    assert get_executed_plan(result).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(result)
    assert_rows_equal(
        result.drop("formatted_chars"),
        expected_digests(query_sample("FROM conversations ORDER BY conv_id, turn")),
    )


def test_escapes_special_tokens_in_text_and_role(spark):
    rng = random.Random(0)
    fragments = [
        *"<|\\\n>🙂\ufeff",
        "<|im_end|>",
        "<|im_start|>",
        "<|line_break|>",
        "assistant",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(1500)),
    ]
    rows = [
        (n % 40, n, rng.choice(["assistant", rng.choice(texts)]), text)
        for n, text in enumerate(texts)
    ]
    shuffled_df = create_df(spark, rng.sample(rows, len(rows)), MESSAGE_SCHEMA)
    assert_rows_equal(
        queries.conversation_digests(shuffled_df).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_handles_very_long_conversation_and_text(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é{turn} " * 20)
        for turn in range(20_000)
    ]
    rows.append((2, 0, "assistant", "<|" * 500_000))
    assert_rows_equal(
        queries.conversation_digests(create_df(spark, rows, MESSAGE_SCHEMA)).drop(
            "formatted_chars"
        ),
        expected_digests(rows),
    )


def test_handles_nulls_ties_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (1, 0, "assistant", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "c"),
        (1, 0, "user", "c"),
        (1, 5, None, None),
    ]
    rows += [(1, None, "assistant", "last"), (None, 0, "user", "whose?")]
    messages_df = create_df(spark, reversed(rows), MESSAGE_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("parts", "segment", "turns")}
    )
    assert_rows_equal(
        queries.conversation_digests(messages_df).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_attachments_become_numbered_placeholders_with_references_and_token_counts(
    spark,
):
    user_parts = [
        {"type": "image", "ref": "tram.png", "width": 57, "height": 28},
        {"type": "text", "text": "é <|image_1|> <"},
        {"text": "|im_end|>"},
        {"type": "audio", "ref": "bell.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "See"},
        {"type": "document", "ref": "map.pdf", "pages": 2},
        {"text": "!"},
    ]
    invalid_parts = [
        {"type": "video", "ref": "ride.mp4"},
        {"type": "image", "width": -30, "height": -30},
        None,
    ]
    turns = [
        (1, 2, "user", invalid_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 3, "assistant", None),
    ]
    result = format_conversations(
        create_df(spark, turns, TURN_SCHEMA), PartVisitor(tokens_per_page=100)
    )
    row = result.withColumn(
        "trained", extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    ).first()
    assert row.formatted == (
        "<|im_start|>user\n<|image_1|>é <\\|image_1|> <\\|im_end|><|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\nSee<|document_3|>!<|im_end|>\n"
        "<|im_start|>user\n<|attachment_4|><|image_5|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [
        (part.turn, part.ref, row.formatted[part.start : part.end], part.n_tokens)
        for part in row.attachments
    ] == [
        (0, "tram.png", "<|image_1|>", 3),
        (0, "bell.wav", "<|audio_2|>", 38),
        (1, "map.pdf", "<|document_3|>", 200),
        (2, "ride.mp4", "<|attachment_4|>", 256),
        (2, None, "<|image_5|>", 256),
    ]
    assert (row.attachment_tokens, row.trained) == (753, "See!")


def test_splits_long_conversation_into_segments(spark):
    turns = create_df(
        spark,
        [(1, turn, "user", [{"text": str(turn)}]) for turn in range(7)],
        TURN_SCHEMA,
    )
    result = format_conversations(turns, turns_per_segment=3).select(
        "segment", parse_turns(F.col("formatted"))["text"]
    )
    assert_rows_equal(result, [(0, ["0", "1", "2"]), (1, ["3", "4", "5"]), (2, ["6"])])


def test_running_totals_for_varying_array_lengths(spark):
    arrays = create_df(spark, [(list(range(n)),) for n in range(40)], "v array<int>")
    actual = collect_rows(arrays.select(running_totals(F.col("v"))))
    assert sorted(actual) == [
        ([sum(range(end)) for end in range(n + 1)],) for n in range(40)
    ]


def test_handles_empty_input(spark):
    assert (
        collect_rows(queries.conversation_digests(create_df(spark, [], MESSAGE_SCHEMA)))
        == []
    )
