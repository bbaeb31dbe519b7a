"""Conversation formatting tests, using hand-written expected output and round trips. All turns are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import array, col, expr, get, lit

from kerbside.llm import chat
from tests.support import make_df

PART_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)
MESSAGE_SCHEMA = f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS_DDL}>>, text string, start string, segment int"


def text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def collect_conversations(formatted_df):
    formatted = col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        chat.parse_turns(formatted),
        chat.extract_loss_text(formatted, col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed_df.collect()
    }


def test_attachments_become_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    image = {"type": "image", "reference": "bus.png", "width": 57, "height": 28}
    audio = {"type": "audio", "reference": "stop.wav", "seconds": 1.5}
    assistant_parts = [
        {"type": "document", "reference": "times.pdf", "pages": 2},
        *text_parts("🚌"),
        {"type": "image"},
    ]
    messages = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", [*text_parts("é <|image|>"), image, audio]),
    ]
    (row,) = chat.format_conversations(
        make_df(spark, MESSAGE_SCHEMA, messages)
    ).collect()

    assert row.formatted == (
        "<|im_start|>user<|im_sep|>é <\\|image|><|image|><|audio|><|im_end|>"
        "<|im_start|>assistant<|im_sep|><|document|>🚌<|image|><|im_end|>"
    )
    expected = [
        ("image", "bus.png", 3),
        ("audio", "stop.wav", 38),
        ("document", "times.pdf", 512),
        ("image", None, 1),
    ]
    assert [
        (part.type, part.reference, part.n_tokens) for part in row.attachments
    ] == expected
    assert all(
        row.formatted.startswith(f"<|{part.type}|>", part.start)
        for part in row.attachments
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "<|document|>🚌<|image|>"
    ]
    assert (row.n_turns, row.attachment_tokens) == (2, 554)


def test_special_tokens_in_text_or_role_cannot_inject_turns_even_across_parts(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "🚌",
        "im_end",
        "|im_end|>",
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    turns = {
        conv_id: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                [make_adversarial_text(), make_adversarial_text()],
            )
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    messages = [
        (conv_id, turn, role, text_parts(*texts))
        for conv_id in turns
        for turn, (role, texts) in enumerate(turns[conv_id])
    ]
    rng.shuffle(messages)
    for conv_id, (parsed_turns, loss_text) in collect_conversations(
        chat.format_conversations(make_df(spark, MESSAGE_SCHEMA, messages))
    ).items():
        assert parsed_turns == [
            (role, "".join(texts)) for role, texts in turns.pop(conv_id)
        ]
        assert loss_text == "".join(
            text for role, text in parsed_turns if role == "assistant"
        )
    assert not turns


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é<|" * 300_000
    messages = [
        (1, None, "user", text_parts("last")),
        (1, 0, "user", text_parts("b")),
        (1, 0, "user", text_parts("a")),
    ]
    messages += [(None, 0, "assistant", text_parts(long_text))] * 2
    messages += [
        (1, 1, None, None),
        (2, 0, "assistant", [None, *text_parts(None), {"text": "x"}]),
    ]
    assert collect_conversations(
        chat.format_conversations(make_df(spark, MESSAGE_SCHEMA, messages))
    ) == {
        1: ([("user", "a"), ("user", "b"), ("", ""), ("user", "last")], ""),
        None: ([("assistant", long_text)] * 2, long_text * 2),
        2: ([("assistant", "x")], "x"),
    }


def test_conversation_with_many_turns_round_trips(spark):
    roles, n_turns = ["user", "assistant"], 100_000
    text = expr("repeat('é🚌\\n', int(id % 23)) || id")
    messages_df = spark.range(n_turns).select(
        lit(1).alias("conv_id"),
        col("id").alias("turn"),
        get(lit(roles), (col("id") % 2).cast("int")).alias("role"),
        array(chat.content_part("text", text=text)).alias("parts"),
    )
    turns = [
        (roles[turn % 2], "é🚌\n" * (turn % 23) + str(turn)) for turn in range(n_turns)
    ]
    assert collect_conversations(chat.format_conversations(messages_df)) == {
        1: (turns, "".join(text for _, text in turns[1::2]))
    }


def test_splits_long_conversation_into_segments(spark):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [(1, turn, "user", text_parts("hello")) for turn in range(250)],
    )
    formatted_df = chat.format_conversations(messages_df, turns_per_segment=100)
    assert dict(formatted_df.select("segment", "n_turns").collect()) == {
        0: 100,
        1: 100,
        2: 50,
    }


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(make_df(spark, MESSAGE_SCHEMA, [])).collect() == []
