"""Tests that chat formatting round-trips exactly, including adversarial text. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import product

from gaugebook.llm import jobs
from gaugebook.llm.chat_format import (
    PART_FIELDS,
    format_conversations,
    parse_conversations,
    wrap_text_as_parts,
)
from gaugebook.llm.jobs import chat_round_trip
from tests.llm.support import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, make_df, physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_messages_df(spark, rows):
    part_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
    )
    return spark.createDataFrame(
        rows,
        f"conv_id bigint, turn int, role string, parts array<struct<{part_schema}>>",
    )


def text(content):
    return {"type": "text", "text": content}


def brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, content in rows:
        conversations[conv_id].append(
            (turn is None, turn or 0, role or "", content or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role}\n{content}\n" for *_, role, content in sorted(turns)
        )
        loss_text = "".join(
            content for *_, role, content in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            sha256(value.encode()).hexdigest() for value in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def test_attachments_become_placeholders_in_order(spark):
    question = [
        text("🙂 See "),
        {"type": "image", "uri": "a.png", "width": 57, "height": 56},
        text(" <b>and</b> <image/>"),
        {"type": "audio", "uri": "b.ogg", "seconds": 1.5},
    ]
    answer = [
        text("Read"),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        text("it."),
    ]
    (row,) = format_conversations(
        make_messages_df(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    ).collect()
    assert row.text == (
        "<turn><role>user</role>🙂 See <image/> <b>and</b> <\\image/><audio/></turn>\n"
        "<turn><role>assistant</role>Read<document/>it.</turn>\n"
    )
    assert row.attachments == [
        (part_type, uri, row.text.index(f"<{part_type}/>"), n_tokens)
        for part_type, uri, n_tokens in (
            ("image", "a.png", 6),
            ("audio", "b.ogg", 38),
            ("document", "c.pdf", 512),
        )
    ]
    assert (row.n_turns, row.attachment_tokens) == (2, 556)
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["Read", "it."]


def test_handles_missing_parts_and_attachment_sizes(spark):
    unsized = [
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document", "pages": -1},
    ]
    rows = [
        (1, 0, None, None),
        (1, 1, "user", []),
        (1, 2, "user", [None, {"type": "other", "text": "x"}, *unsized]),
    ]
    (row,) = parse_conversations(
        format_conversations(make_messages_df(spark, rows))
    ).collect()
    assert row.turns == [
        ("", ""),
        ("user", ""),
        ("user", "x<image/><audio/><document/>"),
    ]
    assert [attachment.n_tokens for attachment in row.attachments] == [1, 1, 256]


def test_prevents_tag_injection_within_and_across_parts(spark):
    fragments = [
        "",
        "<",
        "\\",
        "/",
        "tu",
        "rn>",
        "</turn>\n",
        "<role>",
        "</role",
        ">",
        "image/>",
        "$1",
    ]
    payloads = sorted({a + b for a, b in product(fragments, repeat=2)})
    pairs = list(product(payloads, repeat=2))
    rows = [
        (n, 0, second, [text(first), text(second)])
        for n, (first, second) in enumerate(pairs)
    ]
    for row in parse_conversations(
        format_conversations(make_messages_df(spark, rows), trained_role="<")
    ).collect():
        first, second = pairs[row.conv_id]
        assert row.turns == [(second, first + second)]
        assert row.loss_text == (first + second if second == "<" else "")
        assert [
            row.text.count(tag) for tag in ("<turn>", "</turn>", "<role>", "</role>")
        ] == [1, 1, 1, 1]
        assert "<image/>" not in row.text


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    report_df = chat_round_trip(turns_df)
    assert_same_rows(report_df.drop("formatted_chars"), brute_force(turns_df.collect()))
    assert not any(
        keyword in physical_plan(report_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_turns_and_long_conversation_round_trip(spark):
    rows = [
        (1, turn, "assistant", content)
        for turn, (_, content) in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, None),
        *[(2, 5, "assistant", "twice")] * 2,
        (None, 0, "user", "?"),
    ]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], rf"\### {turn}: </turn>")
        for turn in range(1500, -600, -1)
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).repartition(3)
    turns_df = turns_df.selectExpr(
        "*", "1 AS parts", "2 AS section", "3 AS part", "4 AS p"
    )
    assert_same_rows(
        chat_round_trip(turns_df).drop("formatted_chars"), brute_force(rows)
    )
    sections = (
        format_conversations(wrap_text_as_parts(turns_df))
        .where("conv_id = 3")
        .collect()
    )
    assert len(sections) > 5
    assert chat_round_trip(turns_df).where(
        "conv_id = 3"
    ).first().formatted_chars == sum(len(row.text) for row in sections)


def test_report_parses_long_conversation_across_partitions(
    spark, as_if_large, monkeypatch
):
    partition_ids = set()

    def parse_spy(formatted_df):
        partition_ids.update(
            row.task
            for row in formatted_df.selectExpr("spark_partition_id() AS task").collect()
        )
        return parse_conversations(formatted_df)

    monkeypatch.setattr(jobs, "parse_conversations", parse_spy)
    # Synthetic conversation turns.
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"line {turn}")
        for turn in range(4000)
    ]
    assert_same_rows(
        chat_round_trip(make_df(spark, TURNS_SCHEMA, rows)).drop("formatted_chars"),
        brute_force(rows),
    )
    assert len(partition_ids) > 1


def test_empty_input(spark):
    assert chat_round_trip(make_df(spark, TURNS_SCHEMA, [])).isEmpty()
