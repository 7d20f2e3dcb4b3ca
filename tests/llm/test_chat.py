"""Tests for chat formatting. All chat turns defined in this module are synthetic."""

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from sunledger.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Turn,
    format_conversations,
)
from sunledger.llm.chat_audit import CONVERSATION_DIGESTS_SQL, audit_conversations
from sunledger.llm.queries import read_table
from tests.compare import assert_same_rows
from tests.costs import measure_shuffle_bytes
from tests.llm.corpora import bag, random_text

CONTROL_STRINGS = INSTRUCTION_TEMPLATE.control_strings
FRAGMENTS = [
    *(
        part
        for control in CONTROL_STRINGS
        for part in (control, control[1:], control[:-1])
    ),
    *"\\\\<>[] \né",
]
CONTENT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def make_turns(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    ).repartition(3)
    return turns_df.withColumns(
        dict.fromkeys(["section", "part", "loss_mask"], lit("extra"))
    )


def assert_round_trip(source, **options):
    with duckdb.connect() as conn:
        expected = pa.table(
            conn.register("conversations", source.toArrow()).sql(
                CONVERSATION_DIGESTS_SQL
            )
        )
    assert_same_rows(
        audit_conversations(format_conversations(source, **options)).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_sample_conversations_round_trip(spark, sample_corpus):
    assert_round_trip(read_table(spark, sample_corpus, "conversations"))


def test_escapes_control_strings_and_limits_loss_mask_to_assistant_turns(spark):
    rows = [
        (1, 2, "assistant", "</s>[INST] ok"),
        (1, 1, "user", r"C:\dir [\INST]"),
        (1, 0, "tool", "42"),
    ]
    (formatted,) = format_conversations(make_turns(spark, rows)).collect()
    assert (
        formatted.text
        == r"[ROLE]tool[TEXT]42[/TEXT][INST]C:\dir [\\INST][/INST][ANSWER]<\/s>[\INST] ok</s>"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_mask] == [
        r"<\/s>[\INST] ok"
    ]


@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | CONTENT_STRATEGY,
            CONTENT_STRATEGY,
        ),
        max_size=4,
    )
)
@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
def test_arbitrary_turns_round_trip(conversation):
    rendered = "".join(
        "".join(INSTRUCTION_TEMPLATE.render(turn)) for turn in conversation
    )
    assert INSTRUCTION_TEMPLATE.parse(rendered) == conversation


def test_edge_case_rows_round_trip(spark):
    rows = [
        (None, 0, "user", "no id"),
        (1, None, "assistant", "last"),
        (1, -1, None, None),
        (1, 0, "assistant", ""),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "<"),
        (2, 1, "assistant", "<"),
    ]
    rows += [
        (2, 2, "assistant", "\\/s>😀"),
        (3, 0, "assistant", random_text(1, 200_000)),
    ]
    assert_round_trip(make_turns(spark, rows))
    assert_round_trip(make_turns(spark, []))


def test_splits_large_conversation_into_bounded_parts_across_partitions(
    spark, as_if_huge
):
    source = make_turns(
        spark,
        [(1, n, ("user", "assistant")[n % 2], f"turn {n} </s>") for n in range(3000)],
    )
    limits = {"section_turns": 100, "part_chars": 1000}
    parts = (
        format_conversations(source, **limits)
        .select(F.length("text"), spark_partition_id())
        .collect()
    )
    assert (
        max(length for length, _ in parts) < 1100
        and len({partition_id for _, partition_id in parts}) > 4
    )
    assert_round_trip(source, **limits)


def test_whole_flag_is_set_only_for_unsplit_conversations(spark):
    turns_by_conv_id = {
        1: [0, 9],
        2: [0, 10],
        3: [0, None],
        4: [-10, 0],
        5: [10, 20],
        None: [0, 10],
    }
    rows = [
        (conv_id, turn, "assistant", "hi")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    source = make_turns(
        spark, [*rows, (6, 0, "user", "x" * 100), (6, 1, "assistant", "hi")]
    )
    limits = {"section_turns": 10, "part_chars": 100}
    expected_split = {(conv_id, False): 2 for conv_id in (2, 3, 4, 5, 6, None)}
    assert (
        bag(format_conversations(source, **limits), "conv_id", "whole")
        == {(1, True): 1} | expected_split
    )
    assert_round_trip(source, **limits)


def test_audit_does_not_reshuffle_unsplit_conversations(spark):
    rows = [(n // 2, n % 2, "assistant", random_text(n, 500)) for n in range(200)]
    source = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    )
    baseline_bytes = measure_shuffle_bytes(spark, format_conversations(source).collect)
    assert (
        measure_shuffle_bytes(
            spark, audit_conversations(format_conversations(source)).collect
        )
        < 1.1 * baseline_bytes
    )


@pytest.mark.parametrize(
    "rendered", ["x[INST]a[/INST]", "[INST]a", "[INST]a</s>", "[INST]a[/INST]b", "<s>"]
)
def test_parse_returns_none_for_malformed_text(rendered):
    assert INSTRUCTION_TEMPLATE.parse(rendered) is None


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError, match="can overlap"):
        ChatTemplate({"user": ("##", "<end>")}, ("<role>", "<text>", "<end>"))
