"""Tests that formatted conversations parse back to their original turns. All data is synthetic."""

import itertools
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.llm import chat, queries, queries_sql
from cohortwise.llm.tables import SCHEMAS, read_table
from cohortwise.operators.frames import create_small_dataframe
from tests.llm.corpus import assert_columns_match_sql

OVERLAPPING_TEMPLATE = chat.ChatTemplate("##", ":", "#|#")


def turns(spark, rows):
    return create_small_dataframe(spark, rows, SCHEMAS["conversations"])


def unescape(text, template):
    codes = "|".join(
        f"{ord(marker[0]):04x}" for marker in (*template.role_markers, "\\")
    )
    return re.sub(rf"\\u({codes})", lambda match: chr(int(match[1], 16)), text)


def reference_parse(formatted, template):
    """Parse turns from left to right, independently of the parser under test."""
    while formatted:
        assert formatted.startswith(template.turn_start)
        role, _, rest = formatted.removeprefix(template.turn_start).partition(
            template.role_end
        )
        text, _, formatted = rest.partition(template.turn_end + "\n")
        assert not any(marker in text for marker in template.text_markers)
        yield unescape(role, template), unescape(text, template)


def test_output_digests_match_source_digests(spark, corpus):
    actual = queries.conversation_digests(
        read_table(spark, corpus, "conversations")
    ).toArrow()
    assert_columns_match_sql(actual, corpus, queries_sql.CONVERSATION_DIGESTS)
    assert all(actual["round_trip"].to_pylist())


def test_escapes_text_only_when_required(spark):
    texts = [r"a < b \n C:\users", r"\ </turn> <", r"\u003c <"]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    (actual,) = chat.format_conversations(turns(spark, rows)).collect()
    loss_texts = [
        actual.formatted[span.start :][: span.length] for span in actual.loss_spans
    ]
    assert loss_texts == [texts[0], r"\ \u003c/turn> <", r"\u005cu003c \u003c"]
    assert actual.formatted.startswith(f"<turn>assistant\n{texts[0]}</turn>\n")
    assert actual.n_escaped == 2


@pytest.mark.parametrize("template", [chat.TAGGED, chat.CHATML, OVERLAPPING_TEMPLATE])
def test_marker_and_escape_combinations_round_trip(spark, template):
    fragments = [
        *template.role_markers,
        template.turn_end[0],
        "\\",
        "u005c",
        "u003c",
        "u0023",
        "😀",
    ]
    texts = [
        "".join(combo)
        for size in range(4)
        for combo in itertools.product(fragments, repeat=size)
    ]
    conversations = {
        conv_id: [(text, text), ("assistant", text)]
        for conv_id, text in enumerate(texts)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    actual = chat.format_conversations(turns(spark, rows), template).collect()
    assert len(actual) == len(conversations)
    for row in actual:
        assert row.round_trip
        assert (
            list(reference_parse(row.formatted, template)) == conversations[row.conv_id]
        )
        ((start, length),) = row.loss_spans
        assert (
            unescape(row.formatted[start : start + length], template)
            == texts[row.conv_id]
        )


def test_splits_long_conversation_without_data_loss(spark):
    rows = [(1, i, "user", f"turn {i}") for i in range(25)]
    rows.append((1, None, "assistant", "long " * 300_000))
    turns_df = turns(spark, rows).withColumns(
        {"part": F.lit("mine"), "turns": F.lit(0)}
    )
    parts = chat.format_conversations(turns_df, turns_per_part=10).sort(
        F.asc_nulls_last("part")
    )
    actual = parts.collect()
    assert [(row.part, row.n_turns) for row in actual] == [
        (0, 10),
        (1, 10),
        (2, 5),
        (None, 1),
    ]
    full_text = "".join(row.formatted for row in actual)
    assert list(reference_parse(full_text, chat.TAGGED)) == [row[2:] for row in rows]


@pytest.mark.parametrize("conv_id", [1, None])
def test_duplicate_and_null_turn_numbers_respect_part_size_limit(spark, conv_id):
    rows = [(conv_id, 3, "user", f"tie {i // 2:02}") for i in range(24)]
    rows += [
        (conv_id, 500, "user", "later"),
        *[(conv_id, None, "assistant", "</turn>")] * 12,
    ]
    turns_df = turns(spark, [(2, 15, "user", "alone"), *reversed(rows)])
    actual = (
        chat.format_conversations(turns_df, turns_per_part=10)
        .sort("conv_id", "part")
        .collect()
    )
    sizes = [(row.conv_id, row.part, row.n_turns) for row in actual]
    assert sizes == [
        *[(conv_id, part, 10) for part in range(3)],
        (conv_id, 3, 7),
        (2, 1, 1),
    ]
    full_text = "".join(row.formatted for row in actual[:-1])
    assert list(reference_parse(full_text, chat.TAGGED)) == [row[2:] for row in rows]


def test_conversation_with_duplicate_turn_numbers_has_single_digest(spark):
    rows = [(1, 0, "assistant", f"{i:03}") for i in range(2 * chat.TURNS_PER_PART + 1)]
    (actual,) = queries.conversation_digests(turns(spark, rows[::-1])).collect()
    loss_text = "".join(text for *_, text in rows)
    assert (actual.n_turns, actual.loss_sha256) == (
        len(rows),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_formats_all_null_row_as_empty_turn(spark):
    (actual,) = chat.format_conversations(
        turns(spark, [(None, None, None, None)])
    ).collect()
    assert (actual.conv_id, actual.formatted, actual.loss_spans) == (
        None,
        "<turn>\n</turn>\n",
        [],
    )


def test_parser_rejects_malformed_input(spark):
    texts = ["", "x<turn>a\nb</turn>\n", "<turn>a\nb", "<turn>a\nb</turn>c</turn>\n"]
    parsed = (
        spark.range(1)
        .select(*(chat.TAGGED.parse(F.lit(text)) for text in texts))
        .first()
    )
    assert list(parsed) == [[], None, [None], [None]]


@pytest.mark.parametrize(
    "markers", [("", "\n", "]"), ("u", "\n", "]"), ("<", "\n", "</")]
)
def test_template_rejects_unescapable_markers(markers):
    with pytest.raises(InvalidInputError):
        chat.ChatTemplate(*markers)


def test_query_plan_has_no_python_operators(spark, generated, capsys):
    queries.conversation_digests(
        read_table(spark, generated, "conversations")
    ).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
