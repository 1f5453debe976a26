"""Quoted text is linked to its source message and removed. All chat turns here are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from branchwise.llm.quotations import format_chats, link_quotations
from branchwise.llm.reply_order import compute_reply_positions
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def messages(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def test_thread_is_formatted_as_chat_in_reply_order(spark, many_tasks):
    texts = [
        "Shall we order valves? The shelf is empty.",
        "Who has the key to the depot?",
        "On Monday, Pat wrote:\r\n> shall we ORDER\r\n> valves?\r\n\r\nYes, twenty.",
        "I do.\n\n > Who has the key to the depot?",
        "> > The shelf is empty.\n>\n> Yes, twenty.\nMake it thirty: 30 > 20.",
        "> Nobody said this.\n>> Who has the key to the depot?\nFound a spare.",
        "Thanks.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 0, "user", "> Yes, twenty.\nAnother conversation."))
    linked_df = link_quotations(messages(spark, rows[::-1]))
    metrics = ("quote_depth", "n_quoted", "n_linked")
    assert collect_sorted_rows(
        linked_df.select("conv_id", "position", "reply_to", "turn", "text", *metrics)
    ) == [
        (1, 0, None, 0, texts[0], 0, 0, 0),
        (1, 1, 0, 1, texts[1], 0, 0, 0),
        (1, 2, 1, 3, "I do.", 1, 1, 1),
        (1, 3, 1, 5, "Found a spare.", 2, 2, 1),
        (1, 4, 3, 6, "Thanks.", 0, 0, 0),
        (1, 5, 0, 2, "Yes, twenty.", 1, 1, 1),
        (1, 6, 5, 4, "Make it thirty: 30 > 20.", 2, 2, 2),
        (2, 0, None, 0, "Another conversation.", 1, 1, 0),
    ]
    parts_df = format_chats(linked_df, part_messages=4).select(
        "conv_id", "part", "messages.turn"
    )
    assert collect_sorted_rows(parts_df) == [
        (1, 0, [0, 1, 3, 5]),
        (1, 1, [6, 2, 4]),
        (2, 0, [0]),
    ]


def test_edge_case_messages_are_preserved(spark):
    long_text = "\n".join(f"Line number {number}." for number in range(30_000))
    rows = [
        (None, None, None, None),
        (None, 5, "user", ""),
        (None, 5, "user", ""),
        (1, 0, "user", "> Said later.\n> Said here.\nSaid here."),
        (1, 1, "user", long_text),
        (1, 2, "user", "Said later."),
        (1, 3, "user", "> " + long_text.replace("\n", "\n> ")),
    ]
    linked_df = link_quotations(messages(spark, rows))
    columns = ["conv_id", "position", "turn", "reply_to", "text", "n_linked"]
    assert collect_sorted_rows(linked_df.select(columns)) == [
        (None, 0, 5, None, "", 0),
        (None, 1, 5, 0, "", 0),
        (None, 2, None, 1, "", 0),
        (1, 0, 0, None, "Said here.", 0),
        (1, 1, 1, 0, long_text, 0),
        (1, 2, 2, 1, "Said later.", 0),
        (1, 3, 3, 1, "", 30_000),
    ]


def test_empty_table_produces_no_chats(spark):
    assert format_chats(link_quotations(messages(spark, []))).isEmpty()


def test_positions_match_depth_first_traversal_of_wide_and_deep_trees(
    spark, many_tasks
):
    rng, parents = random.Random(6), {}
    parent_fns = [
        lambda n: 0,
        lambda n: max(0, n - 2),
        lambda n: rng.choice([n - 1, rng.randrange(n)]),
    ]
    for parent_fn in parent_fns:
        root = len(parents) + 1
        parents |= {root + n: root + parent_fn(n) if n else None for n in range(100)}

    children, expected = defaultdict(list), []
    for message, parent in parents.items():
        children[parent].append(message)
    for root in children[None]:
        stack, position = [root], 0
        while stack:
            expected.append((message := stack.pop(), position))
            stack = stack + children[message][::-1]
            position = position + 1
    replies_df = spark.createDataFrame(
        parents.items(), "message_no long, parent_no long"
    )
    assert collect_sorted_rows(compute_reply_positions(replies_df)) == sorted(expected)
