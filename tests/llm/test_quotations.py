"""All messages in these tests are synthetic."""

from __future__ import annotations

import pytest

from milepost.llm.quotations import format_conversations, link_quotations
from tests.llm.corpus import generate_text, collect_tuples, with_conflicting_columns

MESSAGE_SCHEMA = "message_id string, sent int, role string, text string"
QUESTION = "Is the bridge on the north road open again? I have to cross it on Friday."

THREAD = [
    ("ask", 1, "user", QUESTION),
    ("other", 2, "user", "Who sells winter tyres nearby?"),
    (
        "answer",
        3,
        "assistant",
        "Today, Kim wrote:\r\n> IS THE BRIDGE on the north\r\n> road open again?\r\n\r\nYes.",
    ),
    ("thanks", 4, "user", f"> > {QUESTION}\n>\n> Yes.\nThank you!"),
    (
        "second",
        5,
        "assistant",
        "Careful:\n> I have to cross it on Friday.\nIt closes at noon that day.",
    ),
    (
        "gap",
        6,
        None,
        f">> {QUESTION}\n> A reply that never reached the archive.\nI agree.",
    ),
    (
        "weak",
        7,
        "user",
        "> Yes.\n> And much more that nobody here has ever written.\nNo.",
    ),
    ("early", 0, "user", "> Who sells winter tyres nearby?\nNobody has asked yet."),
    ("only", 8, "user", "> Who sells winter tyres nearby?"),
]


@pytest.fixture(scope="module")
def linked(spark):
    edge_cases = [
        ("null", 9, "user", None),
        ("empty", None, "user", ""),
        (None, 9, "user", "No id."),
        THREAD[3],
    ]
    return link_quotations(
        with_conflicting_columns(
            spark.createDataFrame(THREAD + edge_cases, MESSAGE_SCHEMA)
        )
    )


def test_links_replies_to_quoted_messages_and_strips_quotes(linked):
    rows = linked.collect()
    id_by_number = {row.number: row.message_id for row in rows}
    assert len(rows) == len(id_by_number) == 12
    assert {
        row.message_id: (id_by_number.get(row.parent), row.turn, row.text)
        for row in rows
    } == {
        "ask": (None, 0, QUESTION),
        "other": (None, 0, "Who sells winter tyres nearby?"),
        "answer": ("ask", 1, "Yes."),
        "thanks": ("answer", 2, "Thank you!"),
        "second": ("ask", 1, "Careful:\nIt closes at noon that day."),
        "gap": ("ask", 1, "I agree."),
        "weak": (None, 0, "No."),
        "early": (None, 0, "Nobody has asked yet."),
        "only": ("other", 1, ""),
        "null": (None, 0, ""),
        "empty": (None, 0, ""),
        None: (None, 0, "No id."),
    }


def test_formats_thread_branches_as_chats_in_reply_order(linked):
    chats = {
        tuple(row.message_ids): row for row in format_conversations(linked).collect()
    }
    main_chat = chats["ask", "answer", "thanks"]
    assert (
        main_chat.text
        == f"<|user|>\n{QUESTION}<|end|>\n<|assistant|>\nYes.<|end|>\n<|user|>\nThank you!<|end|>\n"
    )
    assert (
        main_chat.follows is None
        and chats[("second",)].follows == chats[("second",)].thread == main_chat.thread
    )
    assert chats[("gap",)].text == "<|user|>\nI agree.<|end|>\n"
    assert chats["other", "only"].text.count("<|end|>") == 1


def test_handles_deep_threads_long_messages_and_repeated_greetings(spark):
    texts = [generate_text(turn, 30_000 if turn == 3 else 12) for turn in range(40)]
    quotes = ["", *("> " + text.replace("\n", "\n> ") + "\n" for text in texts)]
    rows = [
        (f"deep{turn}", 25 * turn, "user", quotes[turn] + text)
        for turn, text in enumerate(texts)
    ]
    for pair in range(100):
        rows += [(f"hello{pair}", 10 * pair + 1, "user", "Hello!")]
        rows += [(f"hi{pair}", 10 * pair + 2, "user", "> Hello!\nHi")]
    chats = format_conversations(
        link_quotations(spark.createDataFrame(rows, MESSAGE_SCHEMA)), max_turns=16
    )
    expected = [
        [f"deep{turn}" for turn in range(start, min(start + 16, 40))]
        for start in (0, 16, 32)
    ]
    expected += [[f"hello{pair}", f"hi{pair}"] for pair in range(100)]
    assert sorted(ids for (ids,) in collect_tuples(chats, "message_ids")) == sorted(
        expected
    )


def test_empty_input_returns_no_chats(spark):
    assert format_conversations(
        link_quotations(spark.createDataFrame([], MESSAGE_SCHEMA))
    ).isEmpty()
