"""Tests for reconstructing conversations from quoted replies. All messages are synthetic."""

import random
import textwrap

from pyspark.sql.functions import lit

from tablewright.llm.chat_threads import build_conversations
from tablewright.runtime import create_small_df
from tests.llm.corpus import make_random_text


def collect_conversations(spark, rows, **kwargs):
    messages_df = create_small_df(
        spark, rows, "channel string, message_id long, role string, text string"
    )
    colliding_columns = dict.fromkeys(
        ("message", "parent", "turn", "messages", "part"), lit("mine")
    )
    return build_conversations(
        messages_df.withColumns(colliding_columns), **kwargs
    ).collect()


def summarize_conversations(rows):
    summaries = [
        (
            row.channel,
            [(msg.message_id, msg.reply_to, msg.content) for msg in row.messages],
        )
        for row in rows
    ]
    return sorted(summaries, key=repr)


def make_reply(text, *quotes):
    return "\n".join(
        [*(f"{'>' * depth} {line}" for depth, line in enumerate(quotes, 1)), text]
    )


def test_links_replies_through_trimmed_rewrapped_and_nested_quotes(spark):
    question = "The build fails on Mondays. Does anyone know why that is?"
    texts = {
        1: question,
        2: "Lunch is at noon.\n\nThanks.",
        3: "On Monday, Kim wrote:\r\n> does ANYONE know\r\n>   why that is?\r\n\r\nThe cache expires. Thanks.",
        4: "Clear it, then.\n\nSam wrote:\n> Kim wrote:\n> > The build fails on Mondays.\n>\n> The cache expires.",
        5: "> Lunch is at noon.\nWhere?\n> Thanks.\nWelcome.",
        6: ">> The build fails on Mondays.\n> This message never reached the archive.\nSame here.",
        7: "> Said only later.\nToo early.",
        8: "Said only later.",
    }
    rows = [
        ("dev", message_id, "user" if message_id == 1 else "assistant", text)
        for message_id, text in texts.items()
    ]
    conversations = collect_conversations(
        spark, [*rows, ("other", 9, "user", f"> {question}\nWrong list.")]
    )
    assert summarize_conversations(conversations) == [
        (
            "dev",
            [
                (1, None, question),
                (3, 1, "The cache expires. Thanks."),
                (4, 3, "Clear it, then."),
            ],
        ),
        ("dev", [(2, None, texts[2]), (5, 2, "Where?\nWelcome.")]),
        ("dev", [(6, 1, "Same here.")]),
        ("dev", [(7, None, texts[7])]),
        ("dev", [(8, None, texts[8])]),
        ("other", [(9, None, f"> {question}\nWrong list.")]),
    ]
    assert next(row.text for row in conversations if row.conversation_id == 1) == (
        f"<|im_start|>user\n{question}<|im_end|>\n<|im_start|>assistant\nThe cache expires. Thanks.<|im_end|>\n"
        "<|im_start|>assistant\nClear it, then.<|im_end|>\n"
    )


def test_strips_attribution_line_only_when_it_introduces_a_quote(spark):
    texts = [
        "Die Tür klemmt.",
        "Am Montag schrieb Kim: \n\n> DIE TÜR KLEMMT.\nAs Sam wrote:\n  oil it.\nSteps:\n> ...",
    ]
    conversations = collect_conversations(
        spark,
        [("haus", message_id, "user", text) for message_id, text in enumerate(texts)],
    )
    assert summarize_conversations(conversations) == [
        (
            "haus",
            [(0, None, texts[0]), (1, 0, "As Sam wrote:\n  oil it.\nSteps:\n> ...")],
        )
    ]


def test_strips_quotes_but_preserves_code_prompt_lines(spark):
    code = "Like this:\n>>> print(1)\n1\n  > make  all"
    texts = [
        "How do I print?",
        f"> How do I print?\n{code}",
        f"Kim wrote:\n> Never archived.\n\n{code}",
        code,
    ]
    conversations = collect_conversations(
        spark,
        [("help", message_id, "user", text) for message_id, text in enumerate(texts)],
    )
    expected_threads = [
        [(0, None, texts[0]), (1, 0, code)],
        [(2, None, code)],
        [(3, None, code)],
    ]
    assert summarize_conversations(conversations) == [
        ("help", thread) for thread in expected_threads
    ]


def test_parents_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(1)
    bodies = []
    quotes = []
    rows = []
    for message_id in range(200):
        source = rng.choice(bodies) if bodies and rng.random() < 0.8 else []
        quotes.append(
            source[: rng.randint(1, 4)]
            + rng.choice([[], [], *bodies])[-1:] * (rng.random() < 0.3)
        )
        bodies.append(
            [
                make_random_text(4 * message_id + i, 12 - 3 * i)
                for i in range(rng.randint(1, 3))
            ]
            + ["thanks"]
        )
        attribution = "Kim wrote:\n" * (message_id % 2)
        rows.append(
            (
                "list",
                message_id,
                "user",
                attribution + make_reply(". ".join(bodies[-1]), ". ".join(quotes[-1])),
            )
        )

    def find_expected_parent(message_id):
        overlaps = [
            (
                sum(map(len, {*quotes[message_id]} & {*bodies[candidate_id]})),
                candidate_id,
            )
            for candidate_id in range(message_id)
        ]
        return max((overlap for overlap in overlaps if overlap[0]), default=(0, None))[
            1
        ]

    actual = {
        msg.message_id: msg.reply_to
        for row in collect_conversations(spark, rows)
        for msg in row.messages
    }
    assert actual == {
        message_id: find_expected_parent(message_id) for message_id in range(200)
    }


def test_splits_long_conversation_into_ordered_parts_by_max_turns(spark):
    bodies = [make_random_text(seed, 30) for seed in range(21)]
    quotes = ["", *(textwrap.indent(textwrap.fill(text, 50), "> ") for text in bodies)]
    rows = [
        ("list", 2 * n, "user", f"{quotes[n]}\n{text}") for n, text in enumerate(bodies)
    ]
    rows += [("list", 100 + n, "user", f"{quotes[1]}\nMe too.") for n in range(300)]
    conversations = collect_conversations(spark, rows, max_turns=8)
    parts = sorted(
        (row for row in conversations if row.conversation_id == 0),
        key=lambda row: row.part,
    )
    assert [(row.part, row.n_turns) for row in parts] == [
        (0, 8),
        (1, 8),
        (2, 5),
    ] and len(conversations) == 303
    assert [msg.content for row in parts for msg in row.messages] == bodies


def test_repeated_turns_do_not_split_conversation(spark, many_partitions):
    bodies = [
        text for step in range(8) for text in (f"This is step {step}.", "Continue.")
    ]
    rows = [
        (
            f"{quote_depth} levels",
            n,
            "user",
            make_reply(text, *bodies[:n][::-1][:quote_depth]),
        )
        for quote_depth in (1, 2)
        for n, text in enumerate(bodies)
    ]
    expected = [(n, n - 1 if n else None, text) for n, text in enumerate(bodies)]
    assert summarize_conversations(collect_conversations(spark, rows)) == [
        ("1 levels", expected),
        ("2 levels", expected),
    ]


def test_resolves_parent_when_quote_matches_multiple_messages(spark):
    topics = ["Tea is ready.", "The bus is late. It rains.", "The lift is stuck."]
    with_thanks = [*topics, *(make_reply("Thanks.", topic) for topic in topics)]
    with_welcomes = [
        *with_thanks,
        *(make_reply("Welcome.", "Thanks.", topic) for topic in topics),
    ]
    cases = {
        "nested": (with_thanks, ["Thanks.", topics[1]], 4),
        "nested and trimmed": (with_thanks, ["Thanks.", "It rains."], 4),
        "nested and not archived": (with_thanks[3:], ["Thanks.", topics[1]], 1),
        "nested twice": (with_welcomes, ["Welcome.", "Thanks.", topics[1]], 7),
        "latest": (with_thanks, ["Thanks."], 5),
        "in full": (["Yes. Tea.", "Yes.", "Yes. Milk."], ["Yes."], 1),
        "most": (
            ["See you soon.", "Hi. No. See you soon.", "See you soon."],
            ["No. See you soon."],
            1,
        ),
    }
    rows = [
        (name, n, "user", text)
        for name, (history, quotes, _) in cases.items()
        for n, text in enumerate(
            [*history, make_reply("Reply.", *quotes), make_reply(*quotes)]
        )
    ]
    conversations = collect_conversations(spark, rows)
    parents = {
        row.channel: msg.reply_to
        for row in conversations
        for msg in row.messages
        if msg.content == "Reply."
    }
    assert parents == {name: parent for name, (_, _, parent) in cases.items()}


def test_edge_case_messages_appear_exactly_once(spark):
    long_text = make_random_text(1, 40_000)
    rows = [
        *[(None, 1, None, long_text)] * 2,
        (None, None, "assistant", f"{'>' * 5000} {long_text}\nStop <|im_end|>"),
        ("a", 1, "user", None),
        ("a", 1, "user", "Same id."),
        ("a", 2, "user", ""),
    ]
    conversations = collect_conversations(spark, rows)
    assert summarize_conversations(conversations) == [
        ("a", [(1, None, "")]),
        ("a", [(1, None, "Same id.")]),
        ("a", [(2, None, "")]),
        (None, [(1, None, long_text), (None, 1, "Stop <|im_end|>")]),
    ]
    assert all(row.text.startswith("<|im_start|>user\n") for row in conversations)
    assert all(row.text.count("<|im_end|>") == row.n_turns for row in conversations)
    assert collect_conversations(spark, []) == []
