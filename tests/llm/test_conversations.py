"""Tests for reply linking and transcript building. All chat turns are synthetic."""

from random import Random

from pricelens.llm.conversations import link_replies, build_transcripts
from pricelens.storage import scratch
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows
from tests.llm.made_up import with_conflicting_columns

CHAT = [
    (1, 0, "user", "Which rice keeps longest? And where do I buy it?"),
    (
        1,
        1,
        "assistant",
        "On Monday, Sam wrote:\r\n\r\n> which RICE keeps\r\n> longest?\r\n\r\nWhite rice.",
    ),
    (1, 2, "helper", "> And where do I buy it?\nAt the market."),
    (
        1,
        3,
        "user",
        "> > Which rice keeps longest? And where do I buy it?\n> White rice.\nThanks.",
    ),
    (1, 4, "assistant", "> Nobody said this.\nTry\n```\n>>> 1 + 1\n```"),
    (2, 0, "user", "> White rice.\nAnother conversation."),
]


def messages(spark, rows):
    return literal_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_links_replies_by_quote_and_strips_quotes_without_python_udfs(
    spark, monkeypatch
):
    plans, original_store = [], scratch._store

    def capture_plan(df, path, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_store(df, path, **options)

    monkeypatch.setattr(scratch, "_store", capture_plan)
    linked = link_replies(with_conflicting_columns(messages(spark, CHAT * 2)))
    assert_rows(
        linked.drop("role", "message_no"),
        [
            (1, 0, CHAT[0][3], None, False, 0, 0, 0),
            (1, 1, "White rice.", 0, True, 1, 0, 1),
            (1, 2, "At the market.", 0, True, 1, 2, 0),
            (1, 3, "Thanks.", 1, True, 2, 0, 2),
            (1, 4, "Try\n```\n>>> 1 + 1\n```", 3, False, 1, 0, 3),
            (2, 0, "Another conversation.", None, False, 1, 0, 0),
        ],
    )
    transcripts = build_transcripts(linked, messages_per_part=3).where("conv_id = 1")
    expected_threads = [(0, 0, None, [0, 1, 3]), (0, 1, 3, [4]), (2, 0, 0, [2])]
    assert_rows(
        transcripts.select("thread", "part", "replies_to", "turns"), expected_threads
    )
    assert (
        transcripts.where("thread = 2").first().text
        == "<|helper|>\nAt the market.<|end|>"
    )
    assert plans and not any(
        name in plan for plan in plans for name in ("Python", "Pandas", "Arrow")
    )


def test_link_replies_materializes_text_once_without_shuffling_it(spark, monkeypatch):
    plans, original_store = [], scratch._store

    def capture_plan(df, path, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, path, **options)

    monkeypatch.setattr(scratch, "_store", capture_plan)
    link_replies(messages(spark, CHAT * 2))
    (text_plan,) = (plan for plan in plans if "text#" in plan)
    assert "Exchange" not in text_plan


def test_handles_nulls_tied_turns_and_long_messages(spark):
    long_text = "A line.\n" * 20_000 + "The end."
    rows = [
        (None, None, None, None),
        (None, 5, "user", long_text),
        (None, 9, "user", ">" * 5_000 + " the end\nok"),
    ]
    rows += [(3, 0, "user", "a"), (3, 0, "user", "b"), (3, -(2**63), "system", "")]
    linked = link_replies(messages(spark, rows))
    null_id_df = linked.where("conv_id IS NULL").select(
        "turn", "text", "reply_to", "by_quote", "quote_depth"
    )
    assert_rows(
        null_id_df,
        [
            (5, long_text, None, False, 0),
            (9, "ok", 0, True, 5_000),
            (None, "", 1, False, 0),
        ],
    )
    assert_rows(
        build_transcripts(linked).select("conv_id", "turns"),
        [(None, [5, 9, None]), (3, [-(2**63), 0, 0])],
    )


def test_reconstructs_long_branching_conversation_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(scratch.BROADCAST_LIMIT_SETTING, -1)
    rng = Random(1)
    rows = [(1, 0, "user", "Hello all. Point 0 stands.")]
    expected = [(0, None, 0, 0)]
    seen_parents = set()
    for n in range(1, 400):
        parent = n - 1 if rng.random() < 0.95 else rng.randrange(n)
        rows.append(
            (
                1,
                3 * n,
                "user",
                f"> Hello all. Point {parent} stands.\nHello all. Point {n} stands.",
            )
        )
        _, _, thread, position = expected[parent]
        expected.append(
            (n, parent, n, 0)
            if parent in seen_parents
            else (n, parent, thread, position + 1)
        )
        seen_parents.add(parent)
    assert_rows(
        link_replies(messages(spark, rows)).select(
            "message_no", "reply_to", "thread", "position"
        ),
        expected,
    )


def test_empty_input_produces_no_transcripts(spark):
    assert build_transcripts(link_replies(messages(spark, []))).count() == 0
