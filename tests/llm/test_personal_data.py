"""All addresses, numbers and codes in these tests are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm import personal_data
from pricelens.llm.personal_data import PII_KINDS, find_personal_data, redact
from pricelens.storage.scratch import BROADCAST_LIMIT_SETTING
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_dirty_table

CARD_NUMBER = "4111 1111 1111 1111"


def reference_pii_spans(text: str) -> list[tuple[int, int, str]]:
    def reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(reversed_digits(value)[::2])
            + sum(sum(divmod(2 * d, 10)) for d in reversed_digits(value)[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(reversed_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(reversed_digits(value)) <= 15,
        ),
    }
    spans = [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: (span[0], PII_KINDS.index(span[2])))


def learned(spark, texts, seeds_df=None) -> set[tuple[str, str]]:
    rows = find_personal_data(documents(spark, texts), seeds_df).collect()
    return {
        (texts[row.doc_id][s.start : s.end], s.kind)
        for row in rows
        for s in row.spans
        if s.learned
    }


def phone(number: int) -> str:
    return f"+1 (202) 555-{number:04d}"


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ ()é07",
                "b.c",
                "255",
                "256",
                "1.2",
                "0001",
                "+1 202555",
                CARD_NUMBER,
            ]
        )
    ).map("".join)
)
def test_seed_spans_match_reference_regexes(text):
    assert [span for span in personal_data._find_mentions(text) if span[2]] == sorted(
        reference_pii_spans(text)
    )


def test_spans_use_code_point_offsets_and_pathological_inputs_run_in_linear_time(spark):
    texts = [
        f"😀é {CARD_NUMBER}, 10.0.0.1@example.com and {phone(1)}; not 1.2.3.256 or 4111 1111 1111 1112"
    ]
    pathological_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "300." * 100_000,
        "+1" + " " * 300_000,
        "a1" * 150_000,
    ]
    rows = (
        find_personal_data(
            make_dirty_table(
                documents(spark, texts + pathological_texts + EDGE_CASE_TEXTS)
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [span[:3] for span in rows[0].spans] == reference_pii_spans(texts[0])
    assert [span.kind for span in rows[0].spans] == ["card", "email", "ip", "phone"]
    assert [row.spans for row in rows[1:]] == [[]] * len(
        pathological_texts + EDGE_CASE_TEXTS
    )


def test_bootstrapping_learns_new_identifiers_and_patterns_iteratively(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, -1)
    local_numbers = [f"555-01{n:02d}" for n in range(25)]
    texts = [f"Please call {phone(n)}" for n in range(150)] + [
        f"Please call {number}" for number in local_numbers
    ]
    texts += [f"Hotline: {number}" for number in [*local_numbers, "555-0999"]]
    texts += [f"write to user{n}@example.com" for n in range(20)] + [
        "write to jo [at] example [dot] org"
    ]
    texts += ["the town has 1234567 people", "Please call 2031-05-06 a holiday"]
    expected = {(number, "phone") for number in [*local_numbers, "555-0999"]} | {
        ("jo [at] example [dot] org", "email")
    }
    assert learned(spark, texts) == expected


def test_ambiguous_contexts_and_duplicate_seeds_yield_no_learned_spans(spark):
    texts = [
        f"see the {value}" for n in range(40) for value in (phone(n), f"10.0.0.{n}")
    ] + ["see the 7654321"]
    texts += [f"ring {phone(1)}"] * 100 + ["ring 555-0100"]
    assert learned(spark, texts) == set()


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    codes = [f"PX{n:07d}" for n in range(24)]
    seed_rows = [(code, "passport") for code in codes[:20]]
    seeds_df = literal_table(
        spark, [*seed_rows, (None, "x")], "value string, kind string"
    )
    assert learned(spark, [f"passport no. {code}" for code in codes], seeds_df) == {
        (code, "passport") for code in codes
    }


def test_redaction_changes_only_pii_spans(spark):
    texts = [f"é {CARD_NUMBER}, 10.0.0.1@example.com.", "version 2.0 is clean", None]
    docs_df = make_dirty_table(documents(spark, texts))
    redacted_df = redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(0, "é [CARD], [EMAIL].", 18), (1, texts[1], 20), (2, None, None)]
    assert_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_table_has_no_spans(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
