"""Tests for preference pairs, with hand-computed expected values. All conversations are synthetic."""

from shelfcast.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, get_query_plan

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(
    opening="<", divider=":", closing=">", gap=" ", trained_roles=("a",)
)


def turns(conv_id, *messages):
    """Build turn rows from strings whose first character is the role."""
    return [
        (conv_id, index, message[0], message[1:])
        for index, message in enumerate(messages)
    ]


def formatted(spark, chosen, rejected, template=SHORT_TEMPLATE, **options):
    input_dfs = (
        with_conflicting_columns(make_dataframe(spark, rows, SCHEMA))
        for rows in (chosen, rejected)
    )
    pairs_df = format_preferences(*input_dfs, template, **options)
    assert "Python" not in get_query_plan(pairs_df) and "Arrow" not in get_query_plan(
        pairs_df
    )

    def get_text_and_trained_spans(text, mask):
        return text, [text[start:end] for start, end in mask]

    return {
        (row.conv_id, row.page): (
            row.prompt,
            *get_text_and_trained_spans(row.chosen, row.chosen_mask),
            *get_text_and_trained_spans(row.rejected, row.rejected_mask),
        )
        for row in pairs_df.collect()
    }


def test_prompt_ends_at_first_differing_turn(spark):
    chosen = turns(1, "uhi", "ahello", "uwhy", "a🙂é", "uok", "abye")
    rejected = turns(1, "uhi", "ahello", "uwhy", "ano", "uok")
    assert formatted(spark, chosen[::-1], rejected)[1, 0] == (
        "<u:hi> <a:hello> <u:why> ",
        "<a:🙂é> <u:ok> <a:bye> ",
        ["🙂é>", "bye>"],
        "<a:no> <u:ok> ",
        ["no>"],
    )


def test_default_template_uses_chatml(spark):
    chosen, rejected = (
        [(1, 0, "user", "Q"), (1, 1, "assistant", reply)] for reply in "AB"
    )
    prompt, completion, trained_spans, *_ = formatted(
        spark, chosen, rejected, ChatTemplate()
    )[1, 0]
    assert prompt == "<|im_start|>user\nQ<|im_end|>\n"
    assert (completion, trained_spans) == (
        "<|im_start|>assistant\nA<|im_end|>\n",
        ["A<|im_end|>"],
    )


def test_edge_case_conversations(spark):
    long_text = "z" * 1_000_000
    shared_turns = [
        *turns(1, "ux", "ay"),
        *turns(2, "ux"),
        (5, None, None, None),
        *turns(None, "ux"),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        (2, 1, "a", long_text),
        *turns(3, "ax"),
        *turns(4, "ux"),
    ]
    rejected = [
        *shared_turns,
        *turns(4, "ax"),
        (5, 0, "a", "q"),
        (5, 0, "a", "p"),
        (None, 1, "a", None),
    ]
    assert formatted(spark, chosen, rejected) == {
        (1, 0): ("<u:x> <a:y> ", "", [], "", []),
        (2, 0): ("<u:x> ", f"<a:{long_text}> ", [f"{long_text}>"], "", []),
        (3, 0): ("", "<a:x> ", ["x>"], "", []),
        (4, 0): ("", "<u:x> ", [], "<a:x> ", ["x>"]),
        (5, 0): ("<unknown:> ", "", [], "<a:p> <a:q> ", ["p>", "q>"]),
        (None, 0): ("<u:x> ", "", [], "<a:> ", [">"]),
    }
    assert formatted(spark, [], []) == {}


def test_pages_after_first_difference_have_empty_prompt(spark):
    chosen, rejected = (
        turns(1, "u0", "a1", "u2", reply, "u4", "a5") for reply in ("ax", "ay")
    )
    assert formatted(spark, chosen, rejected, page_turns=2) == {
        (1, 0): ("<u:0> <a:1> ", "", [], "", []),
        (1, 1): ("<u:2> ", "<a:x> ", ["x>"], "<a:y> ", ["y>"]),
        (1, 2): ("", "<u:4> <a:5> ", ["5>"], "<u:4> <a:5> ", ["5>"]),
    }
