"""Formatting pairs of conversations for preference training, with built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``opening``, role, ``divider``, text, ``closing``, ``gap``.

    The loss covers the text and the closing of turns in ``trained_roles``. The default is ChatML.
    """

    opening: str = "<|im_start|>"
    divider: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        written = transform(
            turns,
            lambda turn: concat(
                lit(self.opening),
                turn["role"],
                lit(self.divider),
                turn["text"],
                lit(self.closing + self.gap),
            ),
        )
        return array_join(written, "")

    def mask(self, turns: Column) -> Column:
        """The spans of ``render`` that the loss covers, in code points from 0, end exclusive."""

        def advance(so_far: Column, turn: Column) -> Column:
            start = (
                so_far["length"]
                + length(turn["role"])
                + len(self.opening + self.divider)
            )
            end = start + length(turn["text"]) + len(self.closing)
            more = array_append(
                so_far["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), more).otherwise(
                so_far["spans"]
            )
            return struct((end + len(self.gap)).alias("length"), spans.alias("spans"))

        empty = struct(lit(0), array()).cast(
            f"struct<length: long, spans: {_SPANS_TYPE}>"
        )
        return aggregate(turns, empty, advance, lambda done: done["spans"])


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 1024,
) -> DataFrame:
    """Split each pair of conversations into their common prompt and two masked completions.

    Both inputs have a row per turn: ``conv_id``, the ``turn`` number, ``role`` and ``text``. The
    prompt is the longest run of leading turns that are equal in number, role and text.

    A null text is empty, a null role is "unknown", and a null id is an id like any other.
    Repeated rows count once. Turns without a number come first, and turns of equal number go by
    role and text. Equal conversations have two empty completions, and a conversation that only
    one side has is that side's completion to an empty prompt. Other columns are not read.

    Args:
        page_turns: A pair has one row for each so many turn numbers, which keeps an endless
            conversation out of a single task. Ordinary pairs have only page 0. The texts of a
            longer one are those of its pages joined in order; each mask is relative to its page.

    Returns:
        ``conv_id``, ``page``, ``n_prompt_turns``, ``prompt``, and for both ``chosen`` and
        ``rejected`` the completion and, as ``chosen_mask`` and ``rejected_mask``, its loss spans.
    """
    turns = _paginate_turns(chosen, True, page_turns).unionByName(
        _paginate_turns(rejected, False, page_turns)
    )
    is_chosen = col("is_chosen")
    pages = turns.groupBy("key").agg(
        sort_array(collect_set(when(is_chosen, col("turn")))).alias("chosen"),
        sort_array(collect_set(when(~is_chosen, col("turn")))).alias("rejected"),
    )

    # Only a flag per page is gathered by conversation; the texts stay where they are.
    earlier = Window.partitionBy("key.conv_id").orderBy("key.page")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    flags = pages.select("key", (col("chosen") != col("rejected")).alias("differs"))
    flags = flags.select("key", F.max("differs").over(earlier).alias("forked"))

    agreement = zip_with("chosen", "rejected", lambda one, other: one.eqNullSafe(other))
    agreed = array_position(array_append(agreement, False), False).cast("int") - 1
    agreed = when(col("forked"), 0).otherwise(agreed)
    split = pages.join(flags, "key").withColumn("shared", agreed)
    shared = col("shared")

    def completion(side: str) -> list[Column]:
        rest = F.slice(side, shared + 1, size(side) - shared)
        return [
            template.render(rest).alias(side),
            template.mask(rest).alias(f"{side}_mask"),
        ]

    return split.select(
        "key.*",
        shared.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, shared)).alias("prompt"),
        *completion("chosen"),
        *completion("rejected"),
    )


def _paginate_turns(
    conversations: DataFrame, is_chosen: bool, page_turns: int
) -> DataFrame:
    number = col("turn").cast("long")
    page = call_function("div", greatest(number, lit(0)), lit(page_turns))
    turn = struct(
        number.alias("number"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return conversations.select(
        struct("conv_id", page.alias("page")).alias("key"),
        lit(is_chosen).alias("is_chosen"),
        turn.alias("turn"),
    )
