"""Format chosen/rejected chat pairs for preference training, using only Spark SQL.

The common prefix of the two chats is rendered once, as the prompt. The remaining turns on each side
form its completion, with a loss mask of code-point ranges covering the assistant's text and its
end-of-turn marker. Prompt plus completion always equals the full rendered chat.

Inputs have the columns `conv_id`, `turn`, `role` and `text`, and the two sides are compared by turn
number. Null text defaults to empty, a null role to `unknown`, and a null turn to -1. Ties on turn
are broken by role and text, and identical rows are deduplicated. Rows with a null `conv_id` are
dropped, and a chat with only one side has an empty prompt and one empty completion. Other columns
are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.llm.expressions import prefix_scan
from mealmile.llm.frames import attach

# Longer chats are split across rows so that no task has to hold a whole chat in memory.
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn, ChatML by default. Embedded markers are escaped by inserting a space."""

    start_marker: str = "<|im_start|>"
    after_role: str = "\n"
    end_marker: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return F.concat(
            F.lit(self.start_marker), self._defused(role), F.lit(self.after_role)
        )

    def render(self, turn: Column) -> Column:
        """Render a full turn from a struct with `role` and `text` fields."""
        suffix = F.lit(self.end_marker + self.after_turn)
        return F.concat(self.header(turn.role), self._defused(turn.text), suffix)

    def _defused(self, text: Column) -> Column:
        for marker in (self.start_marker, self.end_marker):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return `prompt`, `chosen`, `rejected` and both loss masks for each `conv_id` and `part`.

    `prompt_turns` counts the turns in `prompt`, and `has_preference` is false if the two chats are
    identical. Part n starts at turn number `n * turns_per_part`; concatenate the parts in order to
    reassemble a longer chat.
    """
    turns_df = _normalize_turns(chosen_df, True).union(
        _normalize_turns(rejected_df, False)
    )
    turns_df = turns_df.withColumn(
        "part", F.call_function("div", F.col("turn"), F.lit(turns_per_part))
    )
    is_chosen = F.col("is_chosen")
    turn = F.struct("turn", "role", "text")
    parts_df = turns_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.when(is_chosen, turn))).alias("chosen"),
        F.sort_array(F.collect_set(F.when(~is_chosen, turn))).alias("rejected"),
    )
    # Both uses of `parts_df` share one shuffle. Key each chat's divergence point by part so that
    # the join does not reshuffle the texts.
    divergence_df = parts_df.groupBy("conv_id").agg(
        F.min(_first_divergent_turn()).alias("fork")
    )
    divergence_df = attach(
        turns_df.select("conv_id", "part").distinct(), divergence_df, "conv_id"
    )

    def is_shared(turn: Column) -> Column:
        return F.coalesce(turn.turn < F.col("fork"), F.lit(True))

    split_df = attach(parts_df, divergence_df, ["conv_id", "part"], "left").withColumns(
        {"prompt": F.filter("chosen", is_shared)}
        | {
            side: F.filter(side, lambda turn: ~is_shared(turn))
            for side in ("chosen", "rejected")
        }
    )
    return split_df.select(
        "conv_id",
        "part",
        F.col("fork").isNotNull().alias("has_preference"),
        F.size("prompt").cast("bigint").alias("prompt_turns"),
        *(
            F.array_join(F.transform(side, template.render), "").alias(side)
            for side in ("prompt", "chosen", "rejected")
        ),
        *(
            _mask(F.col(side), template).alias(f"{side}_mask")
            for side in ("chosen", "rejected")
        ),
    )


def _normalize_turns(chats_df: DataFrame, is_chosen: bool) -> DataFrame:
    return chats_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(is_chosen).alias("is_chosen"),
    )


def _first_divergent_turn() -> Column:
    """Return the lowest turn number at which a part's sorted sides differ, or null if equal."""

    def turn_if_different(left: Column, right: Column) -> Column:
        return F.when(~left.eqNullSafe(right), F.least(left.turn, right.turn))

    return F.array_min(F.zip_with("chosen", "rejected", turn_if_different))


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Return the rendered (`start`, `end`) span of each `trained_role` text and its end marker."""

    def rendered_length(turn: Column) -> Column:
        return F.length(template.render(turn))

    def loss_span(turn: Column, end: Column) -> Column:
        start = end - rendered_length(turn) + F.length(template.header(turn.role))
        span = F.struct(
            start.alias("start"), (end - len(template.after_turn)).alias("end")
        )
        return F.when(turn.role == template.trained_role, span)

    return F.array_compact(
        F.zip_with(turns, prefix_scan(F.transform(turns, rendered_length)), loss_span)
    )
