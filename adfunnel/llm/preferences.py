"""Format preference pairs as a shared prompt and two completions with loss masks.

Uses only column expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.spans import prefix_scan
from adfunnel.operators.ordering import with_group_rank
from adfunnel.operators.skew import null_safe_join
from adfunnel.sources.scratch import materialize

SIDES = ("chosen", "rejected")
MESSAGE_KEY = ["conv_id", "side", "turn", "digest"]
MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as opening, role, after_role, text, closing, separator (ChatML).

    The loss mask covers the text and closing token of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        return F.array_join(F.transform(turns, self._render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans of the rendered text, in code points with exclusive ends."""

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.separator)
            start = end - len(self.closing) - F.length(turn["text"])
            is_trained_role = turn["role"].isin(*self.trained_roles)
            return F.when(
                is_trained_role, F.struct(start.alias("start"), end.alias("end"))
            )

        end_offsets = prefix_scan(
            F.transform(turns, lambda turn: F.length(self._render_turn(turn)))
        )
        return F.array_compact(F.zip_with(turns, end_offsets, build_span))

    def _render_turn(self, turn: Column) -> Column:
        header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))
        return F.concat(header, turn["text"], F.lit(self.closing + self.separator))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render pairs of conversations, given as rows of ``conv_id``, ``turn``, ``role``, ``text``.

    The longest common prefix of turns, compared by role and text, becomes ``prompt``; the remaining
    turns become ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask`` hold the spans
    to train on. They are computed from lengths, so special tokens inside a text can't shift them.
    ``n_prompt_turns``, ``n_chosen_turns`` and ``n_rejected_turns`` identify pairs with no training
    signal: identical conversations have two empty completions, and a pair missing a side has one.

    Each pair is one row with ``piece`` 0. A pair longer than ``turns_per_row`` turns overflows into
    further chunks. Their texts concatenate to the full text, and mask offsets are relative to each
    chunk.

    Duplicate rows are dropped. Different messages with the same turn number are all kept, ordered
    by hash, and null turn numbers sort last. A null role becomes "unknown" and a null text becomes
    empty. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    messages = _prepare_messages(chosen, "chosen").unionByName(
        _prepare_messages(rejected, "rejected")
    )
    chunked = messages.join(
        _assign_overflow_chunks(messages, turns_per_row), MESSAGE_KEY, "left"
    )
    message = F.struct("turn", "digest", "role", "text")
    pairs = chunked.groupBy(
        "conv_id", F.coalesce("piece", F.lit(0)).alias("piece")
    ).agg(
        F.bool_or("after_fork").alias("after_fork"),
        *[
            F.sort_array(F.collect_set(F.when(F.col("side") == x, message))).alias(x)
            for x in SIDES
        ],
    )

    turns_match = F.zip_with(
        *SIDES, lambda a, b: _turn_content(a).eqNullSafe(_turn_content(b))
    )
    prefix_length = (
        F.array_position(F.array_append(turns_match, False), False).cast("int") - 1
    )
    with_prefix_length = pairs.withColumn(
        "n", F.when(F.col("after_fork"), 0).otherwise(prefix_length)
    )
    split_pairs = with_prefix_length.select(
        "conv_id",
        "piece",
        F.slice("chosen", 1, "n").alias("prompt"),
        *[F.slice(side, F.col("n") + 1, F.size(side)).alias(side) for side in SIDES],
    )
    return split_pairs.select(
        "conv_id",
        "piece",
        *[template.render(F.col(part)).alias(part) for part in ("prompt", *SIDES)],
        *[template.mask(F.col(side)).alias(f"{side}_mask") for side in SIDES],
        *[F.size(part).alias(f"n_{part}_turns") for part in ("prompt", *SIDES)],
    )


def _turn_content(turn: Column) -> Column:
    return F.array(turn["role"], turn["text"])


def _prepare_messages(turns: DataFrame, side: str) -> DataFrame:
    messages = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.lit(side).alias("side"),
        F.coalesce("turn", F.lit(MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return messages.withColumn("digest", F.xxhash64("role", "text"))


def _assign_overflow_chunks(messages: DataFrame, turns_per_row: int) -> DataFrame:
    """Assign a chunk index (``piece``) to messages that overflow the first chunk.

    ``after_fork`` is true if the two sides diverged before that chunk. Only message keys are
    sorted, and only for long conversations; usually there are none.
    """
    long_pairs = (
        messages.groupBy("conv_id").count().filter(F.col("count") > turns_per_row)
    )
    keys = null_safe_join(
        messages.select(MESSAGE_KEY), long_pairs, ["conv_id"], "semi"
    ).distinct()
    ranked = with_group_rank(keys, ["conv_id", "side"], ["turn", "digest"])
    unmatched = ranked.groupBy("conv_id", "rank", "digest").count().filter("count = 1")
    divergence_points = unmatched.groupBy("conv_id").agg(F.min("rank").alias("fork"))
    overflow = null_safe_join(
        ranked.filter(F.col("rank") >= turns_per_row),
        divergence_points,
        ["conv_id"],
        "left",
    )
    chunk_index = F.floor(F.col("rank") / turns_per_row)
    has_diverged = (F.col("fork") < chunk_index * turns_per_row).alias("after_fork")
    return materialize(
        overflow.select(*MESSAGE_KEY, chunk_index.alias("piece"), has_diverged),
        "pieces",
    )
