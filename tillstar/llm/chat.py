"""Formatting conversations with a finite-state machine over roles.

The machine's state is the role that spoke last, or null at the start. Each turn is checked against
the moves that the template allows from that state, emits its segments, and moves the machine on,
even after an error. So every conversation is formatted, and the caller decides about invalid ones.

A conversation is gathered into one row only up to `max_turns` turns. A longer one is ranked by a
range sort and comes out in pieces, each of which starts in the state that the one before ends in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.chat_template import INSTRUCT, ChatTemplate
from tillstar.llm.tables import broadcast_if_small, store
from tillstar.llm.text import null_to_empty
from tillstar.operators.ranking import ordinal_rank


def _chunk_conversations(conversations: DataFrame, max_turns: int) -> DataFrame:
    """Return each `piece` with its sorted `turns`, its first `state` and whether it `is_last`."""
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turns = conversations.select("conv_id", turn.alias("turn"))
    lengths = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = store(
        lengths.filter(F.col("count") > max_turns).select("long_id"), "long-chats"
    )

    def whole(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*", "0L AS piece", "string(NULL) AS state", "true AS is_last"
        )

    if long_ids.isEmpty():
        placed = whole(turns)
    else:
        long_ids = broadcast_if_small(long_ids)
        is_long = F.expr("conv_id <=> long_id")
        ranked = ordinal_rank(
            turns.join(long_ids, is_long, "left_semi"), ["turn"], ["conv_id"]
        )
        own = ranked.selectExpr(
            "conv_id",
            "turn",
            f"(rank - 1) div {max_turns} AS piece",
            "rank = group_size AS is_last",
        )
        handed_on = ranked.filter(
            f"rank % {max_turns} = 0 AND rank < group_size"
        ).selectExpr("conv_id", f"rank div {max_turns} AS piece", "turn.role AS state")
        placed = (
            whole(turns.join(long_ids, is_long, "left_anti"))
            .unionByName(own, allowMissingColumns=True)
            .unionByName(handed_on, allowMissingColumns=True)
        )
    return placed.groupBy("conv_id", "piece").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.max("state").alias("state"),
        F.max("is_last").alias("is_last"),
    )


def _first_validation_error(template: ChatTemplate) -> Column:
    """Run the machine over the roles of a piece."""

    def step(machine: Column, role: Column) -> Column:
        may_start = F.coalesce(template.setting(role, "may_start"), F.lit(False))
        may_follow = F.array_contains(
            template.setting(machine.state, "followed_by"), role
        )
        error = (
            F.when(
                machine.state.isNull() & ~may_start,
                F.format_string("starts with '%s'", role),
            )
            .when(machine.state.isNull() | may_follow, None)
            .otherwise(F.format_string("'%s' follows '%s'", role, machine.state))
        )
        return F.struct(
            role.alias("state"), F.coalesce(machine.error, error).alias("error")
        )

    def finish(machine: Column) -> Column:
        may_end = F.coalesce(template.setting(machine.state, "may_end"), F.lit(False))
        ends_early = F.col("is_last") & ~may_end
        return F.coalesce(
            machine.error,
            F.when(ends_early, F.format_string("ends with '%s'", machine.state)),
        )

    return F.aggregate(
        "turns.role", F.expr("struct(state, string(NULL) AS error)"), step, finish
    )


def _build_segments(template: ChatTemplate) -> Column:
    before_role, after_role, closing = map(F.lit, template.other_markers)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(
            text.alias("text"), F.coalesce(loss, F.lit(False)).alias("loss")
        )

    def emit(turn: Column) -> Column:
        def declared(name: str) -> Column:
            return template.setting(turn.role, name)

        spelled = F.concat(before_role, template.escape(turn.role), after_role)
        return F.array(
            segment(F.coalesce(declared("opening"), spelled), F.lit(False)),
            segment(template.escape(turn.text), declared("text_loss")),
            segment(F.coalesce(declared("closing"), closing), declared("closing_loss")),
        )

    turns = F.flatten(F.transform("turns", emit))
    begin = segment(F.lit(template.begin), F.lit(False))
    return F.concat(F.array_repeat(begin, (F.col("piece") == 0).cast("int")), turns)


_LOSS_SPANS = """aggregate(
    segments,
    named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),
    (seen, segment) -> named_struct(
        'at', seen.at + length(segment.text),
        'spans', if(
            segment.loss,
            array_append(seen.spans, struct(seen.at AS start, length(segment.text) AS length)),
            seen.spans)),
    seen -> seen.spans)"""


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT,
    *,
    max_turns: int = 1024,
) -> DataFrame:
    """Turn rows of `conv_id`, `turn`, `role` and `text` into training texts with loss masks.

    Returns a row for each `piece` of a conversation, from 0, and whether it `is_last`; most have
    one. It holds the `segments`, each a `text` and a `loss` flag, their concatenation `formatted`,
    the `loss_spans` of that in code points from 0, and the first `error` in the order of roles.

    A null text or role is empty, and texts of any length are kept whole. Rows without a turn
    number come last. Rows that tie on it are all kept, ordered by role and text. Rows without an id
    are one conversation. An empty table gives no rows. Built-in functions do all of the work.
    """
    return (
        _chunk_conversations(conversations, max_turns)
        .select(
            "conv_id",
            "piece",
            "is_last",
            _first_validation_error(template).alias("error"),
            _build_segments(template).alias("segments"),
        )
        .withColumn("formatted", F.array_join("segments.text", ""))
        .withColumn("loss_spans", F.expr(_LOSS_SPANS))
    )


def loss_text(template: ChatTemplate = INSTRUCT) -> Column:
    """Return all that lies under the `loss_spans` of a `formatted` text, unescaped."""

    def under(span: Column) -> Column:
        return template.unescape(F.substring("formatted", span.start + 1, span.length))

    return F.array_join(F.transform("loss_spans", under), "")
