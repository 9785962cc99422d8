"""Reconstruct conversations from an event log and render them for training, using only Spark SQL.

An event has ``conv_id``, ``turn``, ``message_id`` (which orders messages within a turn),
``seq`` (its sequence number in the log), ``kind``, ``role`` and ``text``. The event kinds are:

- ``message``: starts a message with the given text.
- ``delta``: appends streamed text.
- ``edit``: replaces the text.
- ``regenerate``: discards the current response and starts a new one with the given text.
- ``delete``: removes the message until a later ``message``, ``edit`` or ``regenerate`` event restores it.

Other event kinds, such as ratings, are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_MESSAGE_KEYS = ("conv_id", "part", "turn", "message_id")


def resolve_messages(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay events into final messages: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    The log is shuffled once, by conversation and ``part`` (a bucket of ``turns_per_part`` consecutive turns), so
    long conversations are distributed across tasks. Duplicate events are dropped. Events are applied in ``seq``
    order, nulls first, with ties broken by kind and text. Null text is treated as empty. The role is the
    last non-null value, or an empty string if there is none. Empty input returns no rows.
    """
    event = F.struct(
        "seq",
        "kind",
        F.coalesce("text", F.lit("")).alias("text"),
        F.expr("string(role) AS role"),
    )
    part = F.floor(F.col("turn") / turns_per_part)
    message_logs = (
        events.filter(F.col("conv_id").isNotNull() & F.col("kind").isin(*EVENT_KINDS))
        .select(
            "conv_id", part.alias("part"), "turn", "message_id", event.alias("event")
        )
        .repartition("conv_id", "part")
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.sort_array(F.collect_set("event")).alias("log"))
    )
    # Accumulate the index where the current text starts, not the text itself, to stay linear in the number of deltas.
    state_expr = """aggregate(
        sequence(1, size(log)),
        named_struct('role', '', 'since', 1, 'live', true),
        (state, i) -> named_struct(
            'role', coalesce(log[i - 1].role, state.role),
            'since', IF(log[i - 1].kind = 'delta', state.since, i),
            'live', IF(log[i - 1].kind = 'delta', state.live, log[i - 1].kind != 'delete')))"""
    return (
        message_logs.selectExpr("*", f"inline(array({state_expr}))")
        .filter("live")
        .selectExpr(
            *_MESSAGE_KEYS,
            "role",
            "array_join(slice(log.text, since, size(log)), '') AS text",
        )
    )


def render_parts(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
) -> DataFrame:
    """Render each conversation part as a row of ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    A turn consists of the start marker, the role, a newline, the escaped text, the end marker and a newline.
    Spans are zero-based, end-exclusive code point offsets. They cover the texts of ``trained_roles``, plus
    their end markers if ``train_on_end`` is set. Messages with a null turn form the last part.
    """
    role = F.replace(
        F.replace("role", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    escaped = messages.select(
        *_MESSAGE_KEYS,
        F.col("role").isin(*trained_roles).alias("trained"),
        F.concat(F.lit(TURN_START), escape(role), F.lit("\n")).alias("header"),
        escape(F.col("text")).alias("body"),
    )
    start = F.length("header").cast("long")
    span = F.struct(
        start.alias("start"),
        (start + F.length("body") + len(TURN_END) * train_on_end).alias("end"),
    )
    turns = escaped.select(
        *_MESSAGE_KEYS,
        F.concat("header", "body", F.lit(TURN_END + "\n")).alias("formatted"),
        F.array_repeat(span, F.col("trained").cast("int")).alias("loss_spans"),
    )
    return _concatenate(turns, ["conv_id", "part"], ["turn", "message_id"])


def format_conversations(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Return ``conv_id``, ``formatted`` and ``loss_spans`` for each conversation with at least one remaining message.

    The final aggregation only combines rendered parts, but still needs many times a conversation's size in a single
    task's heap. For conversations larger than a few tens of megabytes, use :func:`render_parts` instead.
    """
    parts = render_parts(
        resolve_messages(events, turns_per_part), trained_roles, train_on_end
    )
    return _concatenate(parts, ["conv_id"], ["part"])


def escape(text: Column) -> Column:
    """Insert an extra backslash between each ``<`` and ``|`` so that the text cannot contain a control token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation back into the exact original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(
            turn,
            F.length(role) + 2,
            F.length(turn) - F.length(role) - len(TURN_END) - 2,
        )
        role = F.replace(
            F.replace(unescape(role), F.lit("%0A"), F.lit("\n")),
            F.lit("%25"),
            F.lit("%"),
        )
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask.

    The text is encoded once as fixed-width UTF-32, since indexing into UTF-8 would rescan it for every span.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        # Include the preceding newline so that a leading U+FEFF is not mistaken for a byte order mark.
        text = F.decode(
            F.substring(utf32, 4 * span.start - 3, 4 * (span.end - span.start + 1)),
            "UTF-32",
        )
        return unescape(F.substr(text, F.lit(2)))

    utf32_array = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(
        utf32_array,
        lambda utf32: F.transform(loss_spans, lambda span: extract_span(utf32, span)),
    )[0]


def _concatenate(
    segments: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Concatenate each group's ``formatted`` texts in order and shift their ``loss_spans`` to match."""
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifted_spans = "transform(loss_spans, span -> named_struct('start', span.start + shift, 'end', span.end + shift))"
    return (
        segments.select(
            "*",
            F.row_number().over(window).alias("place"),
            (
                F.sum(F.length("formatted")).over(running_window)
                - F.length("formatted")
            ).alias("shift"),
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(place, formatted, {shifted_spans} AS spans))) AS pieces"
            )
        )
        .selectExpr(
            *keys,
            "array_join(pieces.formatted, '') AS formatted",
            "flatten(pieces.spans) AS loss_spans",
        )
    )
