"""Convert chat event logs to training text with a loss mask, using only built-in Spark expressions.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number ``seq``,
a ``kind``, and a ``role`` and ``text`` where applicable. The event kinds are:

- ``message`` creates a message with its role and initial text,
- ``delta`` appends streamed text,
- ``edit`` and ``regenerate`` overwrite all earlier text, and may be followed by deltas,
- ``delete`` removes the message until a later ``message``, ``edit`` or ``regenerate`` replaces it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import as_columns, text_array
from walletlens.llm.text import sanitize_text

ESCAPE = "\\"
_REPLACING_KINDS = ("message", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text and ``closing``. Loss applies to text from ``loss_roles``.

    Within roles and texts, these three markers and the ``reserved`` markers of other templates are escaped
    with a backslash after their first character, and backslashes are doubled. This prevents content from
    injecting a turn, and removing the escape characters restores the original content.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        markers = self.controls[:3]
        for left, right in ((left, right) for left in markers for right in markers):
            if (
                any(right.startswith(left[offset:]) for offset in range(1, len(left)))
                or left != right
                and left in right
            ):
                raise ValueError(
                    f"The markers {left!r} and {right!r} overlap, so turns could not be told apart."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, content: Column) -> Column:
        control_pattern = "|".join(map(_escape_regex, (*self.controls, ESCAPE)))
        return F.regexp_replace(content, rf"(?s)(?={control_pattern}).", r"$0\\")

    def unescape(self, content: Column) -> Column:
        return F.regexp_replace(content, r"(?s)\\(.)", "$1")

    def turns(self, rendered: Column) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.separator, 1), F.lit(len(self.opening) + 1)
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(rendered, _escape_regex(self.closing)), ""),
            parse_turn,
        )

    def loss_text(self, rendered: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by ``loss_spans``."""
        span_texts = F.transform(
            loss_spans,
            lambda span: F.substr(rendered, span.start + 1, span.stop - span.start),
        )
        return self.unescape(F.concat_ws("", span_texts))


def reconstruct_messages(events_df: DataFrame) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, keyed by ``conv_id``, ``turn`` and ``message_id``.

    Events may arrive out of order and are deduplicated. Partial aggregation keeps only the latest
    replacement before the shuffle, and data is partitioned by message, so neither long conversations nor
    heavily edited messages cause skew. Null text and roles are treated as empty, null keys are grouped like
    any other value, a null ``seq`` sorts first, and unknown event kinds are ignored. Ties on ``seq`` are broken
    by kind (replacements in ``_REPLACING_KINDS`` order, followed by deltas) and then by text.
    """
    normalized_df = events_df.filter(
        F.col("kind").isin("delta", *_REPLACING_KINDS)
    ).select(
        "conv_id",
        "turn",
        "message_id",
        "kind",
        "role",
        sanitize_text("text").alias("text"),
        F.struct("seq").alias("seq"),
    )
    precedence = f"array_position({text_array(_REPLACING_KINDS)}, kind)"
    aggregations = {
        "base": f"max(struct(seq, {precedence}, kind, text)) FILTER (WHERE kind != 'delta')",
        "deltas": "sort_array(collect_set(struct(seq, text)) FILTER (WHERE kind = 'delta'))",
        "speaker": "max(struct(seq, role)) FILTER (WHERE role IS NOT NULL)",
    }
    aggregated_df = normalized_df.groupBy("conv_id", "turn", "message_id").agg(
        *as_columns(aggregations)
    )
    return aggregated_df.filter("base.kind IS DISTINCT FROM 'delete'").selectExpr(
        "conv_id",
        "turn",
        "message_id",
        "coalesce(speaker.role, '') AS role",
        "concat_ws('', base.text, filter(deltas, delta -> base IS NULL OR delta.seq >= base.seq).text) AS text",
    )


def render(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render messages as rows of ``conv_id``, ``part``, formatted ``text`` and ``loss_spans`` (character offsets).

    Conversations are split into one part per ``turns_per_part`` turn numbers to keep rows small.
    Concatenating the parts in order yields the full conversation. Messages are sorted by ``turn``,
    ``message_id``, role and text, with null turns last. Null roles and text are treated as empty.
    """
    header = F.concat(
        F.lit(template.opening),
        template.escape(sanitize_text("role")),
        F.lit(template.separator),
    )
    turns_df = messages_df.select(
        "conv_id",
        F.expr(
            f"coalesce((turn - pmod(turn, {turns_per_part})) div {turns_per_part}, {2**63 - 1}) AS part"
        ),
        F.struct("turn", "message_id").alias("place"),
        F.col("role").isin(*template.loss_roles).alias("trained"),
        F.length(header).alias("header_chars"),
        F.concat(
            header, template.escape(sanitize_text("text")), F.lit(template.closing)
        ).alias("text"),
    )
    window_spec = "PARTITION BY conv_id, part ORDER BY place, text ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    with_offsets_df = turns_df.selectExpr(
        "*", f"int(sum(length(text)) OVER ({window_spec})) AS after"
    )
    span_expr = f"struct(after - length(text) + header_chars AS start, after - {len(template.closing)} AS stop)"
    aggregations = {
        "text": "concat_ws('', sort_array(collect_list(struct(after, text))).text)",
        "loss_spans": f"sort_array(collect_list({span_expr}) FILTER (WHERE trained))",
    }
    return with_offsets_df.groupBy("conv_id", "part").agg(*as_columns(aggregations))


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches the text literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
