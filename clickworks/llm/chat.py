"""Formats conversations as marked-up training text with a loss mask.

A template says which role may follow which, how a turn is marked, and whose words are
learned. Turns run through it as through a finite-state machine; the result is a list of
text segments, each with a loss flag, whose concatenation is the training text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Which roles may follow a role; None stands for the start of a conversation.
TURN_ORDER = {
    None: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `start`, the role, `after_role`, the text, `end` and `after_turn`.

    `start` and `end` begin with `<|`, which texts never contain once they are escaped.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    learned: tuple[str, ...] = ("assistant",)
    order: dict = field(default_factory=lambda: dict(TURN_ORDER))


CHATML = ChatTemplate()


def escaped(text: Column) -> Column:
    """Puts a backslash into every `<|`, and one more where backslashes already stand between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    """A role in one line: backslashes and line ends are written as escapes."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescaped_role(role: Column) -> Column:
    parts = F.split(unescaped(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conv_id: n_turns, valid_order, segments and formatted.

    `segments` is an array of (text, loss); `formatted` joins their texts. Turns are
    ordered by `turn` (null first), then role and text, so ties and repeated rows have a
    fixed order and each is kept. Null roles and texts count as empty. `valid_order` is
    whether the template's order allows every turn; other conversations are formatted all
    the same, so that callers can filter or repair them. A null conv_id is a conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    allowed = F.array(*[F.lit(f"{a or ''}>{b}") for a, follow in template.order.items() for b in follow])
    state = F.aggregate(
        "turns",
        F.struct(F.lit("").alias("last"), F.lit(True).alias("valid")),
        lambda s, t: F.struct(
            t["role"].alias("last"),
            (s["valid"] & F.array_contains(allowed, F.concat(s["last"], F.lit(">"), t["role"]))).alias("valid"),
        ),
    )

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.start), _escaped_role(t["role"]), F.lit(template.after_role)), False),
                segment(escaped(t["text"]), t["role"].isin(*template.learned)),
                segment(F.lit(template.end + template.after_turn), False),
            ),
        )
    )
    return grouped.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), state["valid"].alias("valid_order"), segments.alias("segments")
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parsed_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The array of (role, text) that a formatted text was made from."""
    pieces = F.split(formatted, r"\Q" + template.start + r"\E", -1)
    tail = len(template.end + template.after_turn)

    def turn(piece: Column) -> Column:
        head = F.instr(piece, template.after_role)
        text = F.substr(piece, head + len(template.after_role), F.length(piece) - head - len(template.after_role) + 1 - tail)
        return F.struct(_unescaped_role(F.substr(piece, F.lit(1), head - 1)).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
