"""Chat turns rendered as marked-up training text.

A template states, as plain data, how a turn is marked, which roles may follow
each other and which roles' text is trained on. Turns become text segments,
each with a flag that says whether a loss is taken on it. Marker strings inside
a text are broken up reversibly, so the rendered text can always be read back.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `open` role `head_end` text `close`.

    `transitions` maps (state, role) to the next state of a machine that
    begins in "start"; a pair that is not listed rejects the conversation.
    `accepting` are the states a whole conversation may end in.
    """

    open: str = "<turn "
    head_end: str = "\n"
    close: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    accepting: tuple[str, ...] = ("answered",)
    transitions: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            (START, "system"): "instructed",
            (START, "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )

    def __post_init__(self):
        markers = (self.open, self.close)
        for marker in markers:
            if len(marker) < 2 or "\\" in marker or any(marker[0] in m[1:] for m in markers):
                raise ValueError(f"marker {marker!r} can't be told apart from text")
        if len(self.head_end) != 1 or self.head_end in "\\s.n":
            raise ValueError("head_end must be one character that escapes don't use")


def escape(text: Column, template: ChatTemplate) -> Column:
    """Text in which neither marker occurs: a backslash becomes `\\s`, and `\\.`
    goes between the first and second character of each marker string."""
    starts = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in (template.open, template.close))
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\s")), starts, "$0\\\\.")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\."), F.lit("")), F.lit("\\s"), F.lit("\\"))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conv_id: n_turns, valid, first_bad_turn, segments.

    turns: columns conv_id, turn, role, text; others are ignored. Every row is
    a turn, repeated rows too; rows are ordered by turn, then role, then text,
    nulls first. A null role or text counts as empty, and rows without conv_id
    form one conversation. An invalid order of roles is reported (valid false,
    first_bad_turn counted from 0, or n_turns when only the end is missing) and
    the conversation is formatted all the same. No rows give no rows.
    segments is a list of (text, loss), to be joined without separator.
    """
    template = template or ChatTemplate()
    next_state = F.create_map(
        *[F.lit(x) for (state, role), to in template.transitions.items() for x in (f"{state}\n{role}", to)]
    )
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    # The machine keeps its state and how many turns it has accepted. A rejection
    # leads to the empty state, which nothing leaves.
    def step(at: Column, t: Column) -> Column:
        to = F.coalesce(F.try_element_at(next_state, F.concat(at["state"], F.lit("\n"), t["role"])), F.lit(""))
        return F.struct(to.alias("state"), (at["good"] + (to != "").cast("int")).alias("good"))

    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("good"))
    ended = F.aggregate("turns", begin, step)

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    def render(t: Column) -> Column:
        role = F.replace(escape(t["role"], template), F.lit(template.head_end), F.lit("\\n"))
        return F.array(
            segment(F.concat(F.lit(template.open), role, F.lit(template.head_end)), False),
            segment(escape(t["text"], template), t["role"].isin(*template.loss_roles)),
            segment(F.lit(template.close), False),
        )

    accepted = F.col("ended.state").isin(*template.accepting)
    return grouped.withColumn("ended", ended).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        accepted.alias("valid"),
        F.when(~accepted, F.col("ended.good")).cast("long").alias("first_bad_turn"),
        F.flatten(F.transform("turns", render)).alias("segments"),
    )


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The (role, text) pairs that a rendered text was made of."""
    template = template or ChatTemplate()
    parts = F.split(formatted, re.escape(template.close), -1)

    def parse(part: Column) -> Column:
        head_end = F.locate(template.head_end, part)
        role = F.substring(part, F.lit(len(template.open) + 1), head_end - len(template.open) - 1)
        return F.struct(
            unescape(F.replace(role, F.lit("\\n"), F.lit(template.head_end))).alias("role"),
            unescape(F.substring(part, head_end + 1, F.length(part))).alias("text"),
        )

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), parse)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Formats turns, reads the result back and digests what was read, so that
    two runs or two templates can be compared without moving the texts."""
    template = template or ChatTemplate()
    formatted = format_conversations(turns, template).withColumn("formatted", F.array_join("segments.text", ""))
    read = formatted.withColumn("read", read_turns(F.col("formatted"), template)).withColumn(
        "loss_text", unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], ""))
    )
    said = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "first_bad_turn",
    )
