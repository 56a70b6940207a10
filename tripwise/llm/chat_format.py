"""Turn conversations into training text with a declarative template.

A finite-state machine over the roles checks the order of the turns. The output is a list of text
segments, each with a flag that says whether it counts in the training loss; joined, they are the
formatted conversation. Control strings inside the texts are escaped, so a text can neither
forge a turn nor be changed by formatting: :func:`read_back` returns exactly what went in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are trained on, and which order of roles is valid."""

    open_turn: str = "<|im_start|>"
    close_turn: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    # From each state, the roles that may follow; a role's turn leads to the state of its name.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    final_states: tuple[str, ...] = ("user", "assistant")
    # Strings that chat models read as control tokens; none survives inside a text.
    control_strings: tuple[str, ...] = (
        "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    )


CHAT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double the escape character, then put one into every control string."""
    out = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for control in template.control_strings:
        out = F.replace(out, F.lit(control), F.lit(control[0] + ESCAPE + control[1:]))
    return out


def escape_role(role: Column, template: ChatTemplate) -> Column:
    """:func:`escape`, with line feeds escaped too, as one ends the role."""
    return F.replace(escape(role, template), F.lit("\n"), F.lit(ESCAPE + "\n"))


def unescape(text: Column) -> Column:
    """The text before :func:`escape`: of each escape and the character after it, the latter."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id, turn, role, text``).

    Columns: ``conv_id, n_turns, valid`` (the roles follow the template's order), ``segments`` (array of
    ``text`` and ``loss``) and ``formatted``. Invalid conversations are formatted too. Null texts and
    roles count as empty; turns with the same number are ordered by role, then text, null numbers
    first; rows with a null ``conv_id`` form one conversation. An empty table gives an empty result.
    """
    role = F.coalesce("role", F.lit(""))
    ordered = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("item")
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("turns"))
    allowed = F.array(*[F.lit(f"{state}\n{to}") for state, roles in template.order.items() for to in roles])
    final = F.aggregate(
        "turns", F.lit("start"),
        lambda state, t: F.when(F.array_contains(allowed, F.concat(state, F.lit("\n"), t["role"])), t["role"])
        .otherwise("invalid"),
    )
    plain = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.open_turn), escape_role(t["role"], template), F.lit("\n")).alias("text"),
                 plain.alias("loss")),
        F.struct(escape(t["text"], template).alias("text"), t["role"].isin(*template.trained_roles).alias("loss")),
        F.struct(F.lit(template.close_turn).alias("text"), plain.alias("loss")),
    )))
    return (
        ordered.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       final.isin(*template.final_states).alias("valid"), segments.alias("segments"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def read_back(formatted: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, "\\Q" + template.open_turn + "\\E")
    # The role goes up to the first line feed that is not escaped.
    said = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda p: F.struct(
        p.alias("piece"), F.regexp_extract(p, r"(?s)^(?:[^\\\n]++|\\.)*+", 0).alias("role")))
    return F.transform(said, lambda s: F.struct(
        unescape(s["role"]).alias("role"),
        unescape(F.substring(
            s["piece"], F.length(s["role"]) + 2,
            F.length(s["piece"]) - F.length(s["role"]) - 1 - len(template.close_turn))).alias("text"),
    ))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def formatting_digests(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from the formatted output.

    They let a data release be compared with its source without shipping the texts.
    """
    done = format_conversations(turns, template)
    said = F.array_join(F.transform(
        read_back(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("trained", trained_text(F.col("segments"))).select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid",
    )
