"""Format chats into training text with a per-segment loss mask.

A template declares, for every role, the marks around its text, whether the
text is trained on, and which role may follow which.  The roles drive a
finite-state machine whose state is the role of the last turn: each turn is
checked against the transitions allowed from that state and emits its
segments.  Marks that occur inside a text are escaped reversibly, so the
formatted string can be read back without loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import with_value


@dataclass(frozen=True)
class RoleForm:
    """How one role is written: text between two marks; ``close`` must be unique to the role."""

    open: str
    close: str
    trained: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Forms by role, and the roles that may follow each state (``""`` is the start).

    A role without a form is written with ``other``, and its name goes first,
    up to a line feed.
    """

    forms: dict[str, RoleForm]
    other: RoleForm
    follows: dict[str, tuple[str, ...]]
    finals: tuple[str, ...]
    reserved: tuple[str, ...] = field(default=("<s>",))

    def marks(self) -> list[str]:
        """Every control string that a text must not contain unescaped, longest first."""
        parts = {m.strip() for f in (*self.forms.values(), self.other) for m in (f.open, f.close)} | set(self.reserved)
        return sorted(parts - {""}, key=lambda m: (-len(m), m))


INSTRUCTION_TEMPLATE = ChatTemplate(
    forms={
        "system": RoleForm("<<SYS>>\n", "\n<</SYS>>"),
        "user": RoleForm("[INST] ", " [/INST]"),
        "assistant": RoleForm(" ", "</s>", trained=True),
    },
    other=RoleForm("[ROLE]", "[/ROLE]"),
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    finals=("assistant",),
)


def escape_marks(text: Column, template: ChatTemplate) -> Column:
    """Replace each mark in ``text`` by a backslash and a letter; a backslash becomes ``\\-``."""
    out = F.replace(text, F.lit("\\"), F.lit("\\-"))
    for i, mark in enumerate(template.marks()):
        out = F.replace(out, F.lit(mark), F.lit("\\" + chr(ord("a") + i)))
    return out


def unescape_marks(text: Column, template: ChatTemplate) -> Column:
    """The inverse of :func:`escape_marks`."""
    out = text
    for i, mark in enumerate(template.marks()):
        out = F.replace(out, F.lit("\\" + chr(ord("a") + i)), F.lit(mark))
    return F.replace(out, F.lit("\\-"), F.lit("\\"))


def _literal(mark: str) -> str:
    return "\\Q" + mark + "\\E"


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: its segments, the formatted text and the verdict on turn order.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read.
    Output: ``conv_id``, ``segments`` (array of ``text, trained``), ``formatted``
    (the segments joined) and ``first_bad_turn`` (0-based position of the first
    turn that the template does not allow there, the number of turns if the
    chat ends too early, null if the order is valid).

    Turns are ordered by ``turn``, then role, then text, nulls first; repeated
    rows stay.  A null text is empty, a null role is the role ``""``.  Rows
    with a null ``conv_id`` form one chat.
    """
    rows = turns.select(
        F.col("conv_id"),
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ).alias("t"),
    )
    # A chat is one training example and one output string, so its turns meet in one row.
    chats = rows.groupBy("conv_id").agg(F.collect_list("t").alias("_turns"))
    chats = with_value(chats, "_turns_in_order", F.sort_array("_turns")).drop("_turns")

    def form(role: Column, pick) -> Column:
        out = F.lit(pick(template.other))
        for name, f in template.forms.items():
            out = F.when(role == name, F.lit(pick(f))).otherwise(out)
        return out

    known = list(template.forms)

    def segments(t: Column) -> Column:
        role = t["role"]
        named = F.when(role.isin(known), F.lit("")).otherwise(
            F.concat(F.replace(escape_marks(role, template), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
        )
        return F.array(
            F.struct(F.concat(form(role, lambda f: f.open), named).alias("text"), F.lit(False).alias("trained")),
            F.struct(escape_marks(t["text"], template).alias("text"), form(role, lambda f: f.trained).alias("trained")),
            F.struct(form(role, lambda f: f.close).alias("text"), F.lit(False).alias("trained")),
        )

    allowed = [f"{a}\n{b}" for a, after in template.follows.items() for b in after]

    def step(state: Column, t: Column) -> Column:
        legal = F.concat(state["role"], F.lit("\n"), t["role"]).isin(allowed)
        bad = F.when(state["bad"].isNotNull() | legal, state["bad"]).otherwise(state["seen"])
        return F.struct(t["role"].alias("role"), (state["seen"] + 1).alias("seen"), bad.alias("bad"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("bad"))
    verdict = F.aggregate(
        "_turns_in_order",
        start,
        step,
        lambda s: F.when(s["bad"].isNull() & ~s["role"].isin(list(template.finals)), s["seen"]).otherwise(s["bad"]),
    )
    chats = with_value(chats, "segments", F.flatten(F.transform("_turns_in_order", segments)))
    return chats.select(
        "conv_id",
        "segments",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        verdict.alias("first_bad_turn"),
    )


def read_chats(formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Add ``turns`` (array of ``role, text, trained``) read back from column ``formatted``."""
    forms = {**template.forms, None: template.other}
    closes = "|".join(_literal(f.close) for f in forms.values())
    pieces = F.filter(F.split("formatted", f"(?<={closes})"), lambda p: F.length(p) > 0)

    def turn(piece: Column) -> Column:
        def inner(f: RoleForm) -> Column:
            return F.substring(piece, F.lit(len(f.open) + 1), F.length(piece) - (len(f.open) + len(f.close)))

        body = inner(template.other)
        name = unescape_marks(F.replace(F.substring_index(body, "\n", 1), F.lit("\\n"), F.lit("\n")), template)
        text = F.substring(body, F.length(F.substring_index(body, "\n", 1)) + 2, F.length(body))
        role, trained = name, F.lit(template.other.trained)
        for r, f in template.forms.items():
            mine = piece.endswith(f.close)
            role = F.when(mine, F.lit(r)).otherwise(role)
            text = F.when(mine, inner(f)).otherwise(text)
            trained = F.when(mine, F.lit(f.trained)).otherwise(trained)
        return F.struct(role.alias("role"), unescape_marks(text, template).alias("text"), trained.alias("trained"))

    return with_value(formatted, "turns", F.transform(pieces, turn))


def chat_digests(formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Digests of every chat, computed from what the formatted text says when read back.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_sha256`` and ``loss_chars`` cover the trained texts in order.
    """
    chats = read_chats(formatted, template)
    chats = with_value(
        chats, "_loss", F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.col("first_bad_turn").isNull().alias("valid_order"),
        "first_bad_turn",
    )
