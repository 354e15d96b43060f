"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trainable.  Turns that follow the last assistant
turn (or a conversation without one) form a last example with nothing to train,
so no turn is lost.

Each turn is written as ``<|turn|>role<|text|>text<|end|>`` and a new line.  A
``<|`` inside a role or text gets a backslash between its two characters, and
one that already has backslashes there gets one more, so control strings in the
data stay text and can be restored exactly.

Only DataFrame functions run here.  A conversation is gathered in one row: its
examples contain it whole, so its size bounds a row in any case.

Defined results: null roles and texts count as empty; turns are ordered by
``turn`` (null first), ties by role and text; repeated rows are kept as repeated
turns; null conversation ids form one conversation; an empty table gives none.
Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Text in which no control string can occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training examples of ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, example`` (from 0), ``n_turns`` (in the example),
    ``text`` and the trainable part of it as code points ``loss_start`` and
    ``loss_end`` (equal where there is nothing to train).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
    written = gathered.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(END))).alias("written"),
        F.filter(
            F.transform("turns", lambda t, i: F.struct(
                (i + 1).alias("n_turns"),
                F.length(head(t)).alias("head"),
                (t["role"] == "assistant").alias("trains"))),
            lambda e: e["trains"] | (e["n_turns"] == F.size("turns"))).alias("ends"))
    examples = written.select("conv_id", "written", F.posexplode("ends").alias("example", "end")).select(
        "conv_id", "example", F.col("end.n_turns").alias("n_turns"), "end",
        F.array_join(F.slice("written", 1, F.col("end.n_turns") - 1), "").alias("context"),
        F.element_at("written", F.col("end.n_turns")).alias("last"))
    start = F.length("context") + F.col("end.head")
    stop = F.length("context") + F.length("last") - len(END)
    return examples.select(
        "conv_id", "example", "n_turns", F.concat("context", "last").alias("text"),
        start.alias("loss_start"), F.when(F.col("end.trains"), stop).otherwise(start).alias("loss_end"))


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    turn = lambda part: F.split(F.substring(part, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2)
    parts = F.split(text, r"<\|end\|>\n")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(unescape(turn(p)[0]).alias("role"), unescape(turn(p)[1]).alias("text")))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and fingerprint what the examples say.

    The turns are read back from each conversation's last example, the trained
    text from the loss span of every example.
    """
    examples = format_conversations(turns)
    trained = unescape(F.substring(
        F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.groupBy("conv_id").agg(
        parse_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("example", trained.alias("trained")))),
            lambda e: e["trained"]), "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"))
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")
