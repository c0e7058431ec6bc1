"""Format conversations as training text, and read them back from it.

A conversation becomes one text. Adjacent turns of one role share a message:

    <|start|>user<|text|>Hello.<|end|>
    <|start|>assistant<|text|>Hi!<|turn|>How are you?<|end|>

Inside roles and texts a backslash is doubled and ``<|`` is written ``<\\|``, so what
looks like a mark in a text can't be taken for one, and every turn can be read
back exactly. Everything here is made of Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conform.llm.arrays import bind, cut, pieces, running_totals

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans): one text for each conversation, its turns in order.

    ``loss_spans`` are the places in ``formatted``, in code points with exclusive ends, that hold
    texts of ``trained_role``: what a model is to learn. Turns are ordered by ``turn``, nulls
    first, and equal ones by role and text; repeated rows are turns of their own. A null role or
    text counts as empty; rows without a ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def messages(all_turns: Column) -> Column:
        """Turns of one role in a row, as the role and its texts."""
        numbered = F.zip_with(all_turns, F.concat(F.array(F.lit(None)), F.slice(all_turns["role"], F.lit(1), F.size(all_turns) - 1)),
                              lambda t, before: ~t["role"].eqNullSafe(before))
        places = F.sequence(F.lit(1), F.size(all_turns))
        firsts = F.filter(F.zip_with(places, numbered, lambda i, new: F.when(new, i)), lambda i: i.isNotNull())
        ends = lambda f: F.concat(F.slice(f, F.lit(2), F.size(f)), F.array(F.size(all_turns) + 1))
        return bind(firsts, lambda f: F.zip_with(f, ends(f), lambda a, b: F.struct(
            F.element_at(all_turns, a)["role"].alias("role"),
            F.transform(F.slice(all_turns, a, b - a), lambda t: escape(t["text"])).alias("texts"))))

    def parts_of(message: Column) -> Column:
        """The message's text in pieces; those under the loss are marked."""
        learnt = message["role"] == trained_role
        head = F.concat(F.lit(START), escape(message["role"]), F.lit(TEXT))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        inner = F.transform(message["texts"], lambda t, i: F.array(
            piece(F.when(i == 0, head).otherwise(TURN), F.lit(False)), piece(t, learnt)))
        return F.concat(F.flatten(inner), F.array(piece(F.lit(END), F.lit(False))))

    parts = talks.select("conv_id", F.flatten(F.transform(bind(F.col("turns"), messages), parts_of)).alias("parts"))
    sizes = F.transform("parts", lambda p: F.length(p["text"]).cast("bigint"))
    spans = F.zip_with("parts", running_totals(sizes), lambda p, at: F.when(
        p["loss"], F.struct(at.alias("start"), (at + F.length(p["text"])).alias("end"))))
    return parts.select("conv_id", F.array_join("parts.text", "").alias("formatted"),
                        F.filter(spans, lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``array<struct<role, text>>``."""
    messages = F.split(formatted, F.lit(r"\Q" + END + r"\E"), -1)
    messages = F.slice(messages, F.lit(1), F.size(messages) - 1)

    def turns(message: Column) -> Column:
        halves = F.split(F.substring(message, F.lit(len(START) + 1), F.length(message)), F.lit(r"\Q" + TEXT + r"\E"), 2)
        return bind(halves, lambda h: F.transform(F.split(h[1], F.lit(r"\Q" + TURN + r"\E"), -1), lambda t: F.struct(
            unescape(h[0]).alias("role"), unescape(t).alias("text"))))

    return bind(messages, lambda m: F.flatten(F.transform(m, turns)))


def read_learnt(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss, one for each span, without escapes."""
    return bind(pieces(formatted), lambda p: F.transform(loss_spans, lambda s: unescape(cut(p, s["start"], s["end"]))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's size, and digests of its turns and learnt texts as read back from its formatted text."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learnt(F.col("formatted"), F.col("loss_spans")), "").alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
