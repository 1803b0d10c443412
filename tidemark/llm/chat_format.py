"""Formats conversations for training on one reply at a time.

Every turn is ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts, a
backslash goes into each string that a chat template could take for control
(``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, and those that have
backslashes there already), so reading back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Makes an example of every assistant turn: all turns before it as context, and only that reply under the loss mask.

    conversations: ``conv_id``, ``turn``, ``role``, ``text``, one row per turn;
        other columns are ignored. Turns with equal numbers follow one another
        by role and text, and repeated rows are turns of their own. A null role
        or text is an empty one. Rows without ``conv_id`` form one conversation.

    Returns ``conv_id``, ``last_turn`` (the place of the example's last turn,
    from 0), ``text``, ``loss_start`` and ``loss_end`` (the mask, in characters)
    and ``complete``: whether the example has all turns. Turns after the last
    reply are context of no reply; they come in one more example whose mask is
    empty, so that the output holds every turn.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"]).alias("roles"),
        F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("sizes"),
        F.transform("turns", lambda t: F.concat(F.lit(_TURN), escape(t["role"]), F.lit(_TEXT), escape(t["text"]), F.lit(_END))).alias("parts"),
    )
    places = F.sequence(F.lit(0), F.size("roles") - 1)
    ends = F.filter(places, lambda i: (F.get("roles", i) == "assistant") | (i == F.size("roles") - 1))
    examples = written.select("*", F.explode(ends).alias("last_turn"))
    text = F.array_join(F.slice("parts", 1, F.col("last_turn") + 1), "")
    reply = F.when(F.get("roles", F.col("last_turn")) == "assistant", F.get("sizes", F.col("last_turn"))).otherwise(0)
    sized = examples.select("conv_id", "last_turn", text.alias("text"), reply.alias("reply"), (F.col("last_turn") == F.size("roles") - 1).alias("complete"))
    end = F.length("text") - len(_END)
    return sized.select("conv_id", "last_turn", "text", (end - F.col("reply")).alias("loss_start"), end.alias("loss_end"), "complete")


def read_examples(examples: DataFrame) -> DataFrame:
    """Reads conversations back from their examples.

    Returns ``conv_id``, ``turns`` (role and text), ``replies`` (the text under
    the mask of each example, in order) and ``formatted_chars`` (of all examples).
    """
    masked = unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    read = examples.select("conv_id", F.length("text").cast("long").alias("chars"), F.struct("last_turn", masked.alias("reply")).alias("reply"), F.when(F.col("complete"), F.col("text")).alias("whole"))
    joined = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("reply")).alias("replies"), F.max("whole").alias("whole"), F.sum("chars").alias("formatted_chars"))
    parts = F.slice(F.split("whole", r"<\|turn\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        role, text = F.substring_index(part, _TEXT, 1), F.substring_index(F.substring_index(part, _TEXT, -1), _END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return joined.select("conv_id", F.transform(parts, turn).alias("turns"), F.col("replies.reply").alias("replies"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from them."""
    read = read_examples(reply_examples(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    replies = F.array_join("replies", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"), F.sha2(replies.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
