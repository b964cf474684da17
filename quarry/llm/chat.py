"""Chat formatting from event logs.

A log holds what happened to the messages of a conversation: text that streamed in, edits
and regenerated answers. Folding it in order gives the final messages, which are rendered
with control strings around them. Control strings inside a text are escaped reversibly, so
the formatted conversation reads back to the same messages.

Null roles and texts are empty. Events with equal numbers are ordered by their text. Rows
with a null conversation form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The first character of a control string, of this template or of other common ones. A
# backslash behind it takes the string apart; a backslash of the text is doubled.
_OPENING = r"(\\|<(?=\|(?:turn|text|end)\|>|/?s>)|\[(?=/?INST\]))"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _OPENING, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\?)\\", "$1")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, text)`` as a log of whole messages, one for each row."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return turns.select("conv_id", at.alias("seq"), at.alias("message"), F.lit("append").alias("event"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """``(conv_id, messages)`` with an array of role and text, from
    ``events(conv_id, seq, message, event, role, text)``.

    ``append`` adds text to a message. ``edit`` and ``regenerate`` start it anew; what was
    written before that in this message and in later ones no longer counts."""
    restart = F.when(F.col("event").isin("edit", "regenerate"), F.col("seq"))
    upto = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max(restart).over(upto)
    final = events.withColumn("_restart", last).where("_restart IS NULL OR seq >= _restart")
    part = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    parts = final.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    message = F.struct(
        "message", F.get("parts", F.lit(0))["role"].alias("role"), F.array_join(F.col("parts.text"), "").alias("text")
    )
    folded = parts.select("conv_id", message.alias("one")).groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("messages"))
    return folded.withColumn("messages", F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))))


def render(conversations: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss)``: the formatted text, and for each of its turns whether
    its text counts for the training loss."""
    turn = lambda m: F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT), escape(m["text"]), F.lit(END))
    return conversations.select(
        "conv_id",
        F.array_join(F.transform("messages", turn), "").alias("formatted"),
        F.transform("messages", lambda m: m["role"] == TRAINED_ROLE).alias("loss"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, the roles and texts that its text holds."""
    pieces = F.split("formatted", r"<\|end\|>", -1)
    turn = lambda piece: F.struct(
        unescape(F.substring_index(F.substring_index(piece, TEXT, 1), TURN, -1)).alias("role"),
        unescape(F.substring_index(piece, TEXT, -1)).alias("text"),
    )
    whole = formatted.withColumn("_pieces", pieces)
    return whole.withColumn("turns", F.transform(F.slice("_pieces", 1, F.size("_pieces") - 1), turn)).drop("_pieces")


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations given by turns, and describes what reads back from the result."""
    back = read_back(render(fold_events(turns_as_events(turns))))
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.zip_with("turns", "loss", lambda t, on: F.when(on, t["text"]).otherwise("")), "")
    return back.withColumn("_trained", trained).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(everything.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("_trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("_trained").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
