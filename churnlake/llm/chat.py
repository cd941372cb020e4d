"""Chat formatting: whole conversations as training text, with Spark expressions only.

A run of turns of one role becomes ``<|turn|>role<|text|>first<|next|>second<|end|>``.
Inside roles and texts every ``<`` and ``[`` is followed by an added dot, so nobody can
write a control string of this template, nor of those built from ``</s>`` or ``[INST]``.
Removing the dots gives back the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """Break up every control string in ``text``."""
    return F.replace(F.replace(text, F.lit("<"), F.lit("<.")), F.lit("["), F.lit("[."))


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.replace(F.replace(text, F.lit("<."), F.lit("<")), F.lit("[."), F.lit("["))


def _segment(text: Column, loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """``(id, formatted, segments)``, one row per conversation.

    ``segments`` cuts ``formatted`` into pieces with a flag: texts of ``trained_role`` are
    under the loss mask, everything else is context. Turns go by number, rows that share a
    number by role and text, a null number first. Adjacent turns of one role are merged.
    Null roles and texts count as empty; other columns are ignored.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    one = F.struct(F.col(turn_col).alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text"))
    chats = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    chats = chats.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))
    chats = chats.withColumn("runs", F.transform("starts", lambda start, k: F.slice(
        "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start)))

    def run_segments(run: Column) -> Column:
        role = run[0]["role"]
        texts = F.transform(run, lambda t, i: F.when(i == 0, F.array(
            _segment(escape(t["text"]), role == trained_role))).otherwise(F.array(
                _segment(F.lit(NEXT)), _segment(escape(t["text"]), role == trained_role))))
        return F.concat(F.array(_segment(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)))),
                        F.flatten(texts), F.array(_segment(F.lit(END))))

    segments = F.flatten(F.transform("runs", run_segments))
    return chats.select(id_col, segments.alias("segments")).select(
        id_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse_conversation(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` that a formatted conversation was made of."""
    literal = lambda mark: mark.replace("|", r"\|")
    runs = F.filter(F.split(formatted, literal(END)), lambda run: run != "")

    def turns(run: Column) -> Column:
        parts = F.split(run, literal(TEXT))
        role = unescape(F.substring(parts[0], len(TURN) + 1, 1 << 30))
        return F.transform(F.split(parts[1], literal(NEXT)),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(runs, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return digests of turns and trained text."""
    read = format_conversations(turns).withColumn("turns", parse_conversation(F.col("formatted")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = read.withColumn("loss_text", F.array_join(trained, ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
