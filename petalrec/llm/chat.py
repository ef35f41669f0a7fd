"""Chat training text rebuilt from an event log.

Events of a conversation are ordered by sequence and folded per message: a ``message``,
``edit`` or ``regenerate`` event starts the message's text anew, a ``delta`` adds to it.
The final messages are then rendered with turn markers and a loss mask. All steps are
window functions and aggregates on one partitioning by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LINE = "<|line|>"


def escape(text: Column) -> Column:
    """Texts keep no ``<|``: it becomes ``<\\|``, and a backslash is doubled."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, seq, message_id, role, text) of an event log.

    Input columns: conv_id, seq, message_id, kind, role, text. A message stands where its
    first event stands and has the role of its latest version's first event. Null texts
    are empty, null roles are the empty role, events of no kind are messages, and ties in seq
    fall back to role and text.
    """
    order = [F.col("seq"), F.col("role"), F.col("text")]
    message = Window.partitionBy("conv_id", "message_id")
    so_far = message.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.coalesce(F.col("kind") != "delta", F.lit(True)).cast("int")
    versions = (events.select("conv_id", "seq", "message_id", "kind", F.coalesce("role", F.lit("")).alias("role"),
                              F.coalesce("text", F.lit("")).alias("text"))
                .repartition("conv_id")
                .withColumn("version", F.sum(starts).over(so_far))
                .withColumn("first_seq", F.min("seq").over(message))
                .withColumn("last", F.max("version").over(message))
                .filter(F.col("version") == F.col("last")))
    pieces = F.sort_array(F.collect_list(F.struct("seq", "role", "text")))
    return (versions.groupBy("conv_id", "message_id", "first_seq").agg(pieces.alias("pieces"))
            .select("conv_id", F.col("first_seq").alias("seq"), "message_id",
                    F.col("pieces")[0]["role"].alias("role"), F.array_join("pieces.text", "").alias("text")))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` holds start and length (code points of ``formatted``) of every text whose
    role is ``learn_from``, markers excluded. A null conv_id forms a conversation of its own.
    """
    order = [F.col("seq"), F.col("message_id")]
    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    before = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (messages.withColumn("head", head).withColumn("body", escape(F.col("text")))
             .withColumn("length", F.length("body"))
             .withColumn("end", F.sum(F.length("head") + F.col("length") + len(CLOSE)).over(before) - len(CLOSE)))
    span = F.struct((F.col("end") - F.col("length")).cast("int").alias("start"), F.col("length").cast("int").alias("length"))
    turn = F.struct("seq", "message_id", F.concat("head", "body", F.lit(CLOSE)).alias("piece"),
                    F.when(F.col("role") == learn_from, span).alias("span"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring(F.substring_index(t, "\n", 1), F.lit(len(OPEN) + 1), F.length(t)),
                           F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t))).alias("text")))


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """Turn counts and digests of conversations, all read back from the rendered text."""
    texts = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return (rendered.withColumn("turns", parse(F.col("formatted"))).withColumn("loss", F.array_join(texts, ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
