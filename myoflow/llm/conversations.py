"""Chat training texts from logs of conversation events.

A log holds whole messages and streamed ones. Events are parted by conversation
and turn, ordered by sequence number and folded into final messages:

* ``message`` (or null): a message that stands for itself;
* ``delta``: text to append to the turn's streamed message;
* ``edit``: text that replaces what the turn held, be it whole or streamed;
* ``regenerate``: as ``edit``, and all later turns written before it are dropped.

Each turn is rendered as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``. Control strings inside roles and texts get a backslash after
their ``<``, one more if there are some already, so that no text can open or
close a turn and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE_FEED = "<|im_start|>", "<|im_end|>\n", "<|n|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def fold_events(events: DataFrame, conversation: str = "conv_id", turn: str = "turn", seq: str = "seq",
                op: str = "op", role: str = "role", text: str = "text") -> DataFrame:
    """(``conversation``, messages: array of role and text) from a log of events.

    Null roles and texts are empty. Null turns come first, and so do null sequence
    numbers in their turn. Equal turn or sequence numbers are put in
    the order of operation, role and text; every whole message stays, repeated
    ones too. A conversation whose rows are all dropped has no messages. A
    conversation must fit in one row, as its result does.
    """
    named = events.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(seq).alias("seq"),
                          F.coalesce(F.col(op), F.lit("message")).alias("op"),
                          F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = named.groupBy("conversation", "turn").agg(
        F.array_sort(F.collect_list(F.struct("seq", "op", "role", "text"))).alias("events"),
        F.max(F.when(F.col("op").isin("edit", "regenerate"), F.col("seq"))).alias("reset"),
        F.max(F.when(F.col("op") == "regenerate", F.col("seq"))).alias("regenerated"))
    so_far = Window.partitionBy("conversation").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("cut", F.max("regenerated").over(so_far))
    live = F.filter("events", lambda e: F.col("cut").isNull() | (e["seq"] >= F.col("cut")))
    lasting = lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset"))
    whole = F.transform(F.filter("live", lambda e: (e["op"] == "message") & lasting(e)), lambda e: F.struct(e["role"], e["text"]))
    streamed = F.filter("live", lambda e: (e["op"] != "message") & lasting(e))
    joined = F.struct(F.coalesce(F.array_max(F.transform("streamed", lambda e: e["role"])), F.lit("")).alias("role"),
                      F.array_join(F.transform("streamed", lambda e: e["text"]), "").alias("text"))
    turns = (turns.withColumn("live", live).withColumn("streamed", streamed)
             .withColumn("messages", F.when(F.size("streamed") > 0, F.concat(whole, F.array(joined))).otherwise(whole)))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "messages")))
    return (turns.groupBy("conversation").agg(F.flatten(F.transform(ordered, lambda t: t["messages"])).alias("messages"))
            .withColumnRenamed("conversation", conversation))


def render_turns(messages: Column) -> Column:
    """The turns as formatted text, each with the part that counts for the loss
    (``loss_start``, ``loss_end``: characters of the turn; nothing if equal)."""
    def render(message: Column) -> Column:
        role = F.replace(escape(message["role"]), F.lit("\n"), F.lit(LINE_FEED))
        head, text = F.concat(F.lit(START), role, F.lit("\n")), escape(message["text"])
        return F.struct(F.concat(head, text, F.lit(END)).alias("text"), F.length(head).alias("loss_start"),
                        (F.length(head) + F.when(message["role"] == LOSS_ROLE, F.length(text)).otherwise(0)).alias("loss_end"))
    return F.transform(messages, render)


def format_conversations(events: DataFrame, conversation: str = "conv_id", **columns: str) -> DataFrame:
    """(``conversation``, turns, formatted) for each conversation of a log;
    ``formatted`` is the training text and ``turns`` its parts with their loss mask."""
    return (fold_events(events, conversation, **columns).select(conversation, render_turns(F.col("messages")).alias("turns"))
            .withColumn("formatted", F.array_join(F.transform("turns", lambda t: t["text"]), "")))


def parse_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation."""
    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(LINE_FEED), F.lit("\n"))).alias("role"), unescape(text).alias("text"))
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), parse)


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted text of each conversation (conv_id, turn, role, text)
    says when it is read back: number and digest of its turns, length and digest
    of the text under the loss mask."""
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("op"), "role", "text")
    masked = F.array_join(F.transform("turns", lambda t: unescape(
        F.substr(t["text"], t["loss_start"] + 1, t["loss_end"] - t["loss_start"]))), "")
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(events).withColumn("read", parse_turns(F.col("formatted"))).withColumn("masked", masked)
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
