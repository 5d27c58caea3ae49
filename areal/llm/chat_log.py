"""Chat transcripts rebuilt from event logs, rendered for training and read back.

A log row is one event of a message: `start` (with the role), `delta` (more text), `edit` (the
whole text anew) or `regenerate` (what was there is void). Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that the template uses, and what stands for them inside roles and texts.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
TURN_END = "</>"
#: Only what these roles say counts in training.
LEARNED_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    """The text without any character that could be taken for the template's marks."""
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """What `escape` was given."""
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages from a log with columns conv_id, message, seq, kind, role and text.

    Each message is folded by itself, in the order of `seq`: its text is the last edit, or
    nothing after a regeneration, and all deltas since. An event that was delivered twice
    counts once. Null texts are empty; a message without a start has the role ''.
    Columns: conv_id, first (the message's first seq), message, role, text.
    """
    event = F.struct("seq", "kind", "role", "text")
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"), F.min("seq").alias("first"))
    resets = F.transform(F.filter("log", lambda e: e.kind.isin("edit", "regenerate")), lambda e: e.seq)
    since = F.coalesce(F.array_max(resets), F.col("first"))
    texts = F.filter("log", lambda e: e.kind.isin("edit", "delta") & (e.seq >= since))
    starts = F.filter("log", lambda e: e.kind == "start")
    return logs.select(
        "conv_id",
        "first",
        "message",
        F.coalesce(F.try_element_at(starts, F.lit(-1)).role, F.lit("")).alias("role"),
        F.array_join(F.transform(texts, lambda e: F.coalesce(e.text, F.lit(""))), "").alias("text"),
    )


def render_chats(messages: DataFrame) -> DataFrame:
    """One transcript for each conversation: conv_id, formatted and mask.

    A turn is rendered as `<role>text</>`, escaped. The mask has one entry for each turn: how many
    of its characters to skip, and how many to learn after them.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    learned = F.when(F.col("role").isin(*LEARNED_ROLES), F.length(text)).otherwise(0)
    turn = F.struct(
        "first", "message", F.concat(F.lit("<"), role, F.lit(">"), text, F.lit(TURN_END)).alias("turn"), F.struct((F.length(role) + 2).alias("skip"), learned.alias("take")).alias("part")
    )
    chats = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chats.select("conv_id", F.array_join("turns.turn", "").alias("formatted"), F.col("turns.part").alias("mask"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read transcripts back: conv_id, formatted, turns (role and text) and learned (the masked texts, unescaped)."""
    pieces = F.slice(F.split("formatted", TURN_END), 1, F.size("mask"))
    split = chats.select("conv_id", "formatted", "mask", pieces.alias("pieces"))
    role = lambda piece: unescape(F.substring_index(F.substr(piece, F.lit(2)), ">", 1))
    text = lambda piece: unescape(F.substring_index(piece, ">", -1))
    return split.select(
        "conv_id",
        "formatted",
        F.transform("pieces", lambda x: F.struct(role(x).alias("role"), text(x).alias("text"))).alias("turns"),
        F.zip_with("pieces", "mask", lambda x, part: unescape(F.substr(x, part.skip + 1, part["take"]))).alias("learned"),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Lengths and digests of what transcripts hold, taken from their text alone."""
    read = read_chats(chats)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
