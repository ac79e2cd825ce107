"""Training views of conversations from every participant's side.

A dialogue is rendered once for each participant: that speaker becomes the
assistant, all others become users with their names, and only what the
assistant says is to be learned. Built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from auditlake.operators.ordering import global_position

START, END = "<|im_start|>", "<|im_end|>"

# Speakers that set the scene and never take part.
NARRATORS = ("system",)
UNNAMED = "unknown"

# Messages of a conversation that are rendered together; a longer one goes on
# in a further segment.
SEGMENT_TURNS = 4096


def perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per conversation, segment and participant of ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``segment``, ``perspective`` (the speaker that is the
    assistant), ``messages`` (``role``, ``name``, ``content``), ``text`` (the
    rendered dialogue) and ``learned``: start and length, in characters of
    ``text``, of everything the assistant says with its end mark. Messages
    follow ``turn``, then speaker and text; those without a turn come first.
    Rows that repeat are messages said again and all stay. A NULL or blank speaker is ``unknown``, a
    NULL text is empty, and marks within a text are broken up so that they end
    nothing. A message without ``conv_id`` is a dialogue of its own. A
    conversation in which only narrators speak gives no row.

    A segment holds ``segment_turns`` messages, counted by their position in
    the conversation. Each later one begins with the conversation's first
    narrator message, and every participant gets a view of every segment.
    """
    speaker = F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit(UNNAMED))
    content = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    dialogue = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")),
                          F.concat(F.lit("?"), F.xxhash64("turn", "role", "text").cast("string")))
    said = turns.select("conv_id", dialogue.alias("dialogue"), "turn", speaker.alias("speaker"), content.alias("content"))
    placed = global_position(said, [F.col(c) for c in ("dialogue", "turn", "speaker", "content")], "place")
    message, narrated = F.struct("place", "speaker", "content"), F.col("speaker").isin(*NARRATORS)
    starts = placed.groupBy("dialogue").agg(F.min("place").alias("start"), F.min(F.when(narrated, message)).alias("scene"))
    segments = (placed.join(starts.select("dialogue", "start"), "dialogue")
                .withColumn("segment", F.floor((F.col("place") - F.col("start")) / segment_turns).cast("long"))
                .groupBy("conv_id", "dialogue", "segment").agg(F.array_sort(F.collect_list(message)).alias("said")))
    earlier = F.col("scene.place") < F.col("said")[0]["place"]
    whole = segments.join(starts.select("dialogue", "scene"), "dialogue").withColumn(
        "said", F.when(earlier, F.concat(F.array("scene"), "said")).otherwise(F.col("said")))
    taking_part = placed.where(~narrated).select("dialogue", F.col("speaker").alias("perspective")).distinct()
    views = whole.join(taking_part, "dialogue")
    messages = F.transform("said", lambda m: _seen_by(F.col("perspective"), m))
    rendered = F.transform("messages", _rendered)
    return (views.withColumn("messages", messages).withColumn("pieces", rendered)
            .withColumn("text", F.array_join("pieces", ""))
            .withColumn("learned", _learned("messages", "pieces"))
            .select("conv_id", "segment", "perspective", "messages", "text", "learned"))


def _seen_by(who: Column, message: Column) -> Column:
    speaker = message["speaker"]
    role = (F.when(speaker.isin(*NARRATORS), speaker).when(speaker == who, F.lit("assistant")).otherwise(F.lit("user")))
    return F.struct(role.alias("role"), F.when(role == "user", speaker).alias("name"), message["content"].alias("content"))


def _head(message: Column) -> Column:
    named = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), message["name"])).otherwise(F.lit(""))
    return F.concat(F.lit(START), message["role"], named, F.lit("\n"))


def _rendered(message: Column) -> Column:
    return F.concat(_head(message), message["content"], F.lit(END + "\n"))


def _learned(messages: str, pieces: str) -> Column:
    """Start and length of what the assistant says, by a running length over the pieces."""
    span = "struct<start:long,length:long>"
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        head, length = F.length(_head(x["m"])), F.length(x["p"])
        mine = F.struct((acc["at"] + head).cast("long").alias("start"), (length - head - 1).cast("long").alias("length"))
        return F.struct((acc["at"] + length).cast("long").alias("at"),
                        F.when(x["m"]["role"] == "assistant", F.concat(acc["spans"], F.array(mine))).otherwise(acc["spans"]).alias("spans"))

    paired = F.zip_with(messages, pieces, lambda m, p: F.struct(m.alias("m"), p.alias("p")))
    return F.aggregate(paired, state, step, lambda acc: acc["spans"])
