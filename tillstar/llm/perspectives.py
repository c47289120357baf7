"""Render a dialogue once for each of its speakers.

For every participant, that speaker becomes the assistant and all others
become users who are called by name; only the assistant's own words are
trained on.  Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turns summed together before the running length of a long dialogue is built.
STRETCH = 256
NAMELESS = "unknown"


def perspectives(conversations: DataFrame) -> DataFrame:
    """One row for each turn of each rendered dialogue.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``,
    ``speaker`` (who is the assistant), ``position`` (1, 2, ...), ``role``
    (system, user or assistant), ``content`` (the turn as rendered), and
    ``starts_at``, ``learn_from`` and ``learn_to``: where the turn begins in the
    dialogue and which characters count in training; the last two are null for
    masked turns.  The contents in order of position make the whole dialogue.

    A system turn sets the scene and isn't a participant, so a dialogue of
    system turns alone gives no rows.  Null roles are one speaker, NAMELESS;
    null texts are empty.  Equal turns keep the order of role and text.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce(F.trim("role"), F.lit(NAMELESS)).alias("name"),
        F.coalesce("text", F.lit("")).alias("text"))
    speakers = turns.where("name != 'system'").select(
        F.col("conv_id").alias("of"), F.col("name").alias("speaker")).distinct()
    # A long dialogue is numbered by stretches, so no task sorts all of it.
    turns = turns.withColumn("stretch", F.floor(F.coalesce("turn", F.lit(-1)) / STRETCH))
    sizes = turns.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    before = sizes.select(F.col("conv_id").alias("of"), F.col("stretch").alias("at"), F.coalesce(F.sum("n").over(
        Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    numbered = turns.withColumn("k", F.row_number().over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn", "name", "text")))
    numbered = numbered.join(before, F.expr("conv_id <=> of and stretch = at")).select(
        "conv_id", "name", "text", (F.col("earlier") + F.col("k")).alias("position"))
    role = (F.when(F.col("name") == "system", "system").when(F.col("name") == F.col("speaker"), "assistant")
            .otherwise("user"))
    head = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"),
                    F.when(F.col("role") == "user", F.concat("name", F.lit(": "))).otherwise(""))
    rendered = (numbered.join(speakers, F.expr("conv_id <=> of")).withColumn("role", role).withColumn("head", head)
                .withColumn("content", F.concat("head", "text", F.lit("\n")))
                .withColumn("size", F.char_length("content").cast("long"))
                .withColumn("stretch", F.floor(F.col("position") / STRETCH)))
    lengths = rendered.groupBy("conv_id", "speaker", "stretch").agg(F.sum("size").alias("n"))
    offsets = lengths.select(F.col("conv_id").alias("of2"), F.col("speaker").alias("by"), F.col("stretch").alias("at"),
                             F.coalesce(F.sum("n").over(Window.partitionBy("conv_id", "speaker").orderBy("stretch").rowsBetween(
                                 Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    within = F.sum("size").over(Window.partitionBy("conv_id", "speaker", "stretch").orderBy("position"))
    placed = (rendered.withColumn("until", within)
              .join(offsets, F.expr("conv_id <=> of2 and speaker = by and stretch = at"))
              .withColumn("starts_at", F.col("earlier") + F.col("until") - F.col("size")))
    learned = F.col("role") == "assistant"
    return placed.select(
        "conv_id", "speaker", "position", "role", "content", "starts_at",
        F.when(learned, F.col("starts_at") + F.char_length("head")).alias("learn_from"),
        F.when(learned, F.col("starts_at") + F.col("size")).alias("learn_to"))
