"""Dialogues rendered from every participant's point of view, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.staging import read_table

#: Roles that set the scene for all and are nobody's point of view.
NARRATORS = ("system",)
#: Turns per row: longer dialogues continue in further parts, which begin with the dialogue's first system turn again.
PART_TURNS = 256


def _plain(text: Column) -> Column:
    """``text`` with a space in what would read as the mark of a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def _segment(turn: Column, speaker: Column) -> Column:
    """A turn as ChatML, and whether a model that plays ``speaker`` learns from it."""
    own = turn["role"] == speaker
    scene = turn["role"].isin(*NARRATORS)
    role = F.when(own, "assistant").when(scene, turn["role"]).otherwise("user")
    name = F.when(own | scene, "").otherwise(F.concat(F.lit(" name="), F.regexp_replace(_plain(turn["role"]), r"\s", "_")))
    text = F.concat(F.lit("<|im_start|>"), role, name, F.lit("\n"), _plain(turn["text"]), F.lit("<|im_end|>\n"))
    return F.struct(turn["turn"].alias("turn"), role.alias("role"), text.alias("text"), own.alias("train"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue, participant and part: the dialogue with that participant as the assistant.

    ``turns`` has conv_id, turn, role and text.  All others speak as users with
    their role as name; system turns stay as they are.  ``segments`` holds the
    turns in order, each with its mask ``train``; ``text`` is all of them
    joined.  A repeated row counts once, a null text is empty, a null role is
    the speaker ``unknown``, and turns without number come first.  Turns of
    equal number are ordered by role and text.  Marks of turns inside a text or
    role are broken up, so that neither can forge a turn.
    """
    clean = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).distinct()
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long")
    parts = clean.groupBy("conv_id", part.alias("part")).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = clean.where(~F.col("role").isin(*NARRATORS)).select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    first = clean.where(F.col("role").isin(*NARRATORS)).groupBy(F.col("conv_id").alias("_scene_of")).agg(
        F.min(F.struct("turn", "role", "text")).alias("scene")
    )
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).join(first, F.col("conv_id").eqNullSafe(F.col("_scene_of")), "left")
    again = F.when(F.col("scene").isNotNull() & ~F.array_contains("turns", F.col("scene")), F.array("scene")).otherwise(F.array().cast(parts.schema["turns"].dataType))
    nulls_first = F.concat(again, F.filter("turns", lambda t: t["turn"].isNull()), F.filter("turns", lambda t: t["turn"].isNotNull()))
    segments = F.transform(nulls_first, lambda t: _segment(t, F.col("speaker")))
    return seen.select("conv_id", "speaker", "part", segments.alias("segments")).withColumn(
        "text", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation of the source from the point of view of each participant."""
    return rotate_perspectives(read_table(spark, source_dir, "conversations", "conv_id", "turn", "role", "text"))
