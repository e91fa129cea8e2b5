"""Training dialogues from conversations of several speakers, one per point of view.

Each participant in turn becomes the assistant: the dialogue is written out
with that speaker's turns as the assistant's and all others as named users,
and the mask marks the characters to learn from, the assistant's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a turn mark."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("< |im_"))


def rotate_perspectives(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text",
    narrator: str = "system", turns_per_part: int = 256, turns_before: int = 8,
) -> DataFrame:
    """Write every conversation once per participant.

    Returns one row per conversation, ``assistant`` (the participant whose
    view it is) and ``part``: ``dialogue``, ``mask`` (character ranges of the
    assistant's texts with their end marks) and ``n_turns``. Turns are parted
    by number, ``turns_per_part`` to a part, so no conversation is too long
    for a task; usual ones have part 0 only. Later parts open with the
    narrator's first turn and those of the ``turns_before`` numbers before
    them. These give context: no mask covers them and ``n_turns`` leaves them
    out, so every turn is learned once.

    The ``narrator`` sets the scene and is no participant. Turns without a
    speaker are an unnamed user's. Null texts are empty. Turns of equal number
    are ordered by speaker and text, repeated rows stay repeated, and turns
    without a number come first, in a part of their own (null). Conversations
    without any participant give no rows. Turn marks inside a text are broken up.
    """
    if not 0 <= turns_before <= turns_per_part:
        raise ValueError("turns_before must lie between 0 and turns_per_part")
    part = F.floor(F.col(turn_col) / turns_per_part)
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.nullif(F.trim(F.col(speaker_col)), F.lit("")).alias("speaker"),
        _plain(F.col(text_col)).alias("text"), part.alias("own_part"),
    )
    # The last turns of a part are read again at the head of the next one.
    leads_on = F.col("turn") >= (F.col("own_part") + 1) * turns_per_part - turns_before
    placed = rows.withColumn("part", F.explode(F.when(leads_on, F.array("own_part", F.col("own_part") + 1)).otherwise(F.array("own_part"))))
    known = F.coalesce(F.col("part") > F.col("own_part"), F.lit(False)).alias("known")
    parts = placed.groupBy("conv", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "speaker", "text", known))).alias("turns"), F.count_if(~known).alias("n_turns")
    ).where("n_turns > 0")
    opening = rows.where((F.col("speaker") == narrator) & F.col("turn").isNotNull()).groupBy(F.col("conv").alias("opened")).agg(
        F.min(F.struct("turn", "speaker", "text", F.lit(True).alias("known"))).alias("opening")
    )
    unseen = F.col("opening.turn") < F.col("part") * turns_per_part - turns_before
    parts = parts.join(opening, F.col("conv").eqNullSafe(F.col("opened")) & (F.col("part") > 0), "left").withColumn(
        "turns", F.when(unseen, F.concat(F.array("opening"), "turns")).otherwise(F.col("turns"))
    )
    speakers = (
        rows.where(F.col("speaker").isNotNull() & (F.col("speaker") != narrator))
        .select(F.col("conv").alias("of"), F.col("speaker").alias("assistant")).distinct()
    )
    views = parts.join(speakers, F.col("conv").eqNullSafe(F.col("of")))

    def written(turn: Column) -> Column:
        own = F.coalesce(turn["speaker"] == F.col("assistant"), F.lit(False))
        learned = own & ~turn["known"]
        name = (
            F.when(own, "assistant").when(turn["speaker"] == narrator, "system").when(turn["speaker"].isNull(), "user")
            .otherwise(F.concat(F.lit("user name="), _plain(turn["speaker"])))
        )
        return F.struct(F.concat(F.lit(START), name, F.lit("\n")).alias("head"), F.concat(turn["text"], F.lit(END)).alias("body"), learned.alias("learned"))

    def advance(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["learned"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("mask"))
    views = views.withColumn("written", F.transform("turns", written))
    return views.select(
        F.col("conv").alias(conv_col), "assistant", "part",
        F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("dialogue"),
        F.aggregate("written", nothing, advance, lambda state: state["mask"]).alias("mask"),
        "n_turns",
    )
