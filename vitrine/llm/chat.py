"""Dialogues rendered for chat training from every participant's side.

Each speaker in turn becomes the assistant; the others become users who are
named. Only the assistant's words, with the mark that ends them, are to be
learnt, so each text comes with the spans that carry loss.

A text holds at most ``PART_TURNS`` turns; longer dialogues go on in further
parts, so no task has to hold a whole one. The instructions given in the first
part are repeated at the head of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

PART_TURNS = 64
SYSTEM = "system"
UNNAMED = "unknown"


def _numbered(said: DataFrame, scratch: Scratch) -> DataFrame:
    """``said`` with each row's ``number`` within its conversation, from 0.

    Rows are sorted over all tasks, so a long conversation runs on from one
    task to the next, and numbered from the tasks' counts."""
    order = [F.col("conversation"), F.col("turn").isNull(), F.col("turn"), F.col("speaker"), F.col("said")]
    placed = scratch.table(
        said.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ).withColumn("task", F.shiftright("at", 33))
    earlier = Window.partitionBy("of").orderBy("in_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        placed.groupBy(F.col("conversation").alias("of"), F.col("task").alias("in_task"))
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("of", "in_task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    same = F.col("conversation").eqNullSafe(F.col("of")) & (F.col("task") == F.col("in_task"))
    return placed.join(runs, same).select("conversation", "speaker", "said", (F.col("at") + F.col("shift")).alias("number"))


def render_perspectives(
    turns: DataFrame,
    scratch: Scratch,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``(conversation_col, assistant, part, text, trained)`` for every
    conversation, participant and part.

    ``trained`` holds the spans of ``text``, as start and end in characters,
    that the participant ``assistant`` said. Turns of the speaker ``SYSTEM``
    are instructions to all and no participant's own; a conversation with no
    other speaker gives no rows. ``<|`` within a turn is written ``<||``, so
    no turn can forge the marks between turns.

    A row that repeats another exactly counts once; different rows with the
    same turn number are all kept, ordered by speaker and text. A NULL turn
    number comes last, a NULL speaker is ``UNNAMED``, a NULL text is empty,
    and rows without a conversation form one. Other columns are not read.
    """
    said = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.coalesce(speaker_col, F.lit(UNNAMED)).alias("speaker"),
        F.coalesce(text_col, F.lit("")).alias("said"),
    ).distinct()
    numbered = _numbered(said, scratch)
    parts = scratch.table(
        numbered.groupBy("conversation", F.floor(F.col("number") / PART_TURNS).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("number", "speaker", "said"))).alias("turns"))
    )
    given = F.filter("turns", lambda t: t["speaker"] == SYSTEM)
    instructions = parts.where("part = 0").select(F.col("conversation").alias("in"), given.alias("instructions"))
    speakers = numbered.where(F.col("speaker") != SYSTEM).select(F.col("conversation").alias("of"), F.col("speaker").alias("assistant"))
    people = scratch.table(speakers.distinct().join(instructions, F.col("of").eqNullSafe(F.col("in"))).drop("in"))

    def rendered(turn: Column) -> Column:
        own = turn["speaker"] == F.col("assistant")
        head = (
            F.when(own, F.lit("assistant"))
            .when(turn["speaker"] == SYSTEM, F.lit(SYSTEM))
            .otherwise(F.concat(F.lit("user name="), turn["speaker"]))
        )
        return F.struct(
            F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("head"),
            F.concat(F.replace(turn["said"], F.lit("<|"), F.lit("<||")), F.lit("<|im_end|>")).alias("body"),
            own.alias("own"),
        )

    turns_shown = F.when(F.col("part") > 0, F.concat("instructions", "turns")).otherwise(F.col("turns"))
    texts = parts.join(people, F.col("conversation").eqNullSafe(F.col("of"))).select(
        "conversation", "assistant", "part", F.transform(turns_shown, rendered).alias("turns")
    )

    def spans(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + 1).alias("at"),
            F.when(turn["own"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return texts.select(
        F.col("conversation").alias(conversation_col),
        "assistant",
        "part",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("turns", none, spans, lambda state: state["spans"]).alias("trained"),
    )


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return render_perspectives(spark.read.parquet(f"{source_dir}/conversations.parquet"), Scratch(spark))
