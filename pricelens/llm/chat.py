"""Chat training texts from every participant's point of view.

A dialogue of several speakers is rendered once for each of them: that speaker
is the assistant, whose turns are trained on, and all others are users with
names.  Long dialogues are cut into parts of consecutive turns, so that one
endless conversation is spread over many rows and tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, context: Sequence[str] = ("system",), part_turns: int = 64) -> DataFrame:
    """Render each dialogue of ``turns`` (conv_id, turn, role, text) once for
    each of its speakers.

    Speakers are the distinct values of ``role`` but for ``context``, whose turns
    are shown as system messages in every rendering and belong to nobody; a null
    role is the speaker 'unknown'.  Returns conv_id, assistant (the speaker whose
    view it is), part (from 0), n_turns, text, and mask: runs of (n_chars, train)
    that cover the text in order, where train marks the assistant's own words and
    the end marker after them.

    Turns stand in order of number (null last), then speaker and text; a null
    text is an empty turn, repeated rows are repeated turns, and rows without a
    conv_id form one dialogue.  A dialogue with context turns alone has no
    speaker and gives no row.
    """
    speaker = F.coalesce(F.regexp_replace("role", r"\s+", " "), F.lit("unknown"))
    clean = turns.select("conv_id", "turn", speaker.alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    # Sorted over all tasks and numbered as written: the high bits of the number
    # are the task's, so a long dialogue is numbered by many tasks.
    place = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_last(), F.col("speaker"), F.xxhash64("text")]
    ordered = stored(clean.repartitionByRange(*place).sortWithinPartitions(*place).withColumn("row", F.monotonically_increasing_id()), "turns")

    # A dialogue's rows are numbered without gaps in each task, so its turns are
    # numbered through by adding the same to all of a task.
    ordered = ordered.withColumn("task", F.shiftright("row", 33))
    tasks = ordered.groupBy("conv_id", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    tasks = tasks.select(F.col("conv_id").alias("_conv"), F.col("task").alias("_task"), shift.alias("shift"))
    parts = (
        ordered.join(tasks, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("task") == F.col("_task")))
        .groupBy("conv_id", F.floor((F.col("row") + F.col("shift")) / part_turns).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("row", "speaker", "text"))).alias("turns"))
    )

    views = ordered.filter(~F.col("speaker").isin(*context)).select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("assistant")).distinct()
    views = parts.join(views, F.col("conv_id").eqNullSafe(F.col("_conv")))

    def header(t: Column) -> Column:
        name = (
            F.when(t["speaker"] == F.col("assistant"), F.lit("assistant"))
            .when(t["speaker"].isin(*context), F.lit("system"))
            .otherwise(F.concat(F.lit("user name="), t["speaker"]))
        )
        return F.concat(F.lit(START), name, F.lit("\n"))

    def runs_of(t: Column) -> Column:
        own = t["speaker"] == F.col("assistant")
        body = F.char_length(t["text"]) + len(END)
        run = lambda n, train: F.struct(n.cast("bigint").alias("n_chars"), train.alias("train"))
        return F.array(run(F.char_length(header(t)), F.lit(False)), run(body, own), run(F.lit(1), F.lit(False)))

    return views.select(
        "conv_id",
        "assistant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(header(t), t["text"], F.lit(END + "\n"))), "").alias("text"),
        F.flatten(F.transform("turns", runs_of)).alias("mask"),
    )
