"""Turn a dialogue between several people into one training example per person.

For every participant the whole dialogue is written out with that person in the assistant's
seat and everyone else as a user with a name; the loss mask covers what the person says. The
people take turns in the seat, so each learns from the others' lines as context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.columns import let, running_sums

START, END = "<|im_start|>", "<|im_end|>"
PART_TURNS = 1024
NO_TURN = (1 << 62) - 1


def _message(role: Column, text: Column, speaker: Column, narrators: Sequence[str]) -> tuple[Column, Column]:
    """The heading of a message and the rest of it. Markers inside a text are broken up, so that
    no message can pose as another turn."""
    who = (F.when(role == speaker, "assistant").when(role.isin(*narrators), role)
           .otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), role), F.lit("")))))
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit(START), who, F.lit("\n")), F.concat(plain, F.lit(END + "\n"))


def rotate_speakers(turns: DataFrame, narrators: Sequence[str] = ("system",), part_turns: int = PART_TURNS) -> DataFrame:
    """``conv_id, speaker, part, n_turns, text, trained``: one row per conversation, participant
    and part, where ``trained`` lists the stretches of ``text`` (``start``, ``end`` in code
    points, the end left out) that the speaker says.

    ``turns`` has ``conv_id, turn, role, text``. Parts hold ``part_turns`` turn numbers each, so
    a dialogue of any length is written whole but never put into one row; ordinary dialogues
    have the single part 0. ``narrators`` set the scene: they keep their role and never take the
    seat. A null role speaks as a user without a name and has no example of its own; a null text
    is an empty message; a null turn comes last, in a part of its own. Repeated rows are repeated
    messages, ordered by role and text. A null ``conv_id`` names no dialogue and is left out.
    """
    known = turns.filter(F.col("conv_id").isNotNull())
    speakers = (known.filter(F.col("role").isNotNull() & ~F.col("role").isin(*narrators))
                .select("conv_id", F.col("role").alias("speaker")).distinct())
    parts = (known.withColumn("_turn", F.coalesce(F.col("turn").cast("bigint"), F.lit(NO_TURN)))
             .withColumn("part", F.floor(F.col("_turn") / part_turns))
             .groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_list(F.struct("_turn", "role", "text"))).alias("_turns")))

    def rendered(messages: Column) -> Column:
        lengths = F.transform(messages, lambda m: F.length(m["head"]) + F.length(m["body"]))
        def example(ends: Column) -> Column:
            spans = F.transform(messages, lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m["body"])).alias("start"),
                (F.get(ends, i) - 1).alias("end"), m["own"].alias("own")))
            return F.struct(
                F.array_join(F.transform(messages, lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
                F.transform(F.filter(spans, lambda s: s["own"]),
                            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("trained"))
        return let(let(lengths, running_sums), example)

    def message(t: Column) -> Column:
        head, body = _message(t["role"], t["text"], F.col("speaker"), narrators)
        return F.struct(head.alias("head"), body.alias("body"),
                        F.coalesce(t["role"] == F.col("speaker"), F.lit(False)).alias("own"))

    return (parts.join(speakers, "conv_id")
            .withColumn("_example", let(F.transform("_turns", message), rendered))
            .select("conv_id", "speaker", "part", F.size("_turns").alias("n_turns"),
                    "_example.text", "_example.trained"))
