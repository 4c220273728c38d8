"""Preference formatting: one shared prompt and two masked completions per pair of conversations.

The prompt is the longest run of first turns that the chosen and the rejected
conversation have in common. It is rendered once. The turns after it are rendered
for each side, and only what the assistant says there is marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPLATE = "<|{role}|>\n{text}<|end|>\n"


def _turns_of(side: str) -> Column:
    """The turns of one side in order, as ``array<struct<turn, role, text>>``."""
    return F.array_sort(F.collect_list(F.when(F.col("side") == side, F.struct("turn", "role", "text"))))


def common_turns(chosen: str, rejected: str) -> Column:
    """With how many equal turns both lists start."""
    same = F.zip_with(chosen, rejected, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


class Template:
    """How a turn is written, as expressions over ``struct<role, text>``."""

    def __init__(self, template: str, trained_role: str):
        self.before, self.after = template.split("{text}")
        self.trained_role = trained_role

    def head(self, turn: Column) -> Column:
        return F.replace(F.lit(self.before), F.lit("{role}"), turn["role"])

    def text(self, turns: Column) -> Column:
        return F.array_join(F.transform(turns, lambda t: F.concat(self.head(t), t["text"], F.lit(self.after))), "")

    def trained(self, turns: Column) -> Column:
        """Where in ``text(turns)`` the trained role speaks, its end mark included, as ``array<struct<start, end>>``."""
        def add(so_far: Column, turn: Column) -> Column:
            start = so_far["at"] + F.length(self.head(turn))
            said = start + F.length(turn["text"])
            span = F.array(F.struct(start.alias("start"), (said + len(self.after.rstrip("\n"))).alias("end")))
            spans = F.when(turn["role"] == self.trained_role, F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
            return F.struct((said + len(self.after)).alias("at"), spans.alias("spans"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
        return F.aggregate(turns, none, add, lambda result: result["spans"])


def format_preferences(turns: DataFrame, template: str = TEMPLATE, trained_role: str = "assistant") -> DataFrame:
    """Render pairs of conversations, given as turns (pair_id, side, turn, role, text).

    ``side`` is "chosen" or "rejected"; other rows, and rows without pair_id or
    turn, are left out. Returns one row per pair: pair_id, prompt, chosen, rejected, and
    chosen_trained and rejected_trained, the spans of each completion that count for
    training (from ``start`` up to, not including, ``end``, in characters). Nothing in a prompt is trained.
    A pair whose sides are equal has empty completions; one without a common first turn has an empty prompt.
    A null role reads as "user", a null text as empty. Turns that share a number
    come in order of role and text; other columns are ignored.
    """
    written = Template(template, trained_role)
    pairs = (turns.filter(F.col("side").isin("chosen", "rejected") & F.col("turn").isNotNull() & F.col("pair_id").isNotNull())
             .select("pair_id", "side", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("user")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("pair_id").agg(_turns_of("chosen").alias("chosen"), _turns_of("rejected").alias("rejected"))
             .withColumn("shared", common_turns("chosen", "rejected")))

    def completion(side: str) -> Column:
        return F.slice(side, F.col("shared") + 1, F.size(side))

    split = pairs.select("pair_id", F.slice("chosen", F.lit(1), F.col("shared")).alias("prompt"),
                         completion("chosen").alias("chosen"), completion("rejected").alias("rejected"))
    return split.select("pair_id", *[written.text(F.col(c)).alias(c) for c in ("prompt", "chosen", "rejected")],
                        *[written.trained(F.col(c)).alias(f"{c}_trained") for c in ("chosen", "rejected")])
