"""Format preference pairs: one shared prompt and two completions with loss masks.

The turns that a pair's chosen and rejected conversation have in common, from
the first on, are rendered once as the prompt. What follows is rendered for
each side, with the character spans of the assistant's words, on which alone a
model is trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers that share an output row, so that an endless conversation makes many rows and no huge one.
TURNS_PER_ROW = 64

_JOINED = """aggregate(turns, named_struct('text', '', 'spans', CAST(array() AS array<struct<start:int,stop:int>>)),
  (a, t) -> named_struct(
    'text', concat(a.text, '<|', t.role, '|>\\n', t.text, '<|end|>\\n'),
    'spans', IF(t.role = 'assistant',
      array_append(a.spans, named_struct('start', length(a.text) + length(t.role) + 5, 'stop', length(a.text) + length(t.role) + 5 + length(t.text))),
      a.spans)))"""


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """Render pairs of conversations given as ``pair, turn, role, text``, one row per turn.

    Returns ``pair, part, prompt, chosen, chosen_spans, rejected,
    rejected_spans``; spans are the half-open character ranges of a completion
    that count in the loss. ``part`` numbers the rows of a pair whose turns do
    not fit one row (64 turn numbers); its texts follow one another.

    If both sides are equal the completions are empty; if the first turns
    differ or one side is missing the prompt is empty. A null role counts as
    'user', a null text as empty. Of several rows for one turn of a side the
    smallest (role, text) stays. Rows with a null pair or turn cannot be
    placed and are left out.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        turn = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        return rows.select(F.col(pair_col).alias("pair"), F.col("turn").cast("long").alias("turn"), *(turn.alias(n) if n == name else F.lit(None).cast("struct<role:string,text:string>").alias(n) for n in ("chosen", "rejected")))

    both = side(chosen, "chosen").unionAll(side(rejected, "rejected")).filter("pair IS NOT NULL AND turn IS NOT NULL")
    turns = both.groupBy("pair", "turn").agg(F.min("chosen").alias("chosen"), F.min("rejected").alias("rejected"))
    parting = turns.groupBy("pair").agg(F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parting"))
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    placed = turns.join(parting, "pair").withColumn("part", F.floor(F.col("turn") / TURNS_PER_ROW))
    use = {"prompt": F.when(shared, F.col("chosen")), "chosen": F.when(~shared, F.col("chosen")), "rejected": F.when(~shared, F.col("rejected"))}
    listed = placed.groupBy("pair", "part").agg(*(F.sort_array(F.collect_list(F.when(c.isNotNull(), F.struct("turn", c.role.alias("role"), c.text.alias("text"))))).alias(n) for n, c in use.items()))
    joined = listed.select("pair", "part", *(F.expr(_JOINED.replace("turns", n, 1)).alias(n) for n in use))
    return joined.select(
        F.col("pair").alias(pair_col), "part", F.col("prompt.text").alias("prompt"),
        F.col("chosen.text").alias("chosen"), F.col("chosen.spans").alias("chosen_spans"),
        F.col("rejected.text").alias("rejected"), F.col("rejected.spans").alias("rejected_spans"),
    )
