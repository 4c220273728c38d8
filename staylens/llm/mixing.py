"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, followed by the
same documents once more for each further allowed pass. A copy's virtual finish
time is the source's running size divided by the source's target, so at any
moment of virtual time all sources have sent the same share of their targets.
The copies with the earliest finish times are taken until the budget is full.

Running totals are built in two levels: totals of about sqrt(rows) buckets, then
rows inside a bucket. No task ever orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staylens.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, passes: int) -> DataFrame:
    """One row per source: source, source_size, target.

    Sources in code point order, null last, get ``weights`` in turn and divide
    ``share`` times all sizes by weight. A target stops at ``passes`` times its
    source's size and the excess goes to the others by weight. With the sources
    ordered by (limit / weight), the first ones that can't use their part are at
    their limit and the rest share what is left, which one running sum finds.
    """
    by_name = W.orderBy(F.col("source").isNull(), "source")
    by_limit = W.orderBy("ratio", "place")
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy()
    turn = F.array(*map(F.lit, map(float, weights)))
    fair = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.get(turn, F.col("place") % len(weights)))
            .withColumn("limit", F.col("source_size") * float(passes))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(whole) * share)
            .withColumn("weights", F.sum("weight").over(whole))
            .withColumn("fair", fair)
            .withColumn("level", F.max(F.when(F.col("ratio") > F.col("fair"), F.col("fair"))).over(whole))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target")))


def mix_sources(docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, passes: int = 2,
                seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    Returns per input row: the id column, source, size, source_size, target (of
    its source), copies (0 to ``passes``) and taken (size times copies). Rows of size 0 or null size have
    nothing to give and get no copies; a repeated row counts as one more
    document; an empty table gives an empty mix. Reruns give the same mix, for
    the shuffle is a hash of the id, size and seed. Other columns are ignored.
    """
    rows = stored(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"),
                              F.coalesce(size, F.lit(0)).cast("long").alias("size")))
    buckets = max(1, int(rows.count() ** 0.5))
    targets = stored(source_targets(rows, weights, share, passes))
    place = F.xxhash64("id", "size", F.lit(seed))
    shuffled = (rows.withColumn("place", place)
                .withColumn("bucket", F.pmod(F.shiftrightunsigned("place", 16), F.lit(buckets))))
    totals = shuffled.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    earlier = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = (totals.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
               .drop("total").withColumnsRenamed({"source": "s", "bucket": "b"})
               .join(targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))))
    inside = W.partitionBy("source", "bucket").orderBy("place", "id").rowsBetween(W.unboundedPreceding, 0)
    timed = (shuffled.withColumn("within", F.sum("size").over(inside))
             .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
             .select("id", "source", "size", "source_size", "target", "place",
                     (F.col("before") + F.col("within")).alias("done")))
    timed = stored(timed)
    queue = (timed.filter("size > 0 and target > 0")
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"))
             .withColumn("finish", (F.col("done") + F.col("pass") * F.col("source_size")) / F.col("target")))
    last = last_finish(queue, targets, buckets)
    fits = sum((F.coalesce((F.struct(
        (F.col("done") + F.lit(p) * F.col("source_size")) / F.col("target"),
        F.col("place"), F.col("id")) <= F.struct("end.finish", "end.place", "end.id")), F.lit(False)).cast("int")
        for p in range(passes)), F.lit(0))
    copies = F.when((F.col("size") > 0) & (F.col("target") > 0), fits).otherwise(0)
    return (timed.join(F.broadcast(last), how="left")
            .withColumn("copies", copies)
            .select(F.col("id").alias(doc_id), "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def last_finish(queue: DataFrame, targets: DataFrame, buckets: int) -> DataFrame:
    """One row ``end``: the last copy, by finish time, with which the total stays in the budget.

    The queue is cut into ranges of finish time; the range in which the budget
    runs out is the only one whose rows are put in order. If not even its first
    copy fits, ``end`` is the last copy of the range before it.
    """
    span = F.least(F.floor(F.col("finish") * buckets), F.lit(2 * buckets)).cast("long")
    queue = queue.withColumn("span", span)
    copy = F.struct("finish", "place", "id")
    by_span = W.orderBy("span")
    running = by_span.rowsBetween(W.unboundedPreceding, 0)
    budget = targets.agg(F.sum("target").alias("budget"))
    ends = (queue.groupBy("span").agg(F.sum("size").alias("total"), F.max(copy).alias("latest"))
            .withColumn("start", F.sum("total").over(running) - F.col("total"))
            .withColumn("before", F.lag("latest").over(by_span))
            .join(F.broadcast(budget)).filter("start <= budget"))
    last_span = stored(ends.orderBy(F.desc("span")).limit(1).select("span", "start", "before", "budget"))
    in_order = W.partitionBy("span").orderBy("finish", "place", "id").rowsBetween(W.unboundedPreceding, 0)
    within = (queue.join(F.broadcast(last_span), "span")
              .withColumn("sent", F.col("start") + F.sum("size").over(in_order))
              .filter("sent <= budget")
              .agg(F.max(copy).alias("within")))
    return within.join(F.broadcast(last_span), how="left").select(F.coalesce("within", "before").alias("end"))
