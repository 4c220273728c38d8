"""Joins of a large fact table to a keyed dimension that stay balanced when a
few keys hold a large share of the facts.

When the dimension's estimated size is under the session's broadcast
threshold, it is broadcast: every task joins its own fact rows and no key can
be hot. Otherwise a hot key (one listing with a third of all reviews) would
put all of its fact rows into one shuffle partition of an ordinary join. Here the keys are
counted first, with partial aggregation before the shuffle and only the key
column read. A key holding more than ``1 / max_hot_keys`` of all fact rows
is hot, and its fact rows are dealt into pieces of about that size. Its dimension row
is copied once for each piece, which makes at most ``2 * max_hot_keys`` copies in all.
One shuffle join by key and piece then serves hot and other keys alike, so the
facts are read in full once.

Arriving rows of a stream can't be counted ahead. There every dimension row is
copied a fixed number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 1000
STREAM_COPIES = 16


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``, the figure Spark's own broadcast
    choice uses. For file scans it is the size of the compressed files scaled to the columns
    read, so the decoded rows can take several times as much. -1 when the
    session offers no estimate, which rules out the broadcast."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except AttributeError:
        # No plan statistics in this kind of session: treat the size as unknown.
        return -1
    return size if isinstance(size, int) else int(size.toString())


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (-1 when broadcasting is off)."""
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    units = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
    text = value.strip().lower().rstrip("b") or "0"
    if text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def hot_keys(facts: DataFrame, key: str, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """``(key, pieces)`` of the keys holding more than ``1 / max_hot_keys`` of the rows.

    At most ``max_hot_keys`` rows by construction. ``pieces`` is the number of
    parts of at most that share which the key's rows make. Null keys never join, so
    they are not counted as hot.
    """
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("_n") * max_hot_keys > F.col("_total"))
            .select(key, F.ceil(F.col("_n") * max_hot_keys / F.col("_total")).alias("pieces")))


def _fits_broadcast(dimension: DataFrame) -> bool:
    return 0 <= estimated_bytes(dimension) <= broadcast_limit(dimension)


def _join_pieces(facts: DataFrame, dimension: DataFrame, fact_key: str, dimension_key: str, how: str,
                 fact_pieces: Column, copies: Column, dealt_by: list[str]) -> DataFrame:
    """Join each fact row to one of the ``copies`` of its dimension row, chosen by the columns ``dealt_by``."""
    dealt = facts.withColumn("_piece", F.pmod(F.xxhash64(*dealt_by), fact_pieces))
    copied = dimension.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    condition = (F.col(fact_key) == F.col(dimension_key)) & (F.col("_piece") == F.col("_copy"))
    return dealt.join(copied, condition, how).drop("_piece", "_copy")


def join_facts_to_dimension(facts: DataFrame, dimension: DataFrame, fact_key: str,
                            dimension_key: str, how: str = "inner",
                            max_hot_keys: int = DEFAULT_MAX_HOT_KEYS, counted: DataFrame | None = None) -> DataFrame:
    """``facts`` joined (``inner`` or ``left``) to ``dimension`` on ``fact_key == dimension_key``.

    The same rows as ``facts.join(dimension, fact_key == dimension_key, how)``:
    a broadcast join when the dimension is estimated under the broadcast
    threshold, else one shuffle join in which hot keys are cut into pieces (see the module notes).
    The two key columns must have different names. Keys are counted in ``counted``
    where given: the table that ``facts`` were derived from, if that is cheaper to read.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if _fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), F.col(fact_key) == F.col(dimension_key), how)
    hot = F.broadcast(hot_keys(facts if counted is None else counted, fact_key, max_hot_keys)
                      .select(F.col(fact_key).alias("_hot_key"), F.col("pieces").alias("_pieces")))
    tagged = facts.join(hot, F.col(fact_key) == F.col("_hot_key"), "left").drop("_hot_key")
    hot_dimension = dimension.join(hot, F.col(dimension_key) == F.col("_hot_key"), "left").drop("_hot_key")
    # Rows without a key match nothing, and a left join keeps them: any piece will do.
    fact_pieces = F.when(F.col(fact_key).isNull(), max_hot_keys).otherwise(F.coalesce("_pieces", F.lit(1)))
    return _join_pieces(tagged, hot_dimension, fact_key, dimension_key, how, fact_pieces,
                        F.coalesce("_pieces", F.lit(1)), facts.columns).drop("_pieces")


def join_stream_to_dimension(arriving: DataFrame, dimension: DataFrame, key: str, dimension_key: str,
                             dealt_by: list[str], copies: int = STREAM_COPIES) -> DataFrame:
    """Arriving rows joined to a fixed ``dimension`` on ``key == dimension_key``.

    The dimension is broadcast if it is small enough. Otherwise the rows of each key are
    dealt over ``copies`` tasks by the columns ``dealt_by``, so that no key keeps a whole batch in one task.
    """
    if _fits_broadcast(dimension):
        return arriving.join(F.broadcast(dimension), F.col(key) == F.col(dimension_key))
    return _join_pieces(arriving, dimension, key, dimension_key, "inner", F.lit(copies), F.lit(copies).cast("long"), dealt_by)
