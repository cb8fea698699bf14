"""Row selection by arrival order.

Feeds repeat rows (exact copies share a ``feed_seq``) and re-deliver changed
rows later.  "Lowest ``feed_seq`` per key wins" is expressed as a partial
aggregate (``min_by``), so a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of mostly different keys that one task groups; it keeps up to some 250 bytes in memory for each.
ROWS_PER_TASK = 500_000


def dealing(rows: DataFrame, keys) -> list:
    """Arguments for ``repartition`` that deal ``rows`` out by ``keys`` for grouping in memory.

    Many rows get a number of tasks that follows from theirs: left to itself, Spark joins tasks by their
    compressed size, and the groups of such a task may not fit into memory.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    if tasks < 2:
        return list(keys)
    return [max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys]


def first_by_seq(df: DataFrame, keys, cols, seq: str = "feed_seq") -> DataFrame:
    """One row per key: the values of its row with the lowest ``seq``.

    Each column is an aggregate of its own, so Spark leaves out those that are not used, and picks
    of numbers alone need no sorting.
    """
    keys = list(keys)
    cols = [c for c in cols if c not in (*keys, seq)]
    picked = [F.min_by(c, seq).alias(c) for c in cols]
    if seq not in keys:
        picked.append(F.min(seq).alias(seq))
    return df.groupBy(*keys).agg(*picked) if picked else df.select(*keys).distinct()


def distinct_rows(df: DataFrame, seq: str = "feed_seq") -> DataFrame:
    """Drop exact repeats: rows equal in ``seq`` are copies of one delivery."""
    return df.dropDuplicates([seq])


def count_distinct_seq(seq: str = "feed_seq") -> Column:
    """Number of distinct deliveries in a group.

    Planned as a two-level aggregate (first by group and delivery, then by
    group), so neither copies nor a large group are ever held in one buffer.
    """
    return F.count_distinct(F.col(seq))
