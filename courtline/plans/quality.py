"""Data-quality rules of the relational model: keys, required columns, references.

Parquet enforces none of them, so they run as one reporting job.  References
are counted per value before they are joined, so a hot key such as the guest
player id is combined map-side and never reaches one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.selection import dealing

# (table, key columns) that must be unique and not NULL.
PRIMARY_KEYS = (
    ("teams", ("team_id",)),
    ("players", ("player_id",)),
    ("games", ("game_id",)),
    ("player_game_stats", ("stat_id",)),
    ("player_game_stats", ("game_id", "player_id")),
    ("team_game_stats", ("stat_id",)),
    ("team_game_stats", ("game_id", "team_id")),
)

NOT_NULL = (
    ("teams", "team_name"),
    ("players", "player_name"),
    ("games", "game_date"),
)

# (child table, column, parent table, parent key); a NULL reference is valid.
FOREIGN_KEYS = (
    ("players", "team_id", "teams", "team_id"),
    ("games", "home_team_id", "teams", "team_id"),
    ("games", "away_team_id", "teams", "team_id"),
    ("team_game_stats", "team_id", "teams", "team_id"),
    ("player_game_stats", "player_id", "players", "player_id"),
    ("player_game_stats", "game_id", "games", "game_id"),
    ("team_game_stats", "game_id", "games", "game_id"),
)


def _column_rules(table: str, rows: DataFrame) -> DataFrame:
    """All rules on missing values of one table, counted in one scan."""
    keys = [key for name, key in PRIMARY_KEYS if name == table]
    columns = [("(" + ", ".join(key) + ")", key) for key in keys] + [(col, (col,)) for name, col in NOT_NULL if name == table]
    counts = rows.agg(*[F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])).alias(f"_{i}")
                        for i, (_, cols) in enumerate(columns)])
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(f"{table}.{name} not null").alias("rule_name"), F.col(f"_{i}").alias("violations"))
        for i, (name, _) in enumerate(columns)])))


def _rule(table: str, rule: str, broken: DataFrame) -> DataFrame:
    """The rows of ``broken (count)`` summed up as one rule's violations."""
    return broken.agg(F.sum("count").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"{table}.{rule}").alias("rule_name"), "violations")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken rule: table, rule and the number of violating rows."""
    parts = [_column_rules(name, tables[name]) for name in dict.fromkeys(table for table, _ in PRIMARY_KEYS)]
    for table, key in PRIMARY_KEYS:
        # Nearly all keys differ, so they are dealt out before they are counted.
        keys = tables[table].select(*key).dropna().repartition(*dealing(tables[table], key))
        parts.append(_rule(table, f"({', '.join(key)}) unique", keys.groupBy(*key).count().where(F.col("count") > 1)))
    for child, col, parent, pkey in FOREIGN_KEYS:
        per_value = tables[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_ref")).count()
        known = tables[parent].select(F.col(pkey).alias("_ref")).hint("shuffle_hash")
        parts.append(_rule(child, f"{col} -> {parent}", per_value.join(known, "_ref", "left_anti")))
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)
