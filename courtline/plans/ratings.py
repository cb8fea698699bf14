"""Team strength from the margins of games, judged with the strength of the opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.selection import first_by_seq

_SOLVED = "season string, league_id string, team_id long, games long, base double, edge double, balance long"


def _solve_league(pairings: pd.DataFrame) -> pd.DataFrame:
    """For the teams of one league and season: their ratings without a home edge, and what a point of it takes off."""
    teams, place = np.unique(pairings[["home", "away"]], return_inverse=True)
    home, away = place.reshape(-1, 2).T
    n, margin = pairings["n"].to_numpy(float), pairings["margin"].to_numpy(float)
    games = np.bincount(home, n, len(teams)) + np.bincount(away, n, len(teams))
    balance = np.bincount(home, n, len(teams)) - np.bincount(away, n, len(teams))
    system = np.diag(games + 1.0)
    np.add.at(system, (home, away), -n)
    np.add.at(system, (away, home), -n)
    sums = np.bincount(home, margin, len(teams)) - np.bincount(away, margin, len(teams))
    base, edge = np.linalg.solve(system, np.stack([sums, balance], axis=1)).T
    return pd.DataFrame({
        "season": pairings["season"].iloc[0], "league_id": pairings["league_id"].iloc[0], "team_id": teams,
        "games": games.astype(np.int64), "base": base, "edge": edge, "balance": balance.astype(np.int64)})


def team_power_ranking(games: DataFrame, team_list: DataFrame) -> DataFrame:
    """Each team's rating in points and its rank within its league and season.

    The ratings and one home edge per season minimise the squared errors of all home margins plus the squared ratings.
    Games are summed by pairing first.  Teams play within their league, so each league is a small system of equations;
    the home edge, which all leagues of a season share, follows from their solutions.
    """
    leagues = first_by_seq(team_list, ["id"], ["league_id"]).select(F.col("id").alias("home"), "league_id")
    pairings = games.groupBy("season", F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("home_score").cast("long") - F.col("away_score")).alias("margin")).join(leagues, "home")
    solved = pairings.groupBy("season", "league_id").applyInPandas(_solve_league, _SOLVED)
    totals = pairings.groupBy("season").agg(F.sum("n").alias("all_games"), F.sum("margin").alias("all_margins"))
    edges = solved.groupBy("season").agg(F.sum(F.col("balance") * F.col("base")).alias("of_base"), F.sum(F.col("balance") * F.col("edge")).alias("of_edge"))
    home_edge = totals.join(edges, "season").select(
        "season", ((F.col("all_margins") - F.col("of_base")) / (F.col("all_games") - F.col("of_edge"))).alias("home_edge"))
    rated = solved.join(home_edge, "season").withColumn("rating", F.col("base") - F.col("home_edge") * F.col("edge"))
    order = Window.partitionBy("season", "league_id").orderBy(F.desc("rating"), "team_id")
    return rated.select("season", "league_id", "team_id", "games", "rating", F.row_number().over(order).cast("int").alias("rank"))
