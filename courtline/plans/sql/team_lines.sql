, lines AS (
    SELECT k.game_id, g.game_date, g.season, g.home_team_id, g.away_team_id, k.PLAYER_ID AS player_id, k.TEAM_ID AS team_id,
           coalesce(TRY_CAST(CASE WHEN isnan(k.PTS) THEN NULL ELSE k.PTS END AS INTEGER), 0) AS points
    FROM kept_box k JOIN games g USING (game_id)
),
sides AS (
    SELECT game_id, game_date, 'home' AS side, home_team_id AS team_id, home_score AS score, away_score AS allowed FROM games
    UNION ALL
    SELECT game_id, game_date, 'away', away_team_id, away_score, home_score FROM games
)
