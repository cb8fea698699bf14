, latest AS (
    SELECT k.game_id, k.PLAYER_ID AS player_id, m.minutes AS minutes_played, k.PTS, k.REB, k.AST, k.STL, k.BLK, k."TO", k.PLUS_MINUS
    FROM played k LEFT JOIN (SELECT DISTINCT feed_seq, minutes FROM minutes_parsed) m USING (feed_seq)
    WHERE k.PLAYER_ID <> 1999999
    QUALIFY row_number() OVER (PARTITION BY k.game_id, k.PLAYER_ID ORDER BY k.feed_seq DESC) = 1
),
paired AS (
    SELECT s.game_id, s.player_id, unnest([
        {'stat': 'minutes_played', 'old_value': CAST(s.minutes_played AS DOUBLE), 'new_value': CAST(n.minutes_played AS DOUBLE)},
        {'stat': 'points', 'old_value': s.points, 'new_value': CASE WHEN isnan(n.PTS) THEN 0 ELSE coalesce(n.PTS, 0) END},
        {'stat': 'rebounds', 'old_value': s.rebounds, 'new_value': CASE WHEN isnan(n.REB) THEN 0 ELSE coalesce(n.REB, 0) END},
        {'stat': 'assists', 'old_value': s.assists, 'new_value': CASE WHEN isnan(n.AST) THEN 0 ELSE coalesce(n.AST, 0) END},
        {'stat': 'steals', 'old_value': s.steals, 'new_value': CASE WHEN isnan(n.STL) THEN 0 ELSE coalesce(n.STL, 0) END},
        {'stat': 'blocks', 'old_value': s.blocks, 'new_value': CASE WHEN isnan(n.BLK) THEN 0 ELSE coalesce(n.BLK, 0) END},
        {'stat': 'turnovers', 'old_value': s.turnovers, 'new_value': CASE WHEN isnan(n."TO") THEN 0 ELSE coalesce(n."TO", 0) END},
        {'stat': 'plus_minus', 'old_value': s.plus_minus, 'new_value': CASE WHEN isnan(n.PLUS_MINUS) THEN 0 ELSE coalesce(n.PLUS_MINUS, 0) END}
    ], recursive := true)
    FROM player_game_stats s JOIN latest n USING (game_id, player_id)
)
SELECT * FROM paired WHERE old_value IS DISTINCT FROM new_value
