SELECT l.game_id, l.player_id, l.game_date, r.team_id AS roster_team_id, l.team_id AS played_team_id,
       CASE r.team_id WHEN l.home_team_id THEN 1 WHEN l.away_team_id THEN 0 END AS is_home
FROM lines l LEFT JOIN roster_checked r
     ON r.reason IS NULL AND r.PLAYER_ID = l.player_id AND epoch_us(r.fetched_at) < epoch_us(CAST(l.game_date AS TIMESTAMP))
QUALIFY row_number() OVER (PARTITION BY l.game_id, l.player_id ORDER BY r.fetched_at DESC NULLS LAST, r.feed_seq DESC) = 1
