-- The stored tables of one season load, stated over the raw feeds.
-- Views expected: team_list, rosters, game_list, player_box, team_box.
teams AS (
    SELECT id AS team_id, full_name AS team_name, abbreviation,
           CAST(NULL AS VARCHAR) AS conference, CAST(NULL AS VARCHAR) AS division
    FROM team_list
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq) = 1
),
roster_checked AS (
    SELECT r.*,
        CASE
            WHEN NOT coalesce(WEIGHT IS NULL OR WEIGHT = '' OR regexp_full_match(WEIGHT, '[0-9]+'), false) THEN 'invalid weight'
            WHEN NOT coalesce(BIRTH_DATE IS NULL OR BIRTH_DATE = ''
                 OR (regexp_full_match(BIRTH_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_strptime(BIRTH_DATE, '%Y-%m-%d') IS NOT NULL)
                 OR (regexp_full_match(BIRTH_DATE, '[A-Za-z]{3} [0-9]{2}, [0-9]{4}')
                     AND try_strptime(upper(substr(BIRTH_DATE, 1, 1)) || lower(substr(BIRTH_DATE, 2, 2))
                                      || substr(BIRTH_DATE, 4), '%b %d, %Y') IS NOT NULL), false)
                THEN 'invalid birth date'
            WHEN r.team_id IS NULL OR r.team_id NOT IN (SELECT team_id FROM teams) THEN 'unknown team'
        END AS reason
    FROM rosters r
),
roster_players AS (
    SELECT PLAYER_ID AS player_id, PLAYER AS player_name, team_id, POSITION AS position, HEIGHT AS height,
           TRY_CAST(nullif(WEIGHT, '') AS INTEGER) AS weight,
           CASE WHEN BIRTH_DATE = '' THEN NULL
                WHEN regexp_full_match(BIRTH_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(strptime(BIRTH_DATE, '%Y-%m-%d') AS DATE)
                ELSE CAST(strptime(upper(substr(BIRTH_DATE, 1, 1)) || lower(substr(BIRTH_DATE, 2, 2))
                                   || substr(BIRTH_DATE, 4), '%b %d, %Y') AS DATE)
           END AS birth_date
    FROM roster_checked
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY PLAYER_ID ORDER BY feed_seq) = 1
),
rejected_rosters AS (
    SELECT feed_seq, PLAYER_ID AS player_id, reason
    FROM roster_checked WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_seq) = 1
),
minutes_parsed AS (
    SELECT feed_seq, MIN,
        CASE
            WHEN MIN = '' THEN NULL
            WHEN contains(MIN, ':') THEN
                CASE WHEN len(string_split(MIN, ':')) = 2
                          AND regexp_full_match(split_part(MIN, ':', 1), '\s*[+-]?[0-9]+\s*')
                          AND regexp_full_match(split_part(MIN, ':', 2), '\s*[+-]?[0-9]+\s*')
                     THEN TRY_CAST(round(CAST(trim(split_part(MIN, ':', 1)) AS DOUBLE)
                                         + CAST(trim(split_part(MIN, ':', 2)) AS DOUBLE) / 60, 2) AS DECIMAL(6, 2))
                END
            WHEN regexp_full_match(MIN, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                THEN TRY_CAST(round(CAST(trim(MIN) AS DECIMAL(18, 6)), 2) AS DECIMAL(6, 2))
        END AS minutes
    FROM player_box
    WHERE MIN IS NOT NULL
),
game_rows AS (
    SELECT DISTINCT GAME_ID, GAME_DATE, MATCHUP, TEAM_ID, PTS, season, league_id, feed_seq FROM game_list
),
game_counts AS (
    SELECT GAME_ID AS game_id, count(*) AS n_rows FROM game_rows GROUP BY GAME_ID
),
home_rows AS (
    SELECT * FROM game_rows WHERE regexp_matches(MATCHUP, 'vs.')
    QUALIFY row_number() OVER (PARTITION BY GAME_ID ORDER BY feed_seq) = 1
),
away_rows AS (
    SELECT * FROM game_rows WHERE contains(MATCHUP, '@')
    QUALIFY row_number() OVER (PARTITION BY GAME_ID ORDER BY feed_seq) = 1
),
box_flags AS (
    SELECT b.game_id, count(*) AS box_rows,
           bool_or(b.MIN IS NOT NULL AND b.MIN <> '' AND m.minutes IS NULL) AS bad_minutes,
           bool_or(b.TEAM_ID NOT IN (SELECT team_id FROM teams)) AS bad_team
    FROM player_box b LEFT JOIN (SELECT DISTINCT feed_seq, minutes FROM minutes_parsed) m USING (feed_seq)
    GROUP BY b.game_id
),
team_box_flags AS (
    SELECT game_id, bool_or(TEAM_ID NOT IN (SELECT team_id FROM teams)) AS bad_team
    FROM team_box GROUP BY game_id
),
game_checks AS (
    SELECT c.game_id, c.n_rows, h.GAME_DATE AS home_date, h.season, h.league_id,
           h.TEAM_ID AS home_team_id, a.TEAM_ID AS away_team_id, h.PTS AS home_score, a.PTS AS away_score,
           CASE
               WHEN h.GAME_ID IS NULL THEN 'no home row'
               WHEN a.GAME_ID IS NULL THEN 'no away row'
               WHEN h.TEAM_ID NOT IN (SELECT team_id FROM teams) OR a.TEAM_ID NOT IN (SELECT team_id FROM teams)
                   THEN 'unknown team in game list'
               WHEN h.PTS IS NULL OR a.PTS IS NULL THEN 'missing points'
               WHEN NOT regexp_full_match(h.GAME_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    OR try_strptime(h.GAME_DATE, '%Y-%m-%d') IS NULL THEN 'invalid game date'
               WHEN bf.game_id IS NULL THEN 'no box score'
               WHEN bf.bad_minutes THEN 'malformed minutes'
               WHEN bf.bad_team THEN 'unknown team in player box score'
               WHEN coalesce(tf.bad_team, false) THEN 'unknown team in team box score'
           END AS failure
    FROM game_counts c
    LEFT JOIN home_rows h ON h.GAME_ID = c.game_id
    LEFT JOIN away_rows a ON a.GAME_ID = c.game_id
    LEFT JOIN box_flags bf ON bf.game_id = c.game_id
    LEFT JOIN team_box_flags tf ON tf.game_id = c.game_id
),
decisions AS (
    SELECT game_id,
           CASE WHEN n_rows <> 2 THEN 'skipped' WHEN failure IS NOT NULL THEN 'error' ELSE 'loaded' END AS status,
           CASE WHEN n_rows = 2 THEN failure END AS reason,
           CAST(try_strptime(home_date, '%Y-%m-%d') AS DATE) AS game_date, season, league_id,
           home_team_id, away_team_id, home_score, away_score
    FROM game_checks
),
games AS (
    SELECT game_id, game_date, season, home_team_id, away_team_id, home_score, away_score
    FROM decisions WHERE status = 'loaded'
),
played AS (
    SELECT b.* FROM player_box b
    WHERE b.MIN IS NOT NULL AND b.game_id IN (SELECT game_id FROM games)
),
kept_box AS (
    SELECT * FROM played
    QUALIFY row_number() OVER (PARTITION BY game_id, PLAYER_ID ORDER BY feed_seq) = 1
),
player_game_stats AS (
    SELECT k.game_id, k.PLAYER_ID AS player_id, m.minutes AS minutes_played,
           coalesce(TRY_CAST(CASE WHEN isnan(k.PTS) THEN NULL ELSE k.PTS END AS INTEGER), 0) AS points,
           coalesce(TRY_CAST(CASE WHEN isnan(k.REB) THEN NULL ELSE k.REB END AS INTEGER), 0) AS rebounds,
           coalesce(TRY_CAST(CASE WHEN isnan(k.AST) THEN NULL ELSE k.AST END AS INTEGER), 0) AS assists,
           coalesce(TRY_CAST(CASE WHEN isnan(k.STL) THEN NULL ELSE k.STL END AS INTEGER), 0) AS steals,
           coalesce(TRY_CAST(CASE WHEN isnan(k.BLK) THEN NULL ELSE k.BLK END AS INTEGER), 0) AS blocks,
           coalesce(TRY_CAST(CASE WHEN isnan(k."TO") THEN NULL ELSE k."TO" END AS INTEGER), 0) AS turnovers,
           coalesce(TRY_CAST(CASE WHEN isnan(k.PLUS_MINUS) THEN NULL ELSE k.PLUS_MINUS END AS INTEGER), 0) AS plus_minus
    FROM kept_box k
    LEFT JOIN (SELECT DISTINCT feed_seq, minutes FROM minutes_parsed) m USING (feed_seq)
),
stub_players AS (
    SELECT PLAYER_ID AS player_id, PLAYER_NAME AS player_name, TEAM_ID AS team_id,
           CAST(NULL AS VARCHAR) AS position, CAST(NULL AS VARCHAR) AS height,
           CAST(NULL AS INTEGER) AS weight, CAST(NULL AS DATE) AS birth_date
    FROM played
    WHERE PLAYER_ID NOT IN (SELECT player_id FROM roster_players)
    QUALIFY row_number() OVER (PARTITION BY PLAYER_ID ORDER BY feed_seq) = 1
),
players AS (
    SELECT * FROM roster_players UNION ALL SELECT * FROM stub_players
),
team_game_stats AS (
    SELECT game_id, TEAM_ID AS team_id, PTS AS points, REB AS rebounds, AST AS assists, "TO" AS turnovers,
           TRY_CAST(CASE WHEN isnan(FG_PCT) THEN NULL ELSE FG_PCT END AS DECIMAL(5, 3)) AS field_goal_pct,
           TRY_CAST(CASE WHEN isnan(FG3_PCT) THEN NULL ELSE FG3_PCT END AS DECIMAL(5, 3)) AS three_point_pct
    FROM team_box
    WHERE game_id IN (SELECT game_id FROM games)
    QUALIFY row_number() OVER (PARTITION BY game_id, TEAM_ID ORDER BY feed_seq) = 1
),
joined AS (
    SELECT s.game_id, s.player_id, p.player_name, p.team_id, g.game_date, g.season,
           g.home_team_id, g.away_team_id, s.minutes_played, s.points, s.rebounds, s.assists
    FROM player_game_stats s
    JOIN players p ON p.player_id = s.player_id
    JOIN games g ON g.game_id = s.game_id
)
