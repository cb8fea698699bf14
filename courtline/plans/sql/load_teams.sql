SELECT team_id, team_name, abbreviation, conference, division FROM teams
