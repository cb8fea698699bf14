SELECT * FROM stub_players
