SELECT game_id, status, reason FROM decisions
