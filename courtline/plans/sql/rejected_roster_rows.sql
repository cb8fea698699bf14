SELECT feed_seq, player_id, reason FROM rejected_rosters
