SELECT DISTINCT feed_seq, minutes, (MIN <> '' AND minutes IS NULL) AS malformed FROM minutes_parsed
