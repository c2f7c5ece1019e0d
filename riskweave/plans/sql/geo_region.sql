-- First two characters of every operation's geohash as stored.
SELECT uid, split, day, geo_code, substr(geo_code, 1, 2) AS geo_region FROM op_log
