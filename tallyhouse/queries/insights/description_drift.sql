-- The spellings of the codes that have several.
SELECT code AS stock_code, place::INTEGER AS spelling_rank, spelling AS description, line_count,
       line_count / sum(line_count) OVER (PARTITION BY code) AS line_share, first_seen, last_seen
FROM ranked_spellings
QUALIFY max(place) OVER (PARTITION BY code) > 1
