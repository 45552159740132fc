-- The feed's rows by outcome.
SELECT outcome, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(24, 4) AS revenue
FROM feed_outcomes
GROUP BY ALL
UNION ALL
SELECT 'duplicate_row', (SELECT count(*) FROM feed_lines) - count(*), 0 FROM feed_outcomes
