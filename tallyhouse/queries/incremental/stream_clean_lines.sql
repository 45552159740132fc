-- The distinct loadable lines of the feed.
SELECT * EXCLUDE (amount, outcome), amount::DECIMAL(14, 4) AS line_revenue,
       starts_with(invoice_no, 'C') OR quantity < 0 AS is_return
FROM feed_outcomes
WHERE outcome = 'kept'
