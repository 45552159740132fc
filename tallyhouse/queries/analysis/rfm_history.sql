-- The customers scored on all fact lines (days_back 0), and on those up to 365 days before the last.
WITH known_then AS (
    SELECT *, invoice_ts::DATE AS day, max(invoice_ts::DATE) OVER (PARTITION BY days_back) AS today
    FROM (SELECT *, unnest([0, 365]) AS days_back FROM fact_sales)
    WHERE invoice_ts::DATE + days_back <= (SELECT max(invoice_ts)::DATE FROM fact_sales)
), customers AS (
    SELECT days_back, customer_key, min(day) AS first_order_date, max(day) AS last_order_date,
           (max(day) - min(day))::INTEGER AS tenure_days, min(today - day)::INTEGER AS recency_days,
           count(DISTINCT invoice_no) AS frequency_orders, round(sum(line_revenue), 2) AS monetary_revenue,
           round((sum(line_revenue) / count(DISTINCT invoice_no))::DECIMAL(38, 8), 2) AS avg_order_value
    FROM known_then
    GROUP BY ALL
    HAVING customer_key <> -1 AND sum(line_revenue) > 0
)
SELECT *, (ntile(5) OVER (PARTITION BY days_back ORDER BY recency_days DESC, customer_key))::INTEGER AS r_score,
       (ntile(5) OVER (PARTITION BY days_back ORDER BY frequency_orders, customer_key))::INTEGER AS f_score,
       (ntile(5) OVER (PARTITION BY days_back ORDER BY monetary_revenue, customer_key))::INTEGER AS m_score,
       concat(r_score, f_score, m_score) AS rfm_cell,
       CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
            WHEN least(r_score, f_score) >= 3 THEN 'Loyal'
            WHEN r_score >= 4 THEN 'New / Promising'
            WHEN r_score = 3 THEN 'Needs Attention'
            WHEN least(f_score, m_score) >= 4 THEN 'At Risk - High Value'
            WHEN f_score >= 3 THEN 'At Risk'
            ELSE if(r_score = 1, 'Lost', 'Hibernating') END AS rfm_segment
FROM customers
