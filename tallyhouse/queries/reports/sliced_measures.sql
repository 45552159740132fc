-- The headline measures under each slicer state.
WITH selected AS (
    SELECT selection_id, sum(line_revenue) AS net_revenue, nullif(count(DISTINCT sale_invoice), 0) AS total_orders,
           nullif(count(DISTINCT known_customer), 0) AS active_customers,
           net_revenue / total_orders AS avg_order_value, abs(sum(returned)) / sum(sold) AS return_rate
    FROM sliced_sales
    WHERE in_years
    GROUP BY selection_id
), totals AS (
    SELECT selection_id, nullif(sum(line_revenue), 0) AS total
    FROM report_sales
    JOIN slicer_selections ON (coalesce(len(sale_years), 0) = 0 OR list_contains(sale_years, year))
        AND (coalesce(len(segments), 0) = 0 OR list_contains(segments, rfm_segment))
    GROUP BY ALL
), repeats AS (
    SELECT selection_id, nullif(avg((frequency_orders > 1)::INTEGER), 0) AS repeat_rate
    FROM customer_rfm
    JOIN slicer_selections ON coalesce(len(segments), 0) = 0 OR list_contains(segments, rfm_segment)
    GROUP BY ALL
)
SELECT selection_id, selected.* EXCLUDE (selection_id), net_revenue / total AS share_of_total, repeat_rate
FROM slicer_selections
LEFT JOIN selected USING (selection_id)
LEFT JOIN totals USING (selection_id)
LEFT JOIN repeats USING (selection_id)
