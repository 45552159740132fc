-- The descriptions with the ten highest revenues under each slicer state.
SELECT selection_id, description, sum(line_revenue) AS net_revenue,
       (dense_rank() OVER (PARTITION BY selection_id ORDER BY net_revenue DESC))::INTEGER AS revenue_rank
FROM sliced_sales
WHERE in_years
GROUP BY selection_id, description
QUALIFY revenue_rank <= 10
