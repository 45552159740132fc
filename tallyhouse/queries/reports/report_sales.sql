-- The lines that the report pages show, with their customers' segments.
SELECT s.*, rfm_segment FROM described_sales s LEFT JOIN customer_rfm USING (customer_key) WHERE is_complete_month
