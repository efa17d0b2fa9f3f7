-- Orders per month of purchase, with no month skipped.
-- uses: monthly_order_counts
SELECT month_end, order_count
FROM monthly_order_counts
