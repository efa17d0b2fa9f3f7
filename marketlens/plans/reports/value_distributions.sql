-- Counts and shares of order statuses, review scores, churn labels and late deliveries.
-- uses: churn_dataset, delivery_dataset
WITH observed AS (
    SELECT 'order_status' AS subject, order_status AS value FROM market_orders
    UNION ALL
    SELECT 'review_score', review_score::VARCHAR FROM order_reviews
    UNION ALL
    SELECT 'churn', churn::VARCHAR FROM churn_dataset
    UNION ALL
    SELECT 'is_late', is_late::VARCHAR FROM delivery_dataset
)
SELECT subject, value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share
FROM observed
WHERE value IS NOT NULL
GROUP BY subject, value
