-- All and delivered orders per month of purchase, with no month skipped.
WITH counts AS (
    SELECT
        date_trunc('month', order_purchase_timestamp) AS month_start,
        count(*) AS placed,
        count(*) FILTER (order_status = 'delivered') AS delivered
    FROM market_orders
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start FROM counts
)
SELECT last_day(month_start) AS month_end, coalesce(placed, 0) AS order_count, coalesce(delivered, 0) AS delivered_count
FROM calendar LEFT JOIN counts USING (month_start)
