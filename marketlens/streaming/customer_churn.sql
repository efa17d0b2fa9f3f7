-- Each customer's delivered orders, last purchase and churn label.
SELECT *, if(recency_days > 180, 1, 0) AS churn
FROM (
    SELECT *, floor(epoch(max(last_purchase) OVER () - last_purchase) / 86400)::BIGINT AS recency_days
    FROM (
        SELECT customer_unique_id, count(*) AS frequency, max(order_purchase_timestamp) AS last_purchase
        FROM market_orders JOIN customers USING (customer_id)
        WHERE order_status = 'delivered'
        GROUP BY customer_unique_id
    )
)
