-- One row per delivered order of a known customer.
-- uses: items_without_nan, order_payment_summary
WITH totals AS (
    SELECT
        order_id,
        coalesce(sum(price), 0) AS order_total_price,
        coalesce(sum(freight_value), 0) AS order_total_freight,
        count(*) AS order_item_count
    FROM items_without_nan
    GROUP BY order_id
),
scores AS (
    SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY order_id
)
SELECT
    order_id,
    customer_unique_id,
    customer_state,
    order_purchase_timestamp,
    order_total_price,
    order_total_freight,
    order_item_count,
    order_payment,
    order_installments,
    coalesce(payment_type, 'unknown') AS payment_type,
    review_score,
    floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::BIGINT AS delivery_days,
    if(order_delivered_customer_date > order_estimated_delivery_date, 1, 0) AS is_late
FROM market_orders
JOIN customers USING (customer_id)
LEFT JOIN totals USING (order_id)
LEFT JOIN order_payment_summary USING (order_id)
LEFT JOIN scores USING (order_id)
WHERE order_status = 'delivered'
