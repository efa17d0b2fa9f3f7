-- Actual, promised and approval days of the deliveries with a usable timeline.
SELECT
    order_id,
    epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_days,
    epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400 AS promised_delivery_days,
    epoch(order_approved_at - order_purchase_timestamp) / 86400 AS approval_days,
    delivery_days - promised_delivery_days AS delay_days,
    if(order_delivered_customer_date > order_estimated_delivery_date, 1, 0) AS is_late
FROM market_orders
WHERE order_status = 'delivered'
    AND order_delivered_customer_date >= order_purchase_timestamp
    AND order_approved_at IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
