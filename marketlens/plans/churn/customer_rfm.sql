-- Each customer's recency, frequency, spend, reviews and delivery experience.
-- uses: order_facts
SELECT
    customer_unique_id,
    floor(epoch(max(max(order_purchase_timestamp)) OVER () - max(order_purchase_timestamp)) / 86400)::BIGINT
        AS recency_days,
    count(*) AS frequency,
    coalesce(sum(order_total_price), 0) AS monetary_total,
    avg(order_total_price) AS monetary_avg,
    avg(order_total_freight) AS avg_freight,
    avg(review_score) AS avg_review_score,
    count(review_score) AS review_count,
    avg(order_installments) AS avg_installments,
    avg(delivery_days) AS avg_delivery_days,
    sum(is_late)::BIGINT AS late_deliveries,
    coalesce(sum(order_item_count), 0)::BIGINT AS total_items,
    first(customer_state ORDER BY order_purchase_timestamp, order_id) FILTER (customer_state IS NOT NULL)
        AS customer_state
FROM order_facts
GROUP BY customer_unique_id
