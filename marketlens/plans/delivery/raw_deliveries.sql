-- The delivery table before cleaning.
-- uses: delivery_durations, order_baskets, order_primary_choices, order_distances
SELECT
    * EXCLUDE (customer_zip_code_prefix),
    repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix AS customer_zip_code_prefix,
    CASE
        WHEN last_shipping_limit_date < order_purchase_timestamp THEN 0
        ELSE epoch(last_shipping_limit_date - order_purchase_timestamp) / 86400
    END AS carrier_sla_days
FROM delivery_durations
JOIN market_orders USING (order_id)
JOIN customers USING (customer_id)
JOIN order_baskets USING (order_id)
JOIN order_primary_choices USING (order_id)
JOIN order_distances USING (order_id)
