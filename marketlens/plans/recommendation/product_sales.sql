-- Each product's delivered sales.
-- uses: items_without_nan
SELECT
    product_id,
    avg(price) AS avg_price,
    coalesce(sum(price), 0) AS total_revenue,
    avg(freight_value) AS avg_freight,
    count(DISTINCT order_id) AS total_orders,
    count(price) AS total_items_sold
FROM items_without_nan JOIN market_orders USING (order_id)
WHERE order_status = 'delivered'
GROUP BY product_id
