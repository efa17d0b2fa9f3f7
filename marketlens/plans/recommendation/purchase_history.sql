-- One row per delivered unit of a known customer.
-- uses: items_without_nan, translated_products
SELECT customer_unique_id, product_id, category, price
FROM items_without_nan
JOIN market_orders USING (order_id)
JOIN customers USING (customer_id)
LEFT JOIN translated_products USING (product_id)
WHERE order_status = 'delivered'
