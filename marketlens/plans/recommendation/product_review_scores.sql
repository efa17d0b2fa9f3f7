-- Every review of a delivered order, counted once for every unit in that order.
SELECT product_id, avg(review_score) AS avg_review_score, count(review_score) AS review_count
FROM order_items
JOIN market_orders USING (order_id)
JOIN order_reviews USING (order_id)
WHERE order_status = 'delivered'
GROUP BY product_id
