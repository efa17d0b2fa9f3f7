-- Both ends of each order, and the great-circle distance between them.
-- uses: order_primary_choices, postal_centroids
SELECT
    order_id,
    buyer.latitude AS customer_lat,
    buyer.longitude AS customer_lng,
    seller.latitude AS seller_lat,
    seller.longitude AS seller_lng,
    2 * 6371 * asin(sqrt(
        sin(radians(customer_lat - seller_lat) / 2) ** 2
        + cos(radians(seller_lat)) * cos(radians(customer_lat)) * sin(radians(customer_lng - seller_lng) / 2) ** 2
    )) AS distance_km,
    if(seller_state = customer_state, 1, 0) AS seller_customer_same_state
FROM market_orders
JOIN customers USING (customer_id)
JOIN order_primary_choices USING (order_id)
LEFT JOIN postal_centroids AS buyer
    ON buyer.zip_code_prefix = repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix
LEFT JOIN postal_centroids AS seller ON seller.zip_code_prefix = seller_zip_code_prefix
