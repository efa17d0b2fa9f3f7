-- What is in each order.
-- uses: items_without_nan, translated_products
SELECT
    order_id,
    count(*) AS order_item_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT seller_id) AS seller_count,
    if(seller_count > 1, 1, 0) AS multiple_sellers,
    coalesce(sum(price), 0) AS order_total_price,
    coalesce(sum(freight_value), 0) AS order_total_freight,
    avg(price) AS avg_item_price,
    coalesce(sum(product_weight_g), 0) AS total_weight_g,
    coalesce(sum(product_length_cm * product_height_cm * product_width_cm), 0) AS total_volume_cm3,
    total_weight_g / nullif(total_volume_cm3, 0) AS order_density_g_cm3,
    max(shipping_limit_date) AS last_shipping_limit_date
FROM items_without_nan LEFT JOIN translated_products USING (product_id)
GROUP BY order_id
