-- The cleaned delivery table.
-- A column that is at least half null has no fill value and becomes wholly null.
-- uses: raw_deliveries
WITH texts AS (
    SELECT name, value, count(*) AS n
    FROM (
        UNPIVOT raw_deliveries
        ON customer_zip_code_prefix, customer_city, customer_state, seller_zip_code_prefix, seller_city,
            seller_state, primary_category
        INTO NAME name VALUE value
    )
    GROUP BY ALL
),
commonest AS (
    SELECT name, first(value ORDER BY n DESC, value) AS value
    FROM texts
    GROUP BY name
    HAVING sum(n) > (SELECT count(*) / 2 FROM raw_deliveries)
),
fill AS (
    SELECT
        if(count(carrier_sla_days) > count(*) / 2, median(carrier_sla_days), NULL) AS carrier_sla_days,
        if(count(avg_item_price) > count(*) / 2, median(avg_item_price), NULL) AS avg_item_price,
        if(count(order_density_g_cm3) > count(*) / 2, median(order_density_g_cm3), NULL) AS order_density_g_cm3,
        if(count(customer_lat) > count(*) / 2, median(customer_lat), NULL) AS customer_lat,
        if(count(customer_lng) > count(*) / 2, median(customer_lng), NULL) AS customer_lng,
        if(count(seller_lat) > count(*) / 2, median(seller_lat), NULL) AS seller_lat,
        if(count(seller_lng) > count(*) / 2, median(seller_lng), NULL) AS seller_lng,
        if(count(distance_km) > count(*) / 2, median(distance_km), NULL) AS distance_km,
        (SELECT value FROM commonest WHERE name = 'customer_zip_code_prefix') AS customer_zip_code_prefix,
        (SELECT value FROM commonest WHERE name = 'customer_city') AS customer_city,
        (SELECT value FROM commonest WHERE name = 'customer_state') AS customer_state,
        (SELECT value FROM commonest WHERE name = 'seller_zip_code_prefix') AS seller_zip_code_prefix,
        (SELECT value FROM commonest WHERE name = 'seller_city') AS seller_city,
        (SELECT value FROM commonest WHERE name = 'seller_state') AS seller_state,
        (SELECT value FROM commonest WHERE name = 'primary_category') AS primary_category
    FROM raw_deliveries
)
SELECT
    raw.order_id,
    raw.delivery_days,
    raw.promised_delivery_days,
    raw.delay_days,
    raw.is_late,
    raw.approval_days,
    if(fill.carrier_sla_days IS NULL, NULL, coalesce(raw.carrier_sla_days, fill.carrier_sla_days)) AS carrier_sla_days,
    raw.order_item_count,
    raw.product_count,
    raw.seller_count,
    raw.multiple_sellers,
    raw.order_total_price,
    raw.order_total_freight,
    if(fill.avg_item_price IS NULL, NULL, coalesce(raw.avg_item_price, fill.avg_item_price)) AS avg_item_price,
    raw.total_weight_g,
    raw.total_volume_cm3,
    if(fill.order_density_g_cm3 IS NULL, NULL, coalesce(raw.order_density_g_cm3, fill.order_density_g_cm3))
        AS order_density_g_cm3,
    if(fill.customer_zip_code_prefix IS NULL, NULL,
        coalesce(raw.customer_zip_code_prefix, fill.customer_zip_code_prefix))
        AS customer_zip_code_prefix,
    if(fill.customer_city IS NULL, NULL, coalesce(raw.customer_city, fill.customer_city)) AS customer_city,
    if(fill.customer_state IS NULL, NULL, coalesce(raw.customer_state, fill.customer_state)) AS customer_state,
    if(fill.seller_zip_code_prefix IS NULL, NULL, coalesce(raw.seller_zip_code_prefix, fill.seller_zip_code_prefix))
        AS seller_zip_code_prefix,
    if(fill.seller_city IS NULL, NULL, coalesce(raw.seller_city, fill.seller_city)) AS seller_city,
    if(fill.seller_state IS NULL, NULL, coalesce(raw.seller_state, fill.seller_state)) AS seller_state,
    if(fill.primary_category IS NULL, NULL, coalesce(raw.primary_category, fill.primary_category)) AS primary_category,
    if(fill.customer_lat IS NULL, NULL, coalesce(raw.customer_lat, fill.customer_lat)) AS customer_lat,
    if(fill.customer_lng IS NULL, NULL, coalesce(raw.customer_lng, fill.customer_lng)) AS customer_lng,
    if(fill.seller_lat IS NULL, NULL, coalesce(raw.seller_lat, fill.seller_lat)) AS seller_lat,
    if(fill.seller_lng IS NULL, NULL, coalesce(raw.seller_lng, fill.seller_lng)) AS seller_lng,
    if(fill.distance_km IS NULL, NULL, coalesce(raw.distance_km, fill.distance_km)) AS distance_km,
    raw.seller_customer_same_state
FROM raw_deliveries AS raw, fill
