-- What is known before delivery as z-scores, and indicators of all but the first state and category.
-- uses: delivery_dataset
WITH numbers AS (
    SELECT order_id, feature, x::DOUBLE AS x
    FROM (
        UNPIVOT delivery_dataset
        ON promised_delivery_days, approval_days, carrier_sla_days, order_item_count, product_count,
            seller_count, multiple_sellers, order_total_price, order_total_freight, avg_item_price,
            total_weight_g, total_volume_cm3, order_density_g_cm3, customer_lat, customer_lng, seller_lat,
            seller_lng, distance_km, seller_customer_same_state
        INTO NAME feature VALUE x
    )
)
SELECT
    order_id,
    feature,
    if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS value
FROM numbers
WINDOW w AS (PARTITION BY feature)
UNION ALL
SELECT order_id, name || '_' || level, 1
FROM (UNPIVOT delivery_dataset ON customer_state, seller_state, primary_category INTO NAME name VALUE level)
QUALIFY level > min(level) OVER (PARTITION BY name)
