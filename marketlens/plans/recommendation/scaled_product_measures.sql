-- Every number column of the product table as z-scores.
-- uses: product_dataset
WITH numbers AS (
    SELECT product_id, feature, x::DOUBLE AS x
    FROM (
        UNPIVOT product_dataset
        ON product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_photo_count,
            product_warranty_months, avg_price, total_revenue, avg_freight, total_orders, total_items_sold,
            avg_review_score, review_count
        INTO NAME feature VALUE x
    )
)
SELECT
    product_id,
    feature,
    if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS value
FROM numbers
WINDOW w AS (PARTITION BY feature)
