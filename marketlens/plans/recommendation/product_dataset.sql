-- The cleaned product table.
-- A column that is at least half null has no fill value and becomes wholly null.
-- uses: sold_products
WITH texts AS (
    SELECT name, value, count(*) AS n
    FROM (
        UNPIVOT sold_products
        ON category
        INTO NAME name VALUE value
    )
    GROUP BY ALL
),
commonest AS (
    SELECT name, first(value ORDER BY n DESC, value) AS value
    FROM texts
    GROUP BY name
    HAVING sum(n) > (SELECT count(*) / 2 FROM sold_products)
),
fill AS (
    SELECT
        if(count(product_weight_g) > count(*) / 2, median(product_weight_g), NULL) AS product_weight_g,
        if(count(product_length_cm) > count(*) / 2, median(product_length_cm), NULL) AS product_length_cm,
        if(count(product_height_cm) > count(*) / 2, median(product_height_cm), NULL) AS product_height_cm,
        if(count(product_width_cm) > count(*) / 2, median(product_width_cm), NULL) AS product_width_cm,
        if(count(product_photo_count) > count(*) / 2, median(product_photo_count), NULL) AS product_photo_count,
        if(count(product_warranty_months) > count(*) / 2, median(product_warranty_months), NULL)
            AS product_warranty_months,
        if(count(avg_price) > count(*) / 2, median(avg_price), NULL) AS avg_price,
        if(count(avg_freight) > count(*) / 2, median(avg_freight), NULL) AS avg_freight,
        if(count(avg_review_score) > count(*) / 2, median(avg_review_score), NULL) AS avg_review_score,
        if(count(review_count) > count(*) / 2, median(review_count), NULL) AS review_count,
        (SELECT value FROM commonest WHERE name = 'category') AS category
    FROM sold_products
)
SELECT
    raw.product_id,
    if(fill.product_weight_g IS NULL, NULL, coalesce(raw.product_weight_g, fill.product_weight_g)) AS product_weight_g,
    if(fill.product_length_cm IS NULL, NULL, coalesce(raw.product_length_cm, fill.product_length_cm))
        AS product_length_cm,
    if(fill.product_height_cm IS NULL, NULL, coalesce(raw.product_height_cm, fill.product_height_cm))
        AS product_height_cm,
    if(fill.product_width_cm IS NULL, NULL, coalesce(raw.product_width_cm, fill.product_width_cm)) AS product_width_cm,
    if(fill.product_photo_count IS NULL, NULL, coalesce(raw.product_photo_count, fill.product_photo_count))
        AS product_photo_count,
    if(fill.product_warranty_months IS NULL, NULL, coalesce(raw.product_warranty_months, fill.product_warranty_months))
        AS product_warranty_months,
    if(fill.avg_price IS NULL, NULL, coalesce(raw.avg_price, fill.avg_price)) AS avg_price,
    raw.total_revenue,
    if(fill.avg_freight IS NULL, NULL, coalesce(raw.avg_freight, fill.avg_freight)) AS avg_freight,
    raw.total_orders,
    raw.total_items_sold,
    if(fill.avg_review_score IS NULL, NULL, coalesce(raw.avg_review_score, fill.avg_review_score)) AS avg_review_score,
    if(fill.review_count IS NULL, NULL, coalesce(raw.review_count, fill.review_count)) AS review_count,
    if(fill.category IS NULL, NULL, coalesce(raw.category, fill.category)) AS category
FROM sold_products AS raw, fill
