-- Sales and review measures as z-scores, and an indicator of every category.
-- uses: product_dataset
WITH numbers AS (
    SELECT product_id, feature, x::DOUBLE AS x
    FROM (
        UNPIVOT product_dataset
        ON avg_price, avg_review_score, review_count, total_orders, total_revenue, total_items_sold,
            avg_freight
        INTO NAME feature VALUE x
    )
)
SELECT
    product_id,
    feature,
    if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS value
FROM numbers
WINDOW w AS (PARTITION BY feature)
UNION ALL
SELECT product_id, 'category_' || coalesce(category, 'unknown'), 1
FROM product_dataset
