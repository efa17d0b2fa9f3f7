-- Each order's dominant seller and category: most units, then highest spend, then smallest value.
-- uses: items_without_nan, translated_products
WITH seller_choice AS (
    SELECT order_id, seller_id
    FROM items_without_nan
    GROUP BY order_id, seller_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY count(*) DESC, round(coalesce(sum(price), 0), 6) DESC, seller_id
    )
),
category_choice AS (
    SELECT order_id, category
    FROM items_without_nan JOIN translated_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY order_id, category
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY count(*) DESC, round(coalesce(sum(price), 0), 6) DESC, category
    )
)
SELECT
    order_id,
    seller_id AS primary_seller_id,
    repeat('0', 5 - length(seller_zip_code_prefix)) || seller_zip_code_prefix AS seller_zip_code_prefix,
    seller_city,
    seller_state,
    category AS primary_category
FROM seller_choice
LEFT JOIN sellers USING (seller_id)
LEFT JOIN category_choice USING (order_id)
