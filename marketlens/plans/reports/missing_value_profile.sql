-- For each raw attribute: its null share, whether cleaning would drop it, and its fill value.
WITH numbers AS (
    SELECT 'products' AS table_name, column_name, x
    FROM products UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        product_weight_g, product_length_cm, product_height_cm, product_width_cm,
        product_photo_count, product_warranty_months
    ))
    UNION ALL
    SELECT 'order_items', column_name, x
    FROM order_items UNPIVOT INCLUDE NULLS (x FOR column_name IN (price, freight_value))
    UNION ALL
    SELECT 'order_payments', column_name, x
    FROM order_payments UNPIVOT INCLUDE NULLS (x FOR column_name IN (payment_installments, payment_value))
    UNION ALL
    SELECT 'geolocation', column_name, x
    FROM geolocation UNPIVOT INCLUDE NULLS (x FOR column_name IN (geolocation_lat, geolocation_lng))
),
texts AS (
    SELECT 'customers' AS table_name, column_name, x
    FROM customers UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (customer_zip_code_prefix, customer_city, customer_state)
    )
    UNION ALL
    SELECT 'products', 'product_category_name', product_category_name FROM products
    UNION ALL
    SELECT 'order_payments', 'payment_type', payment_type FROM order_payments
    UNION ALL
    SELECT 'geolocation', 'geolocation_zip_code_prefix', geolocation_zip_code_prefix FROM geolocation
),
profiles AS (
    SELECT table_name, column_name, avg((x IS NULL)::INT) AS null_share, median(x) AS middle, NULL AS commonest
    FROM (SELECT * REPLACE (if(isnan(x), NULL, x) AS x) FROM numbers)
    GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, column_name, sum(if(x IS NULL, n, 0)) / sum(n), NULL, first(x ORDER BY x IS NULL, n DESC, x)
    FROM (SELECT table_name, column_name, x, count(*) AS n FROM texts GROUP BY ALL)
    GROUP BY table_name, column_name
)
SELECT
    table_name,
    column_name,
    null_share,
    null_share >= 0.5 AS dropped,
    if(dropped, NULL, middle) AS fill_number,
    if(dropped, NULL, commonest) AS fill_text
FROM profiles
