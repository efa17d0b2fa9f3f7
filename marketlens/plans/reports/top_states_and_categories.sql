-- The commonest customer states, product categories and favourite categories.
-- uses: product_dataset, category_preferences
WITH observed AS (
    SELECT 'customer_state' AS subject, customer_state AS value FROM customers
    UNION ALL
    SELECT 'product_category', category FROM product_dataset
    UNION ALL
    SELECT 'preferred_category', category FROM category_preferences WHERE rank = 1
)
SELECT
    subject,
    row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, value)::INT AS rank,
    value,
    count(*) AS row_count
FROM observed
WHERE value IS NOT NULL
GROUP BY subject, value
QUALIFY rank <= if(subject = 'customer_state', 10, 12)
