-- Each customer's scored and ranked categories.
-- uses: purchase_history, product_dataset
WITH units AS (
    SELECT
        customer_unique_id,
        product_id,
        coalesce(unit.category, product.category) AS category,
        coalesce(price, avg_price) AS price
    FROM purchase_history AS unit LEFT JOIN product_dataset AS product USING (product_id)
),
measures AS (
    SELECT
        customer_unique_id,
        category,
        count(*) AS purchase_count,
        count(DISTINCT product_id) AS unique_products,
        coalesce(sum(price), 0) AS total_spent,
        avg(price) AS avg_paid_price
    FROM units
    WHERE category IS NOT NULL
    GROUP BY ALL
),
parts AS (
    SELECT
        *,
        CASE
            WHEN max(purchase_count) OVER w - min(purchase_count) OVER w < 1e-9
                THEN (max(purchase_count) OVER w > 0)::INT
            ELSE (purchase_count - min(purchase_count) OVER w)
                / (max(purchase_count) OVER w - min(purchase_count) OVER w)
        END AS purchase_score,
        CASE
            WHEN max(total_spent) OVER w - min(total_spent) OVER w < 1e-9
                THEN (max(total_spent) OVER w > 0)::INT
            ELSE (total_spent - min(total_spent) OVER w)
                / (max(total_spent) OVER w - min(total_spent) OVER w)
        END AS spend_score
    FROM measures
    WINDOW w AS (PARTITION BY customer_unique_id)
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY round(preference_score, 9) DESC, purchase_count DESC, category
    )::INT AS rank
FROM (SELECT *, 0.6 * purchase_score + 0.4 * spend_score AS preference_score FROM parts)
