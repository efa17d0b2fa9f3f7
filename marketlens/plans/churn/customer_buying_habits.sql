-- Each customer's distinct products and categories, and their usual way to pay.
-- uses: order_facts
WITH payments AS (
    SELECT customer_unique_id, first(payment_type ORDER BY n DESC, payment_type) AS most_common_payment
    FROM (SELECT customer_unique_id, payment_type, count(*) AS n FROM order_facts GROUP BY ALL)
    GROUP BY customer_unique_id
),
diversity AS (
    SELECT
        customer_unique_id,
        count(DISTINCT product_id) AS unique_products,
        count(DISTINCT product_category_name) AS unique_categories
    FROM order_facts
    JOIN order_items USING (order_id)
    LEFT JOIN products USING (product_id)
    GROUP BY customer_unique_id
)
SELECT customer_unique_id, unique_products, unique_categories, most_common_payment
FROM payments LEFT JOIN diversity USING (customer_unique_id)
