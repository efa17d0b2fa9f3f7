-- The twenty customers with the smallest ids.
-- uses: churn_dataset
SELECT *, row_number() OVER (ORDER BY customer_unique_id)::INT AS "position"
FROM churn_dataset
QUALIFY "position" <= 20
