-- The customer table before cleaning.
-- uses: customer_rfm, customer_buying_habits
SELECT *, if(recency_days > 180, 1, 0) AS churn, late_deliveries / frequency AS late_delivery_ratio
FROM customer_rfm JOIN customer_buying_habits USING (customer_unique_id)
