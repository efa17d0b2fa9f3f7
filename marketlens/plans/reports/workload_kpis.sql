-- The headline figures of all workloads.
-- uses: churn_dataset, product_dataset, purchase_history, delivery_dataset
SELECT
    (SELECT count(*) FROM churn_dataset) AS customers,
    (SELECT avg(churn) FROM churn_dataset) AS churn_rate,
    (SELECT count(*) FROM product_dataset) AS products,
    (SELECT count(DISTINCT category) FROM product_dataset) AS categories,
    (SELECT count(*) FROM purchase_history) AS purchased_units,
    (SELECT count(DISTINCT customer_unique_id) FROM purchase_history) AS customers_analysed,
    (SELECT count(*) FROM delivery_dataset) AS deliveries,
    (SELECT avg(delivery_days) FROM delivery_dataset) AS avg_delivery_days,
    (SELECT avg(is_late) FROM delivery_dataset) AS late_rate
