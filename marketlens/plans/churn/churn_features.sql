-- Customer measures as z-scores, and indicators of all but the first state and payment type.
-- uses: churn_dataset
WITH numbers AS (
    SELECT customer_unique_id, feature, x::DOUBLE AS x
    FROM (
        UNPIVOT churn_dataset
        ON recency_days, frequency, monetary_total, monetary_avg, avg_freight, avg_review_score, review_count,
            avg_installments, avg_delivery_days, late_deliveries, total_items, unique_products,
            unique_categories, late_delivery_ratio
        INTO NAME feature VALUE x
    )
)
SELECT
    customer_unique_id,
    feature,
    if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS value
FROM numbers
WINDOW w AS (PARTITION BY feature)
UNION ALL
SELECT customer_unique_id, name || '_' || level, 1
FROM (UNPIVOT churn_dataset ON customer_state, most_common_payment INTO NAME name VALUE level)
QUALIFY level > min(level) OVER (PARTITION BY name)
