-- The cleaned customer table.
-- A column that is at least half null has no fill value and becomes wholly null.
-- uses: labelled_customers
WITH texts AS (
    SELECT name, value, count(*) AS n
    FROM (
        UNPIVOT labelled_customers
        ON customer_state
        INTO NAME name VALUE value
    )
    GROUP BY ALL
),
commonest AS (
    SELECT name, first(value ORDER BY n DESC, value) AS value
    FROM texts
    GROUP BY name
    HAVING sum(n) > (SELECT count(*) / 2 FROM labelled_customers)
),
fill AS (
    SELECT
        if(count(monetary_avg) > count(*) / 2, median(monetary_avg), NULL) AS monetary_avg,
        if(count(avg_freight) > count(*) / 2, median(avg_freight), NULL) AS avg_freight,
        if(count(avg_review_score) > count(*) / 2, median(avg_review_score), NULL) AS avg_review_score,
        if(count(avg_installments) > count(*) / 2, median(avg_installments), NULL) AS avg_installments,
        if(count(avg_delivery_days) > count(*) / 2, median(avg_delivery_days), NULL) AS avg_delivery_days,
        if(count(unique_products) > count(*) / 2, median(unique_products), NULL) AS unique_products,
        if(count(unique_categories) > count(*) / 2, median(unique_categories), NULL) AS unique_categories,
        (SELECT value FROM commonest WHERE name = 'customer_state') AS customer_state
    FROM labelled_customers
)
SELECT
    raw.customer_unique_id,
    raw.recency_days,
    raw.frequency,
    raw.monetary_total,
    if(fill.monetary_avg IS NULL, NULL, coalesce(raw.monetary_avg, fill.monetary_avg)) AS monetary_avg,
    if(fill.avg_freight IS NULL, NULL, coalesce(raw.avg_freight, fill.avg_freight)) AS avg_freight,
    if(fill.avg_review_score IS NULL, NULL, coalesce(raw.avg_review_score, fill.avg_review_score)) AS avg_review_score,
    raw.review_count,
    if(fill.avg_installments IS NULL, NULL, coalesce(raw.avg_installments, fill.avg_installments)) AS avg_installments,
    if(fill.avg_delivery_days IS NULL, NULL, coalesce(raw.avg_delivery_days, fill.avg_delivery_days))
        AS avg_delivery_days,
    raw.late_deliveries,
    raw.total_items,
    if(fill.customer_state IS NULL, NULL, coalesce(raw.customer_state, fill.customer_state)) AS customer_state,
    if(fill.unique_products IS NULL, NULL, coalesce(raw.unique_products, fill.unique_products)) AS unique_products,
    if(fill.unique_categories IS NULL, NULL, coalesce(raw.unique_categories, fill.unique_categories))
        AS unique_categories,
    raw.most_common_payment,
    raw.churn,
    raw.late_delivery_ratio
FROM labelled_customers AS raw, fill
