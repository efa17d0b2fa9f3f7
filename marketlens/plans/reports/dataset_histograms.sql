-- Histograms of delivery times, of positive delays and of product ratings.
-- uses: delivery_dataset, product_dataset
WITH measured AS (
    SELECT 'delivery_days' AS measure, 50 AS bins, delivery_days AS x FROM delivery_dataset
    UNION ALL
    SELECT 'delay_days', 40, delay_days FROM delivery_dataset WHERE delay_days > 0
    UNION ALL
    SELECT 'avg_review_score', 20, avg_review_score FROM product_dataset WHERE avg_review_score IS NOT NULL
),
spans AS (
    SELECT
        measure,
        bins,
        if(min(x) = max(x), min(x) - 0.5, min(x)) AS low,
        if(min(x) = max(x), 1, max(x) - min(x)) / bins AS width
    FROM measured
    GROUP BY measure, bins
),
counts AS (
    SELECT measure, least(floor(round((x - low) / width, 9)), bins - 1)::INT AS bin, count(*) AS n
    FROM measured JOIN spans USING (measure, bins)
    GROUP BY ALL
)
SELECT
    measure,
    bin,
    low + bin * width AS lower_edge,
    low + (bin + 1) * width AS upper_edge,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans) LEFT JOIN counts USING (measure, bin)
