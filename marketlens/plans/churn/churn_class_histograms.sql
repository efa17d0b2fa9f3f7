-- Thirty bins of every customer measure, for churned and for retained customers.
-- uses: churn_dataset
WITH measured AS (
    SELECT feature, churn, 30 AS bins, x
    FROM (
        UNPIVOT churn_dataset
        ON COLUMNS(* EXCLUDE (customer_unique_id, customer_state, most_common_payment, churn))
        INTO NAME feature VALUE x
    )
),
spans AS (
    SELECT
        feature, churn,
        bins,
        if(min(x) = max(x), min(x) - 0.5, min(x)) AS low,
        if(min(x) = max(x), 1, max(x) - min(x)) / bins AS width
    FROM measured
    GROUP BY feature, churn, bins
),
counts AS (
    SELECT feature, churn, least(floor(round((x - low) / width, 9)), bins - 1)::INT AS bin, count(*) AS n
    FROM measured JOIN spans USING (feature, churn, bins)
    GROUP BY ALL
)
SELECT
    feature, churn,
    bin,
    low + bin * width AS lower_edge,
    low + (bin + 1) * width AS upper_edge,
    coalesce(n, 0) AS customers
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans) LEFT JOIN counts USING (feature, churn, bin)
