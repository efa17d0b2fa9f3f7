-- Each distinct update with its text times read, and the first column that could not be.
WITH layout AS (
    SELECT
        '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}'
        || '( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?' AS pattern
),
parsed AS (
    SELECT DISTINCT
        order_updates.*,
        list_transform(
            [order_purchase_timestamp, order_approved_at, order_delivered_customer_date, order_estimated_delivery_date],
            lambda raw: if(regexp_full_match(raw, pattern), try_cast(raw AS TIMESTAMP), NULL)
        ) AS times
    FROM order_updates, layout
)
SELECT
    update_id,
    order_id,
    customer_id,
    order_status,
    times[1] AS order_purchase_timestamp,
    times[2] AS order_approved_at,
    times[3] AS order_delivered_customer_date,
    times[4] AS order_estimated_delivery_date,
    updated_at,
    CASE
        WHEN times[1] IS NULL THEN 'order_purchase_timestamp'
        WHEN times[2] IS NULL AND parsed.order_approved_at <> '' THEN 'order_approved_at'
        WHEN times[3] IS NULL AND parsed.order_delivered_customer_date <> '' THEN 'order_delivered_customer_date'
        WHEN times[4] IS NULL AND parsed.order_estimated_delivery_date <> '' THEN 'order_estimated_delivery_date'
    END AS bad_column,
    bad_column IS NULL AS is_valid
FROM parsed
