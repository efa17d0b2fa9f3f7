-- Each order's newest valid status, and the span and number of its valid updates.
-- uses: checked_updates
SELECT
    order_id,
    last(order_status ORDER BY updated_at, update_id) AS order_status,
    last(update_id ORDER BY updated_at, update_id) AS last_update_id,
    max(updated_at) AS last_updated_at,
    min(updated_at) AS first_updated_at,
    count(*) AS update_count
FROM checked_updates
WHERE is_valid
GROUP BY order_id
