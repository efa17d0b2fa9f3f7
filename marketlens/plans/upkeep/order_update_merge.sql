-- The orders, each replaced by its newest valid update if it has one.
-- uses: checked_updates
WITH newest AS (
    SELECT *
    FROM checked_updates
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT
    * EXCLUDE (update_id, updated_at, bad_column, is_valid),
    update_id AS last_update_id,
    if(order_id IN (SELECT order_id FROM market_orders), 'updated', 'inserted') AS outcome
FROM newest
UNION ALL BY NAME
SELECT *, 'unchanged' AS outcome
FROM market_orders ANTI JOIN newest USING (order_id)
