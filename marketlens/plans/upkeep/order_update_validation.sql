-- The verdict on each distinct update.
-- uses: checked_updates
SELECT * EXCLUDE (customer_id, updated_at)
FROM checked_updates
