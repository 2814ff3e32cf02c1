-- uses: delivery_items
SELECT *, (
    delivery_id IS NOT NULL AND address IS NOT NULL AND delivery_ts IS NOT NULL
    AND rate BETWEEN 1 AND 5 AND sum >= 0 AND tip_sum >= 0
) IS TRUE AS is_valid
FROM delivery_items
