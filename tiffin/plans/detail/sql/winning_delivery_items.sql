-- uses: checked_delivery_items
SELECT *
FROM checked_delivery_items
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY page_id DESC, item_no DESC) = 1
