-- uses: courier_items
SELECT _id AS courier_id, name AS courier_name
FROM courier_items
WHERE _id IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY page_id DESC, item_no DESC) = 1
