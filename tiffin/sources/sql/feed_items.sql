-- uses: responses
SELECT feed, id AS page_id, fetched_at,
       unnest(range(len(items)))::INTEGER AS item_no, unnest(items) AS item
FROM responses
