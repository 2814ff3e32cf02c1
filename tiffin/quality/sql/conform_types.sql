-- uses: delivery_items
SELECT page_id, item_no, delivery_ts, rate, sum, tip_sum,
       concat_ws(
           ',',
           if(delivery_ts IS NULL AND (item ->> 'delivery_ts') IS NOT NULL, 'delivery_ts', NULL),
           if(rate IS NULL AND (item ->> 'rate') IS NOT NULL, 'rate', NULL),
           if(sum IS NULL AND (item ->> 'sum') IS NOT NULL, 'sum', NULL),
           if(tip_sum IS NULL AND (item ->> 'tip_sum') IS NOT NULL, 'tip_sum', NULL)
       ) AS unreadable
FROM delivery_items
