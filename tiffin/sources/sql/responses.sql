SELECT *,
       try_strptime(
           regexp_extract(request_date, '^\w{3}, (\d\d \w{3} \d{4} \d\d:\d\d:\d\d) GMT$', 1),
           '%d %b %Y %H:%M:%S'
       ) AS fetched_at,
       if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), NULL) AS items
FROM (
    SELECT *, if(json_valid(response), response, NULL) AS body
    FROM (
        SELECT 'courier_pages' AS feed, * FROM courier_pages
        UNION ALL
        SELECT 'delivery_pages', * FROM delivery_pages
    )
)
