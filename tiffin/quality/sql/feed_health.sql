-- uses: responses
SELECT feed, fetched_at::DATE AS request_day, count(*) AS responses,
       count(*) FILTER (len(items) = 0) AS empty_pages,
       count(*) FILTER (items IS NULL) AS failed,
       coalesce(sum(len(items)), 0)::BIGINT AS items
FROM responses
GROUP BY feed, request_day
