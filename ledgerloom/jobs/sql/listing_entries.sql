-- Every entry of the successful listing responses.
WITH accepted AS (
    SELECT DISTINCT response_id, fetched_at, json_extract(try_cast(body AS JSON), '$.Data[*]') AS entries
    FROM listing_responses
    WHERE json_extract(try_cast(body AS JSON), '$.Success')::VARCHAR = 'true'
)
SELECT response_id, position::INTEGER AS position,
       coalesce(entry ->> 'Symbol', '') AS symbol, coalesce(entry ->> 'CompanyName', '') AS name,
       CASE entry ->> 'TradeCenterId' WHEN '2' THEN 'HNX' WHEN '8' THEN 'UPCOM' ELSE 'HOSE' END AS exchange,
       coalesce(entry ->> 'CategoryName', '') AS category, coalesce((entry ->> 'Price')::DOUBLE, 0) AS price,
       fetched_at::DATE AS crawled_date
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM accepted)
