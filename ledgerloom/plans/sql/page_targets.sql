-- The three addresses of every master entry.
WITH slugs AS (
    SELECT *, 'https://finance.example/du-lieu/' || lower(exchange || '/' || symbol) AS data_page,
           translate(strip_accents(lower(name)), 'đ ', 'd-') AS plain,
           CASE WHEN regexp_matches(name, '[^\s\v\x85\pZ]')
                THEN trim(regexp_replace(regexp_replace(plain, '[^\pL\pN-]', '', 'g'), '-+', '-', 'g'), '-')
           END AS slug
    FROM companies WHERE symbol IS NOT NULL
)
SELECT line_no, symbol, slug, data_page || '.chn' AS statement_url,
       data_page || coalesce('-' || slug, '') || '.chn' AS overview_url,
       'https://finance.example/doanh-nghiep/' || symbol || '/tin-doanh-nghiep' AS news_url
FROM slugs
