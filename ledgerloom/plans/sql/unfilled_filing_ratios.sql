-- The dated filings with their amounts and ratios, each filing on its own.
WITH texts AS (
    SELECT line_no, symbol,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
                THEN try_strptime(date, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS date,
           replace(regexp_replace(replace(COLUMNS('revenue|profit|assets|liabilities'), '₫', ''),
                                  '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ',', '') AS '\0'
    FROM simple_statements
), amounts AS (
    SELECT line_no, symbol, date,
           try_cast(regexp_extract(COLUMNS('revenue|profit|assets|liabilities'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS '\0'
    FROM texts WHERE date IS NOT NULL
)
SELECT *,
       assets / nullif(liabilities, 0) AS current_ratio,
       liabilities / nullif(assets - liabilities, 0) AS debt_to_equity,
       profit / nullif(assets, 0) AS return_on_assets,
       profit / nullif(assets - liabilities, 0) AS return_on_equity,
       profit / nullif(revenue, 0) AS profit_margin,
       revenue / nullif(assets, 0) AS asset_turnover
FROM amounts
