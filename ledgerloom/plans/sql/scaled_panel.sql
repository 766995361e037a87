-- Z-scores across the figures of one company, year and block.
-- uses: statement_panel
WITH entries AS (
    SELECT symbol, year, unnest(['level', 'ratio']) AS block, feature, value,
           feature IN (
               'roa', 'roe', 'debt_ratio', 'current_ratio', 'gross_margin', 'net_profit_margin', 'revenue_growth'
           ) AS is_ratio
    FROM statement_panel UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, year))))
)
SELECT symbol, year, block, feature,
       coalesce((entry - avg(entry) OVER vector) / nullif(stddev_pop(entry) OVER vector, 0), 0) AS z
FROM (SELECT *, if(is_ratio = (block = 'ratio'), value, 0) AS entry FROM entries)
WINDOW vector AS (PARTITION BY symbol, year, block)
