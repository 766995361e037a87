-- Filing ratios with gaps filled forward, then backward, within each company.
-- uses: unfilled_filing_ratios
SELECT line_no, symbol, date,
       coalesce(
           last_value(COLUMNS(* EXCLUDE (line_no, symbol, date)) IGNORE NULLS) OVER so_far,
           last_value(COLUMNS(* EXCLUDE (line_no, symbol, date)) IGNORE NULLS) OVER from_the_end
       ) AS '\0'
FROM unfilled_filing_ratios
WINDOW so_far AS (PARTITION BY symbol ORDER BY date, line_no),
       from_the_end AS (PARTITION BY symbol ORDER BY date DESC, line_no DESC)
