-- Company profiles with gaps filled by means.
-- uses: raw_features
SELECT symbol, coalesce(COLUMNS(* EXCLUDE (symbol)), avg(COLUMNS(* EXCLUDE (symbol))) OVER (), 0) AS '\0',
       (10 - list_count([*COLUMNS(* EXCLUDE (symbol))]))::INTEGER AS filled
FROM raw_features
