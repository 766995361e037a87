-- Each symbol's last name that is not null.
SELECT symbol, name FROM companies
WHERE name IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol)
