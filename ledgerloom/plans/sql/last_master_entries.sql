-- Each symbol's last entry in the company master.
SELECT * FROM companies
WHERE symbol IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol)
