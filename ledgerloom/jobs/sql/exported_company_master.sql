-- The company master as it reads back from CSV.
SELECT line_no, nullif(symbol, '') AS symbol, nullif(name, '') AS name, nullif(exchange, '') AS exchange,
       nullif(category, '') AS category, price, crawled_date
FROM companies
