-- The years in each company's year column and in its labels, newest first.
-- uses: classified_lines
SELECT symbol,
       list_reverse_sort(list_distinct(list(year))) AS years,
       list_reverse_sort(list_distinct(list(try_cast(digits AS INTEGER)))) AS label_years
FROM (
    SELECT *, regexp_extract(lower(nfc_normalize(label)), 'năm[\s\v\x85\pZ]+(\d{4})', 1) AS digits
    FROM classified_lines
)
GROUP BY symbol
