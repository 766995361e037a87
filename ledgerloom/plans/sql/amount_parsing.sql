-- Every statement amount by the strict and the lenient rule.
WITH texts AS (
    SELECT line_no,
           replace(regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ',', '') AS trimmed,
           regexp_replace(value, '[^0-9.-]', '', 'g') AS digits
    FROM statement_lines
), numbers AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(trimmed AS DOUBLE)) THEN trimmed::DOUBLE END AS strict_value,
           CASE WHEN regexp_full_match(digits, '-?(\d+\.?\d*|\.\d+)')
                 AND isfinite(try_cast(digits AS DOUBLE)) THEN digits::DOUBLE ELSE 0 END AS lenient_value
    FROM texts
)
SELECT *, coalesce(strict_value = lenient_value, false) AS agree FROM numbers
