-- Latest key ratios beside the fixed benchmarks.
-- uses: latest_panel
SELECT symbol, year, ratios.*, company_value > benchmark AS above
FROM latest_panel, LATERAL (VALUES
    ('roa', roa, 0.05::DOUBLE),
    ('roe', roe, 0.15),
    ('debt_ratio', debt_ratio, 0.6),
    ('current_ratio', current_ratio, 1.5)
) AS ratios(metric, company_value, benchmark)
