-- How many companies lack each model feature.
-- uses: latest_panel
SELECT feature, companies, missing, missing / nullif(companies, 0) AS missing_share, missing < companies AS available
FROM (
    SELECT count(*) AS companies, count(*) - count(COLUMNS(* EXCLUDE (symbol, year))) AS '\0' FROM latest_panel
) UNPIVOT (
    missing FOR feature IN (
        roa, roe, gross_margin, net_profit_margin, revenue_growth, net_income, gross_profit, debt_ratio,
        current_ratio, revenue
    )
)
