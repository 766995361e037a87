-- Every statement line with the level that its label names, its year and its amount.
-- uses: amount_parsing
SELECT line_no, symbol, metric AS label, crawled_date, lenient_value AS value,
       CASE WHEN regexp_full_match(year, ' *[1-9]\d{3} *') THEN trim(year)::INTEGER END AS year,
       CASE WHEN folded LIKE '%doanh thu%' THEN 'revenue'
            WHEN folded LIKE '%giá vốn%' THEN 'cost_of_goods_sold'
            WHEN folded LIKE '%lợi nhuận gộp%' THEN 'gross_profit'
            WHEN folded LIKE '%lợi nhuận tài chính%' THEN 'financial_profit'
            WHEN folded LIKE '%lợi nhuận khác%' THEN 'other_profit'
            WHEN folded LIKE '%lợi nhuận trước thuế%' THEN 'profit_before_tax'
            WHEN folded LIKE '%lợi nhuận sau thuế%' THEN 'net_income'
            WHEN folded LIKE '%tài sản lưu động%' THEN 'current_assets'
            WHEN folded LIKE '%tổng tài sản%' THEN 'total_assets'
            WHEN folded LIKE '%nợ ngắn hạn%' THEN 'current_liabilities'
            WHEN folded LIKE '%tổng nợ%' THEN 'total_debt'
            WHEN folded LIKE '%vốn chủ sở hữu%' THEN 'equity' END AS level
FROM (SELECT *, lower(nfc_normalize(metric)) AS folded FROM statement_lines)
JOIN amount_parsing USING (line_no)
