"""Extract metric names and years from free-text statement labels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, regexp_extract

from ledgerloom.functions.text import (
    COMBINING_MARK,
    WHITE_SPACE,
    build_unicode_variant_pattern,
)

# Maps Vietnamese keywords to level metrics. The first matching keyword takes precedence, so the order
# matters: "tổng tài sản lưu động" (total current assets) also contains "tổng tài sản" (total assets).
LEVEL_KEYWORDS = {
    "doanh thu": "revenue",
    "giá vốn": "cost_of_goods_sold",
    "lợi nhuận gộp": "gross_profit",
    "lợi nhuận tài chính": "financial_profit",
    "lợi nhuận khác": "other_profit",
    "lợi nhuận trước thuế": "profit_before_tax",
    "lợi nhuận sau thuế": "net_income",
    "tài sản lưu động": "current_assets",
    "tổng tài sản": "total_assets",
    "nợ ngắn hạn": "current_liabilities",
    "tổng nợ": "total_debt",
    "vốn chủ sở hữu": "equity",
}


def match_level_keyword(label: str, label_lower: str) -> Column:
    """Return the level metric matching the ``label`` column, or null. ``label_lower`` names its lowercased copy.

    Nearly all labels have no combining marks and only need a plain substring search.
    """
    keywords = LEVEL_KEYWORDS.items()
    substring_cases = " ".join(
        f"WHEN contains({label_lower}, '{keyword}') THEN '{metric}'"
        for keyword, metric in keywords
    )
    regex_cases = " ".join(
        f"WHEN {label} RLIKE '{build_unicode_variant_pattern(keyword)}' THEN '{metric}'"
        for keyword, metric in keywords
    )
    return expr(
        f"if({label} RLIKE '{COMBINING_MARK}', CASE {regex_cases} END, CASE {substring_cases} END)"
    )


def year_in_label(label: Column) -> Column:
    """Extract the four digits after "năm" (year), ignoring case and Unicode form. Return null if absent."""
    keyword_pattern = "n(?:ă|a\N{COMBINING BREVE})m"
    digits = regexp_extract(
        label, f"(?iu){keyword_pattern}{WHITE_SPACE}+([0-9]{{4}})", 1
    )
    return nullif(digits, lit("")).cast("int")
