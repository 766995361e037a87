"""Financial metric and rating names shared across tables."""

# Amounts read from a yearly statement.
LEVEL_METRICS = (
    "revenue",
    "cost_of_goods_sold",
    "gross_profit",
    "financial_profit",
    "other_profit",
    "profit_before_tax",
    "net_income",
    "current_assets",
    "total_assets",
    "current_liabilities",
    "total_debt",
    "equity",
)

# Numerator and denominator of each single-year ratio.
RATIO_TERMS = {
    "roa": ("net_income", "total_assets"),
    "roe": ("net_income", "equity"),
    "debt_ratio": ("total_debt", "total_assets"),
    "current_ratio": ("current_assets", "current_liabilities"),
    "gross_margin": ("gross_profit", "revenue"),
    "net_profit_margin": ("net_income", "revenue"),
}
RATIOS = (*RATIO_TERMS, "revenue_growth")
KEY_RATIOS = ("roa", "roe", "debt_ratio", "current_ratio")

PANEL_METRICS = (*LEVEL_METRICS, *RATIOS)
DISPLAY_METRICS = (*PANEL_METRICS, "net_income_growth", "total_equity")
TREND_METRICS = ("revenue", "net_income", *KEY_RATIOS)

# Input features for segmentation and the company classifier.
COMPANY_FEATURES = (
    "roa",
    "roe",
    "gross_margin",
    "net_profit_margin",
    "revenue_growth",
    "net_income",
    "gross_profit",
    "debt_ratio",
    "current_ratio",
    "revenue",
)

# Amounts in a quarterly filing.
FILING_AMOUNTS = ("revenue", "profit", "assets", "liabilities")

# Amounts in a company profile.
PROFILE_AMOUNTS = ("market_cap", "revenue", "profit", "employees")

# Both tuples are indexed by cluster ID: cluster 0 is Healthy with Low risk.
COMPANY_TYPES = ("Healthy", "Normal", "Risky")
RISK_LEVELS = ("Low", "Moderate", "High")
UNKNOWN = "Unknown"
