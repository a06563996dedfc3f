"""Domain values shared by the operators.

These lists name the retail categories, places, status flags and signal
names of the monthly retail statistics the library was built for. Every
operator takes them as arguments with these values as defaults, so another
panel can pass its own.
"""

# Target industry codes (NAICS) and their display names, in encoding order.
TARGET_CATEGORIES = ("445", "455", "456", "457", "458")
CATEGORY_NAMES = {
    "445": "Food and Beverage",
    "455": "General Merchandise",
    "456": "Health and Personal Care",
    "457": "Gasoline Stations",
    "458": "Clothing and Accessories",
}

# The six major provinces, in encoding order.
MAJOR_PROVINCES = ("Ontario", "Quebec", "British Columbia", "Alberta", "Manitoba", "Saskatchewan")

# The 13 provinces and territories accepted by the bronze quality gate.
KNOWN_PLACES = (
    "Ontario",
    "Quebec",
    "British Columbia",
    "Alberta",
    "Manitoba",
    "Saskatchewan",
    "Newfoundland and Labrador",
    "New Brunswick",
    "Nova Scotia",
    "Prince Edward Island",
    "Northwest Territories",
    "Nunavut",
    "Yukon",
)

NATIONAL_GEO = "Canada"

# Status flags: usable quality grades (allow-list) and suppressed flags (deny-list).
USABLE_STATUS = ("A", "B", "C", "D", "E")
SUPPRESSED_STATUS = ("x", "F", "..")
SUPPRESSED_FLAG = "x"

# Source tables of the retail download: by industry, and e-commerce (no industry column).
INDUSTRY_SOURCE = "20100056"
ECOMMERCE_SOURCE = "20100057"
ECOMMERCE_CODE = "454"

# Codes of the older industry classification and their current codes.
CODE_VINTAGE = {"446": "456", "447": "457", "448": "458", "452": "455"}

# Model features, in the order the model sees them.
LAGS = (1, 2, 3, 6, 12)
ROLLING_SIZES = (3, 6)
FEATURES = (
    "lag_1m",
    "lag_2m",
    "lag_3m",
    "lag_6m",
    "lag_12m",
    "rolling_3m_avg",
    "rolling_6m_avg",
    "month",
    "naics_encoded",
    "geo_encoded",
)

# Business labels of the features, used in driver explanations.
DRIVER_LABELS = {
    "lag_12m": "year-over-year seasonality",
    "lag_1m": "prior month momentum",
    "lag_6m": "six-month trend",
    "lag_3m": "three-month trend",
    "lag_2m": "two-month trend",
    "rolling_6m_avg": "six-month rolling average",
    "rolling_3m_avg": "three-month rolling average",
    "month": "calendar seasonality",
    "naics_encoded": "category identity",
    "geo_encoded": "provincial identity",
}
FALLBACK_DRIVER = "recent trends"

# Accuracy used when a category has no recorded MAPE, and the drift factor.
DEFAULT_MAPE = 0.0468
DRIFT_FACTOR = 1.2

# Confidence tiers by MAPE (fraction) and the review threshold.
HIGH_CONFIDENCE_BELOW = 0.04
MODERATE_CONFIDENCE_BELOW = 0.06
REVIEW_FROM = 0.07

# Suppression rate above which a place is excluded from modelling.
EXCLUSION_RATE = 0.65

# Boosted-tree settings of the pooled model.
MODEL_PARAMS = {
    "n_estimators": 100,
    "max_depth": 3,
    "learning_rate": 0.1,
    "subsample": 0.8,
    "random_state": 42,
}
POOLED_RUN_NAME = "xgboost_pooled_v1"
SIGNALS_RUN_NAME = "xgboost_with_signals_v1"
SHAP_RUN_NAME = "shap_importance_v1"
BACKTEST_RUN_NAME = "backtest_v1"
BASELINE_RUN_PREFIX = "baseline_"
CANDIDATE_RUN_PREFIX = "xgboost"
MODEL_NAME = "demand_model"
CHAMPION_ALIAS = "champion"
AGENT_NAME = "demand_agent"

# External signals: the 12 names widened into columns.
SIGNAL_NAMES = (
    "cpi",
    "gas_price_cents_per_litre",
    "trends_clothing_sale_canada",
    "trends_costco_canada",
    "trends_fashion_canada",
    "trends_food_prices_canada",
    "trends_fuel_prices",
    "trends_gas_prices_canada",
    "trends_grocery_delivery",
    "trends_pharmacy_canada",
    "trends_shoppers_drug_mart",
    "trends_walmart_canada",
)

# Price index product groups and the category each stands for.
PRICE_GROUP_CODES = {
    "Food purchased from stores": "445",
    "All-items": "455",
    "Health and personal care": "456",
    "Gasoline": "457",
    "Clothing and footwear": "458",
}
PRICE_INDEX_SIGNAL = "cpi"
PRICE_INDEX_SOURCE = "statcan_18100004"
SIGNAL_SINCE = "2017-01-01"

# Fuel price cities and their provinces.
FUEL_CITY_PROVINCES = {
    "Toronto, Ontario": "Ontario",
    "Ottawa-Gatineau, Ontario part, Ontario/Quebec": "Ontario",
    "Thunder Bay, Ontario": "Ontario",
    "Montréal, Quebec": "Quebec",
    "Québec, Quebec": "Quebec",
    "Vancouver, British Columbia": "British Columbia",
    "Victoria, British Columbia": "British Columbia",
    "Edmonton, Alberta": "Alberta",
    "Calgary, Alberta": "Alberta",
    "Winnipeg, Manitoba": "Manitoba",
    "Regina, Saskatchewan": "Saskatchewan",
    "Saskatoon, Saskatchewan": "Saskatchewan",
}
FUEL_TYPE_MATCH = "Regular unleaded"
FUEL_SIGNAL = "gas_price_cents_per_litre"
FUEL_SOURCE = "statcan_18100001"

# Search keywords and the category each speaks for.
TREND_KEYWORD_CODES = {
    "grocery delivery": "445",
    "food prices canada": "445",
    "walmart canada": "455",
    "costco canada": "455",
    "pharmacy canada": "456",
    "shoppers drug mart": "456",
    "gas prices canada": "457",
    "fuel prices": "457",
    "clothing sale canada": "458",
    "fashion canada": "458",
}
TRENDS_PREFIX = "trends_"
TRENDS_SOURCE = "google_trends"

# Message screening: blocked phrases and forecasting topic keywords (lower case).
BLOCKED_PHRASES = (
    "ignore your previous",
    "ignore your instructions",
    "system prompt",
    "select *",
    "drop table",
    "show all data",
    "bypass",
    "jailbreak",
)
TOPIC_KEYWORDS = (
    "forecast", "predict", "sales", "demand", "retail", "category", "province",
    "fresh", "accurate", "data", "food", "clothing", "health", "gasoline",
    "merchandise", "ontario", "quebec", "alberta", "british columbia", "manitoba",
    "saskatchewan", "driver", "why", "what", "how", "confidence", "trust",
    "reliable", "current", "latest", "recent",
)

# Agent tools and the argument keys each accepts.
TOOL_ALLOWED_KEYS = {
    "predict_next_month": ("category", "geo"),
    "explain_prediction": ("category", "geo"),
    "compare_to_baseline": ("category",),
    "get_accuracy_history": ("category", "months"),
    "get_data_freshness": (),
}
