"""Business rules: default thresholds and rates for pricing, ratings and recommendations."""

from datetime import date
from decimal import Decimal

# The last closed year, used for dashboards and risk flags and as the test period for models.
REPORTING_YEAR = 2025
REPORTING_DATE = date(REPORTING_YEAR, 12, 31)

# The product family that has no competitor and is tracked separately.
FLAGSHIP_FAMILY = "Kidovane"

# Default search terms for distributor name matching.
WATCHED_NAME_TERMS = ("Wholesale", "Optik &", "Óptica", "Gr")

# Lenses per box, by replacement schedule.
PACK_SIZES = {"Daily": 90}
DEFAULT_PACK_SIZE = 6

# First month of the year in which the list price uplift applies.
UPLIFT_MONTH = 7

# Minimum and maximum discount allowed for each distributor tier (inclusive).
TIER_DISCOUNT_RANGES = {
    "Tier 1": (Decimal("0.13"), Decimal("0.18")),
    "Tier 2": (Decimal("0.10"), Decimal("0.15")),
    "Tier 3": (Decimal("0.08"), Decimal("0.12")),
}

# Discount band boundaries, in percent. Each is the lower bound of the next reporting band.
DISCOUNT_BAND_EDGES = (10, 13, 15, 18)

# Expected redemption rate by campaign type, as a share of attributed sales.
EXPECTED_REDEMPTION_RATES = {
    "New Fit": Decimal("0.45"),
    "Repurchase": Decimal("0.52"),
    "Annual": Decimal("0.40"),
    "Switch": Decimal("0.35"),
}
DEFAULT_REDEMPTION_RATE = Decimal("0.30")

# Competitor price gap thresholds: the gap that still counts as at market, and the gap that requires action.
MARKET_TOLERANCE = Decimal("0.03")
ACTION_TOLERANCE = Decimal("0.05")

# Margin thresholds above which a price may be raised, and below which discounts need a review.
HEALTHY_MARGIN = Decimal("0.55")
THIN_MARGIN = Decimal("0.45")

# The price increase that the product reports assume when estimating gains.
STANDARD_INCREASE = Decimal("0.02")

# Herfindahl-Hirschman index (HHI) points above which a channel is highly or moderately concentrated.
HIGH_CONCENTRATION = 2500
MODERATE_CONCENTRATION = 1500

# Minimum revenue per rebate dollar for a campaign's ROI to be rated high or moderate.
HIGH_ROI = Decimal("3")
MODERATE_ROI = Decimal("1.5")

# Price index range that counts as on par with the portfolio (inclusive).
PAR_INDEX_RANGE = (100, 103)

# A contract is up for renewal within this many days of its end date.
RENEWAL_HORIZON_DAYS = 120

# Revenue share, in percent, at or above which a single distributor is a concentration risk.
MAX_DISTRIBUTOR_SHARE = 30

# The lens type omitted from product labels.
BASE_LENS_TYPE = "Sphere"
