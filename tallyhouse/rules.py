"""Configurable business rules. Every job takes a `Rules` instance, so other retailers can supply their own."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

GUEST_KEY = -1
GUEST_LABEL = "Guest / Unknown"
UNKNOWN_DESCRIPTION = "Unknown"
SERVICE_CATEGORY = "Service / Adjustment"
UNDESCRIBED_CATEGORY = "Uncategorised"
FALLBACK_CATEGORY = "Other"
FALLBACK_REGION = "Unspecified"
FALLBACK_SEGMENT = "Hibernating"

# Product categories in order of precedence, with keywords matched as substrings of the description.
CATEGORY_KEYWORDS = {
    "Christmas": ["christmas", "xmas", "advent", "santa", "reindeer"],
    "Bags & Wrap": ["bag", "shopper", "satchel", "lunch box", "wrap"],
    "Candles & Lighting": [
        "candle",
        "t-light",
        "tealight",
        "tea light",
        "lantern",
        "light holder",
    ],
    "Kitchen & Dining": [
        "mug",
        "plate",
        "bowl",
        "cutlery",
        "teapot",
        "jug",
        "cake",
        "baking",
        "kitchen",
        "apron",
        "jar",
        "tin",
    ],
    "Garden & Outdoor": ["garden", "planter", "watering", "bird", "flower", "herb"],
    "Stationery & Craft": [
        "card",
        "notebook",
        "pencil",
        "pen ",
        "chalk",
        "sticker",
        "crayon",
        "paper",
    ],
    "Toys & Games": [
        "toy",
        "game",
        "puzzle",
        "doll",
        "skittle",
        "playhouse",
        "bunting",
        "child",
    ],
    "Home Decor": [
        "cushion",
        "frame",
        "clock",
        "mirror",
        "hook",
        "doormat",
        "cabinet",
        "drawer",
        "sign",
        "heart",
        "decoration",
        "ornament",
    ],
    "Jewellery & Accessories": [
        "necklace",
        "bracelet",
        "earring",
        "ring",
        "scarf",
        "jewel",
        "purse",
    ],
}

# Countries in each sales region, as spelled in the extracts, mapped to their ISO 3166 codes.
REGION_COUNTRIES = {
    "United Kingdom": {"United Kingdom": "GB"},
    "Europe": {
        "EIRE": "IE",
        "France": "FR",
        "Germany": "DE",
        "Netherlands": "NL",
        "Spain": "ES",
        "Portugal": "PT",
        "Italy": "IT",
        "Belgium": "BE",
        "Switzerland": "CH",
        "Austria": "AT",
        "Norway": "NO",
        "Sweden": "SE",
        "Denmark": "DK",
        "Finland": "FI",
        "Iceland": "IS",
        "Poland": "PL",
        "Lithuania": "LT",
        "Czech Republic": "CZ",
        "Greece": "GR",
        "Cyprus": "CY",
        "Malta": "MT",
        "Channel Islands": "JE",
    },
    "Middle East": {
        "Israel": "IL",
        "Lebanon": "LB",
        "Bahrain": "BH",
        "Saudi Arabia": "SA",
        "United Arab Emirates": "AE",
    },
    "Asia Pacific": {
        "Japan": "JP",
        "Singapore": "SG",
        "Hong Kong": "HK",
        "Korea": "KR",
        "Thailand": "TH",
        "Australia": "AU",
    },
    "Americas": {
        "Canada": "CA",
        "USA": "US",
        "Brazil": "BR",
        "Bermuda": "BM",
        "West Indies": None,
    },
    "Africa": {"Nigeria": "NG", "RSA": "ZA"},
}

# Display names for the abbreviations and non-country values found in the extracts.
COUNTRY_DISPLAY_NAMES = {
    "EIRE": "Ireland",
    "RSA": "South Africa",
    "USA": "United States",
    "Korea": "South Korea",
    "European Community": "Unspecified",
}

# Customer segments in order of precedence, each with a SQL predicate on the RFM scores.
SEGMENT_CONDITIONS = {
    "Champions": "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    "Loyal": "r_score >= 3 AND f_score >= 3",
    "New / Promising": "r_score >= 4",
    "Needs Attention": "r_score = 3",
    "At Risk - High Value": "f_score >= 4 AND m_score >= 4",
    "At Risk": "f_score >= 3",
    "Lost": "r_score = 1",
}


@dataclass(frozen=True)
class Rules:
    """Business rules for building a warehouse from invoice lines. All fields are JSON-serialisable."""

    product_code_pattern: str = "^[0-9]{5}"
    credit_note_prefix: str = "C"
    domestic_country: str = "United Kingdom"
    category_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=CATEGORY_KEYWORDS.copy
    )
    region_countries: Mapping[str, Mapping[str, str | None]] = field(
        default_factory=REGION_COUNTRIES.copy
    )
    country_display_names: Mapping[str, str] = field(
        default_factory=COUNTRY_DISPLAY_NAMES.copy
    )
    segment_conditions: Mapping[str, str] = field(
        default_factory=SEGMENT_CONDITIONS.copy
    )
    class_a_share_pct: int = 80
    class_b_share_pct: int = 95
    max_return_rate_pct: int = 25
    min_trading_years: int = 2
    overlap_days: int = 9


DEFAULT_RULES = Rules()
