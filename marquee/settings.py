"""Business vocabularies and default parameters.

The values below are business rules of the cinema chain's exports; they must be
kept exactly as written for results to match the established reports.
"""

from __future__ import annotations

from dataclasses import dataclass

# The eleven item classes that take part in basket analysis (upper case).
BASKET_CLASSES: tuple[str, ...] = (
    "SNACK - CHIPS", "FOOD - VJUNIOR", "ICE CREAMS - OTHER", "ICE CREAMS - CHOC TO",
    "DRINKS - EXTRA LARGE", "DRINKS - LARGE", "DRINKS - MEDIUM", "DRINKS - SMALL",
    "DRINKS - NO ICE", "DRINKS", "POPCORN",
)

# The ten non-food classes left out of demand forecasts.
NON_FOOD_CLASSES: tuple[str, ...] = (
    "VREWARDS", "VREWARDS POINTS TRAN", "VOUCHERS & SCREEN SA", "PROMOTIONAL (GC)",
    "MODIFIERS", "SUPPLEMENTARY ITEMS", "GIFT CARDS", "COMBO VOUCHERS", "DELIVERY",
    "FUNCTION AND GROUP S",
)

# Genres dropped from basket-side screenings.
EXCLUDED_GENRES: tuple[str, ...] = ("GAMING", "TO BE ADVISED")

# Runtime used by the schedule exports as a placeholder, in minutes.
PLACEHOLDER_RUNTIME: int = 960

# Trading slots by start minute of day, each running to the next start; the last ends at 22:00.
SLOT_STARTS: tuple[tuple[str, int], ...] = (
    ("morning", 9 * 60), ("early_noon", 11 * 60), ("noon", 13 * 60), ("late_noon", 15 * 60),
    ("evening_1", 17 * 60), ("evening_2", 17 * 60 + 30), ("evening_3", 18 * 60),
    ("evening_4", 18 * 60 + 15), ("evening_5", 18 * 60 + 30), ("evening_6", 18 * 60 + 45),
    ("night_1", 19 * 60), ("night_2", 19 * 60 + 15), ("night_3", 19 * 60 + 30),
    ("night_4", 20 * 60), ("night_5", 20 * 60 + 30), ("night_6", 21 * 60),
)
SLOTS_END_MINUTE: int = 22 * 60
SLOT_NAMES: tuple[str, ...] = tuple(name for name, _ in SLOT_STARTS)

# Audience segment dimensions and the screening field behind each.
SEGMENT_DIMENSIONS: tuple[tuple[str, str], ...] = (
    ("Genre", "genre"), ("Slot", "slot"), ("Language", "language"),
    ("Rating", "rating"), ("Duration", "duration_category"),
)

# Month abbreviations used in export file names.
MONTH_ABBREVIATIONS: tuple[str, ...] = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# Recency tiers: (age in whole months below which the weight applies, weight); first match wins.
RECENCY_TIERS: tuple[tuple[float, float], ...] = (
    (3, 1.0), (6, 0.8), (12, 0.6), (24, 0.4), (float("inf"), 0.2),
)
DAYS_PER_MONTH: float = 30.4375

FOLDERS: tuple[str, ...] = ("train", "holdout")


@dataclass(frozen=True)
class RuleParams:
    """Thresholds of weighted association-rule mining."""

    min_support: float = 0.01
    min_confidence: float = 0.05
    min_lift: float = 1.2
    max_len: int = 0  # 0 means no length limit
    weight_cap: int = 8
    recency: bool = True
    segment_min_baskets: int = 10
    segment_max_len: int = 2


@dataclass(frozen=True)
class RecParams:
    """Sizes and options of partner-class and product recommendation."""

    top_classes: int = 5
    skus_per_class: int = 3
    rank_by: str = "similarity"
    hybrid_products: int = 10
    hybrid_alpha: float = 0.5
    neighbours: int = 40


@dataclass(frozen=True)
class EvalParams:
    """Holdout evaluation settings."""

    k: int = 10


@dataclass(frozen=True)
class ForecastParams:
    """Date split and slice defaults of the demand forecast."""

    train_end: str = "2024-09-30"
    valid_start: str = "2024-10-01"
    valid_end: str = "2024-12-31"
    slice_start: str = "2025-04-07"
    slice_end: str = "2025-04-13"
    slice_hours: tuple[int, ...] = (17, 18, 19, 20, 21)
    slice_classes: tuple[str, ...] = ("POPCORN", "DRINKS - LARGE")
    breakdown_date: str = "2025-04-12"
    breakdown_hour: int = 19
    band: float = 0.1
    sample_revenue: int = 200
    sample_class: int = 100
    seed: int = 42
