"""Default configuration. Jobs and operators accept these settings as parameters."""

from dataclasses import dataclass
from datetime import datetime

# Hourly bars are reliable from this UTC time on; searches also return much older posts.
CLEAN_START = datetime(2024, 6, 1)
# Maximum lookback when requesting hourly bars from the market data source.
BAR_HISTORY_DAYS = 700

# Approximate regular trading session: weekdays from the opening hour to the closing hour (exclusive).
MARKET_TIMEZONE = "America/New_York"
MARKET_OPEN_HOUR = 9
MARKET_CLOSE_HOUR = 16

# Sentiment is neutral if its absolute value is at most this threshold.
NEUTRAL_BAND = 0.05

# Lags and windows for history features count observed ticker-hours, not clock hours.
RETURN_LAGS = (1, 6, 24)
EMA_SPANS = (4, 24)
ROLLING_ROWS = 24
Z_CLIP = 10.0

SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2
TARGET_TYPES = ("intraday", "overnight")
MODEL_SCOPES = ("combined", *TARGET_TYPES)
RESAMPLINGS = ("none", "upsample", "smote")

# Sentinel value representing all tickers in reports and menus.
ALL_TICKERS = "ALL"


@dataclass(frozen=True)
class Period:
    """UTC time range of the archive to process. Both bounds are inclusive; ``end`` is optional."""

    start: datetime = CLEAN_START
    end: datetime | None = None


@dataclass(frozen=True)
class LabelRules:
    """Rules for deriving labels from price returns.

    Returns within ``threshold`` of zero are mostly noise, so they are dropped, or kept with a null label
    if ``keep_neutral`` is set. The maximum horizons limit the time between a signal and its target.
    """

    threshold: float = 0.001
    max_intraday_hours: float = 6
    max_overnight_hours: float = 96
    keep_neutral: bool = False

    def __post_init__(self) -> None:
        if self.threshold < 0:
            raise ValueError(
                f"The return threshold must not be negative: {self.threshold}"
            )


@dataclass(frozen=True)
class FeatureSettings:
    """All settings that determine the contents of the feature table."""

    period: Period = Period()
    labels: LabelRules = LabelRules()
    rolling_rows: int = ROLLING_ROWS
