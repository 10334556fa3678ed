"""Determine which rows to recompute incrementally when ticker-hours change.

A changed hour affects its own aggregates, the labels from the ticker's previous market hour onward, and
the ticker's subsequent history features. Earlier rows and other tickers are unaffected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.market_clock import is_market_hour
from tickertone.functions.times import to_epoch_days
from tickertone.operators.joins import broadcast_if_small, stack
from tickertone.operators.series import ticker_window_desc
from tickertone.runtime import materialize
from tickertone.schemas import HOUR_KEY

# Sentinel epoch day that is later than any real date.
_MAX_REVISION = 2**31 - 1


@dataclass(frozen=True)
class Tails:
    """Open-ended recompute ranges for ``size`` tickers. ``starts`` has each ``ticker`` and its start, ``_since``."""

    starts: DataFrame
    size: int
    first_day: int

    @classmethod
    def of(cls, starts: DataFrame) -> "Tails":
        """Build recompute ranges that start at each ticker's earliest ``_since``."""
        starts = materialize(
            starts.groupBy("ticker").agg(F.min("_since").alias("_since"))
        )
        first_day = F.coalesce(to_epoch_days(F.min("_since")), F.lit(_MAX_REVISION))
        return cls(starts, *starts.agg(F.count("*"), first_day).first())

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to the rows within their ticker's recompute range."""
        return (
            self._with_start(df)
            .filter(F.col("ts") >= F.col("_since"))
            .select(*df.columns)
        )

    def with_lead_in(self, df: DataFrame, lookback_rows: int) -> DataFrame:
        """Return the hours in each recompute range, plus the ticker's preceding ``lookback_rows`` rows."""
        ranked_df = self._before(df).withColumn(
            "_age", F.row_number().over(ticker_window_desc())
        )
        return stack(
            [
                self.select(df),
                ranked_df.filter(F.col("_age") <= lookback_rows).select(*df.columns),
            ]
        )

    def from_last_market_hour(self, df: DataFrame) -> "Tails":
        """Extend each range back to the previous market hour, where the affected price moves start."""
        earlier_starts = (
            self._before(df)
            .filter(is_market_hour("ts"))
            .groupBy("ticker")
            .agg(F.max("ts").alias("_since"))
        )
        return Tails.of(stack([self.starts, earlier_starts]))

    def _before(self, df: DataFrame) -> DataFrame:
        return self._with_start(df).filter(F.col("ts") < F.col("_since"))

    def _with_start(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(self.starts, self.size), "ticker")


@dataclass(frozen=True)
class TouchedHours:
    """The distinct ticker-hour keys of new or changed rows, and their epoch days."""

    keys: DataFrame
    size: int
    days: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> "TouchedHours":
        """Extract the distinct ticker-hour keys. Only one count per calendar day is collected to the driver."""
        keys = materialize(df.select(*HOUR_KEY).distinct())
        counts_by_day = dict(keys.groupBy(to_epoch_days(F.col("ts"))).count().collect())
        return cls(keys, sum(counts_by_day.values()), sorted(counts_by_day))

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to the rows in the changed ticker-hours."""
        return df.join(
            broadcast_if_small(self.keys, self.size), list(HOUR_KEY), "left_semi"
        ).select(*df.columns)

    def tails(self) -> Tails:
        """Return recompute ranges that start at each affected ticker's earliest changed hour."""
        return Tails.of(self.keys.withColumnRenamed("ts", "_since"))
