"""Model inputs and their standardisation, fitted on the training set only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.distributions import column_moments
from tickertone.operators.features import indicator_name
from tickertone.runtime import create_local_df
from tickertone.schemas import BASE_FEATURES, DOUBLE, INT, OUTCOMES, STRING, struct

# Every ticker is a model input, so the list of tickers is part of a model and has to fit in memory.
MAX_TICKERS = 250_000


def model_tickers(signals: DataFrame) -> tuple[str, ...]:
    """Return the distinct tickers to one-hot encode, in ascending order."""
    ticker_rows = signals.select("ticker").distinct().limit(MAX_TICKERS + 1).collect()
    if len(ticker_rows) > MAX_TICKERS:
        raise ValueError(f"A model takes at most {MAX_TICKERS} ticker indicators")
    return tuple(sorted(row.ticker for row in ticker_rows))


def check_inputs(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` if a feature is an outcome column (target leakage) or is missing from ``df``."""
    if leaking := [name for name in features if name in OUTCOMES]:
        raise ValueError(
            f"Outcome columns must not be model inputs: {', '.join(leaking)}"
        )
    columns = set(df.columns)
    if missing := [name for name in features if name not in columns]:
        raise ValueError(f"Model inputs are missing: {', '.join(missing)}")


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each model input: the numeric ``features``, then one indicator per ticker.

    Features are centred and scaled. Indicators are only scaled, which keeps rows sparse with tens of
    thousands of tickers. Centring them would shift every row equally, which does not affect distances,
    tree splits or any coefficient except the intercept.
    """

    features: tuple[str, ...]
    tickers: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = BASE_FEATURES,
        tickers: Sequence[str] = (),
    ) -> "Scaler":
        """Compute means and population standard deviations. A constant input gets scale 1."""
        check_inputs(train_df, features)
        moments = column_moments(train_df, features)
        # With an explicit schema, a column that is missing from a file is read as null.
        if null_columns := [name for name, stats in moments.items() if stats.nulls]:
            raise ValueError(
                f"Model inputs are missing or have nulls: {', '.join(null_columns)}"
            )
        mean_scale_pairs = [
            (stats.mean, stats.deviation or 1.0) for stats in moments.values()
        ]
        ticker_counts = (
            dict(train_df.groupBy("ticker").count().collect()) if tickers else {}
        )
        row_count = sum(ticker_counts.values())
        for ticker in tickers:
            frequency = (
                ticker_counts[ticker] / row_count if ticker in ticker_counts else 0.0
            )
            mean_scale_pairs.append(
                (frequency, math.sqrt(frequency * (1 - frequency)) or 1.0)
            )
        means, scales = zip(*mean_scale_pairs)
        return cls(tuple(features), tuple(tickers), means, scales)

    @property
    def input_names(self) -> list[str]:
        """The name of each input, in order."""
        return [*self.features, *map(indicator_name, self.tickers)]

    @property
    def indicator_heights(self) -> list[float]:
        """The scaled value of each ticker's indicator when set; 0 if it was constant in the training set."""
        moments = list(zip(self.means, self.scales))[len(self.features) :]
        return [1 / scale if 0 < frequency < 1 else 0.0 for frequency, scale in moments]

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return one row per input with its name, index, mean and scale."""
        records = zip(self.input_names, range(len(self.means)), self.means, self.scales)
        schema = struct(
            input_name=STRING, input_no=INT, mean_value=DOUBLE, scale_value=DOUBLE
        )
        return create_local_df(spark, records, schema)

    def feature_terms(self, df: DataFrame) -> list[str]:
        """Return the SQL expression that standardises each feature of ``df``."""
        check_inputs(df, self.features)
        return [
            f"(({f} - ({mean!r}D)) / {scale!r}D)"
            for f, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def join_tickers(self, df: DataFrame, values: Sequence[float]) -> DataFrame:
        """Add each row's ticker index as ``_ticker_place`` and the matching entry of ``values`` as ``_ticker_value``.

        Both are null for an unseen ticker. The size of the broadcast lookup table is bounded by ``MAX_TICKERS``.
        """
        records = zip(self.tickers, range(len(self.tickers)), values)
        lookup = create_local_df(
            df.sparkSession,
            records,
            struct(ticker=STRING, _ticker_place=INT, _ticker_value=DOUBLE),
        )
        return df.join(F.broadcast(lookup), "ticker", "left")

    def standardise(self, df: DataFrame) -> DataFrame:
        """Add ``scaled``, the standardised features, and ``indicators``, a map from ticker index to scaled value."""
        ticker_indicator = F.create_map("_ticker_place", "_ticker_value")
        return self.join_tickers(df, self.indicator_heights).select(
            *df.columns,
            F.expr(f"array({', '.join(self.feature_terms(df))})").alias("scaled"),
            F.when(F.col("_ticker_place").isNotNull(), ticker_indicator)
            .otherwise(F.create_map())
            .alias("indicators"),
        )
