"""Feature vectors for tree ensembles."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.numeric import sparse_vector
from tickertone.ml.scaling import Scaler


@dataclass(frozen=True)
class TreeInputs:
    """The feature vector layout: the numeric features, then one indicator per ticker, for any number of tickers."""

    features: int
    tickers: int

    @classmethod
    def of(cls, scaler: Scaler) -> "TreeInputs":
        """Build the layout for a scaler's inputs."""
        return cls(len(scaler.features), len(scaler.tickers))

    @property
    def width(self) -> int:
        """The length of the vector."""
        return self.features + self.tickers

    def vector(self) -> Column:
        """Assemble a sparse vector from the ``scaled`` and ``indicators`` columns."""
        entries = F.sort_array(F.map_entries("indicators"))
        ticker_indices = F.transform(
            entries["key"], lambda index: index + self.features
        )
        indices = F.concat(
            F.sequence(F.lit(0), F.lit(self.features - 1)), ticker_indices
        )
        return sparse_vector(self.width, indices, F.concat("scaled", entries["value"]))
