"""Builders for small test tables. All posts, tickers and prices in the tests are synthetic."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickertone import schemas

TICKER = "$AAA"
# A Monday, 10:00 in New York.
MONDAY = datetime(2024, 11, 18, 15)


def hour(offset: int) -> datetime:
    """Return the timestamp ``offset`` hours after ``MONDAY``."""
    return MONDAY + timedelta(hours=offset)


def make_ohlc_prices(close: float | None, opening: float | None = None) -> dict:
    """Return OHLC prices all set to ``close``, with ``opening`` overriding the open price if given."""
    return dict.fromkeys(schemas.PRICES, close) | (
        {} if opening is None else {"open_price": opening}
    )


def table(schema, records, **defaults) -> pa.Table:
    """Build an Arrow table from partial records. The first column defaults to the 1-based row number."""
    rows = [
        defaults | {schema.names[0]: row_number} | record
        for row_number, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def archive(*records: dict) -> pa.Table:
    defaults = {
        "ticker": TICKER,
        "ts": MONDAY,
        "text": "post",
        "sentiment": 0.0,
        "post_count": 1,
        "volume": 100,
    }
    return table(
        schemas.POST_ARCHIVE_SCHEMA, records, **defaults, **make_ohlc_prices(10.0)
    )


def hits(*records: dict) -> pa.Table:
    defaults = {
        "run_id": 1,
        "ticker": TICKER,
        "page_no": 1,
        "post_id": 1,
        "text": "post",
    }
    return table(
        schemas.SEARCH_HITS_SCHEMA,
        records,
        **defaults,
        created_at=MONDAY.isoformat(),
        scores=scores(positive=0.5),
    )


def scores(**scores_by_label: float | None) -> list[dict]:
    return [
        {"label": label, "score": score} for label, score in scores_by_label.items()
    ]


def bars(*records: dict) -> pa.Table:
    defaults = {
        "symbol": TICKER[1:],
        "local_start": MONDAY,
        "utc_offset_minutes": 0,
        "volume": 100,
    }
    return table(
        schemas.PRICE_BARS_SCHEMA, records, **defaults, **make_ohlc_prices(10.0)
    )


def signals(
    size: int, seed: int = 0, tickers: int = 6, up_share: float = 0.6
) -> pd.DataFrame:
    """Generate random labelled signals with ticker skew, tied timestamps, a constant feature and duplicates."""
    rng = np.random.default_rng(seed)
    df = pd.DataFrame(
        {
            name: rng.normal(size=size).round(2)
            for name in schemas.FEATURE_ROWS_SCHEMA.names
        }
    )
    for name in ("volume", *schemas.POST_COUNTS):
        df[name] = rng.integers(1, 9, size)
    cashtags = [
        "$" + "".join(chr(ord("A") + int(digit)) for digit in f"{i:03d}")
        for i in range(tickers)
    ]
    df["ticker"] = np.where(
        rng.random(size) < 1 / 3, cashtags[0], rng.choice(cashtags, size)
    )
    df["is_overnight"] = (rng.random(size) < 0.4).astype("int32")
    df["target_type"] = np.where(df["is_overnight"], "overnight", "intraday")
    timestamps = [hour(int(offset)) for offset in rng.integers(0, size // 3 + 1, size)]
    for name in schemas.SIGNAL_TIMES:
        df[name] = pd.Series(timestamps, dtype="datetime64[us]")
    df["high_low_range"] = 0.1
    signal_percentile = (df["sentiment_mean"] + rng.normal(size=size)).rank(pct=True)
    df["target_direction"] = (signal_percentile > 1 - up_share).astype("int32")
    df = df.iloc[[0 if i % 20 == 19 else i for i in range(size)]].reset_index(drop=True)
    return df.assign(sample_id=rng.permutation(size) * 7 - 20)


def make_signal_table(df: pd.DataFrame) -> pa.Table:
    return pa.Table.from_pandas(
        df, to_arrow_schema(schemas.FEATURE_ROWS_SCHEMA), preserve_index=False
    )


def write_parquet_files(directory: Path, *tables: pa.Table) -> str:
    """Write each table to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for arrow_table in tables:
        pq.write_table(arrow_table, directory / f"{uuid.uuid4().hex}.parquet")
    return str(directory)


def make_data_dir(directory: Path, labelled_df: pd.DataFrame) -> str:
    """Create a data directory with the labelled signals as its ``feature_rows`` table."""
    write_parquet_files(
        directory / "feature_rows.parquet", make_signal_table(labelled_df)
    )
    return str(directory)


def sample(data_dir: str, table_name: str) -> pa.Table:
    """Read a sample table by name."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def column(df, name: str, order_by: str | list[str]) -> list:
    """Collect a Spark DataFrame column into a list, sorted by ``order_by``."""
    sort_keys = [order_by] if isinstance(order_by, str) else order_by
    return (
        df.toArrow()
        .sort_by([(key, "ascending") for key in sort_keys])[name]
        .to_pylist()
    )
