"""Linking posts to the tickers they mention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import extract_cashtags
from tickertone.operators.joins import broadcast_if_small


def link_tickers(hits: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per post and watchlist ticker whose cashtag it mentions (case-insensitive).

    ``found_by_search`` is false for links that the searches missed. Each hit's search term is prepended
    to its cashtags, so a single scan and aggregation detect both search matches and mentions.
    """
    terms = F.concat(F.array("ticker"), extract_cashtags(F.coalesce("text", F.lit(""))))
    return (
        hits.select("post_id", F.posexplode(terms).alias("place", "ticker"))
        .join(broadcast_if_small(watchlist, watchlist.count()), "ticker", "left_semi")
        .groupBy("post_id", "ticker")
        .agg(
            (F.min("place") == 0).alias("found_by_search"),
            (F.max("place") > 0).alias("mentioned"),
        )
        .filter("mentioned")
        .drop("mentioned")
    )
