"""Score the sentiment of landed search hits before ingestion."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import clean_text
from tickertone.schemas import SEARCH_HITS_SCHEMA, conform_to_schema
from tickertone.sources.stored_table import StoredTable
from tickertone.sources.tables import read_input
from tickertone.text.scoring import Scorer


def score_landed_hits(
    spark: SparkSession, hits_path: str, output_path: str, scorer: Scorer
) -> None:
    """Apply ``scorer`` to the cleaned text of each non-empty hit and write the scores with the original text.

    The output has the same schema as landed hits, so a collection job can read it in their place.
    """
    hits_df = (
        read_input(spark, hits_path, SEARCH_HITS_SCHEMA)
        .filter(F.col("text") != "")
        .drop("scores")
    )
    cleaned_df = hits_df.dropDuplicates(["hit_id"]).withColumns(
        {"typed": F.col("text"), "text": clean_text(F.col("text"))}
    )
    StoredTable(spark, output_path).replace(
        conform_to_schema(
            scorer(cleaned_df).withColumn("text", F.col("typed")), SEARCH_HITS_SCHEMA
        )
    )
