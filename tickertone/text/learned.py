"""A lightweight sentiment model distilled from the scores of a more expensive model."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import clip
from tickertone.functions.sentiment import net_sentiment
from tickertone.functions.text import words
from tickertone.ml.split import split_in_order
from tickertone.operators.dedupe import deduplicate_latest
from tickertone.operators.joins import stack
from tickertone.runtime import materialize


@dataclass(frozen=True)
class SentimentRegression:
    """Ridge regression of sentiment on hashed unigrams and bigrams. Feature hashing avoids a vocabulary pass."""

    buckets: int = 2**16
    l2_penalty: float = 0.1
    max_iterations: int = 30

    def vectorise(self, posts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``features``, a binary vector of hashed unigrams and bigrams."""
        tokenised = posts.withColumn("words", words(F.col("text")))
        with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
            tokenised
        )
        hashing_tf = HashingTF(
            numFeatures=self.buckets,
            binary=True,
            inputCol="terms",
            outputCol="features",
        )
        hashed = hashing_tf.transform(
            with_bigrams.withColumn("terms", F.concat("words", "pairs"))
        )
        return hashed.drop("text", "words", "pairs", "terms")

    def fit(self, train_df: DataFrame, label_col: str) -> LinearRegressionModel:
        """Fit the model on vectorised posts, with ``label_col`` as the target."""
        ridge = LinearRegression(
            labelCol=label_col,
            regParam=self.l2_penalty,
            maxIter=self.max_iterations,
            solver="l-bfgs",
        )
        return ridge.fit(train_df)


def train_and_score(
    hits: DataFrame, regression: SentimentRegression = SentimentRegression()
) -> DataFrame:
    """Predict every post's sentiment from its text, including posts whose original scoring failed.

    Hits with text are deduplicated to the latest per post. The 20% of scored posts with the highest
    IDs are held out as ``test``, to measure how well the model reproduces the original scores.
    """
    with_text = hits.filter(F.col("text") != "").select(
        "post_id",
        "hit_id",
        "text",
        net_sentiment(F.col("scores")).alias("given_sentiment"),
    )
    posts = materialize(
        regression.vectorise(deduplicate_latest(with_text, ["post_id"], "hit_id"))
    )
    is_scored = F.col("given_sentiment").isNotNull()
    split = split_in_order(posts.filter(is_scored), ["post_id"], validation_share=0)
    posts_with_split = stack(
        [
            split.rows,
            posts.filter(~is_scored).withColumn("split_name", F.lit("unscored")),
        ]
    )
    if split.train_size:
        predictions = regression.fit(split.train, "given_sentiment").transform(
            posts_with_split
        )
    else:
        predictions = posts_with_split.withColumn("prediction", F.lit(0.0))
    sentiment = clip(F.col("prediction"), -1.0, 1.0).alias("predicted_sentiment")
    return predictions.select("post_id", "split_name", "given_sentiment", sentiment)
