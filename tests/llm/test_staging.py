from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tests.llm.corpora import rows_of
from tickertone.llm import staging
from tickertone.runtime import stage, stage_briefly


def broadcasts(frame):
    frame.collect()
    return "BroadcastExchange" in frame._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.col("id"))
    df = stage(spark.range(300).select("id", join_key.alias("key")), "rows")
    lookup_df = spark.range(200).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )

    def build_joins():
        return df.join(
            staging.broadcast_if_small(lookup_df), "key"
        ), staging.left_join_skewed(df, lookup_df, "key", "id")

    broadcast_joins = build_joins()
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 100)
    shuffle_joins = build_joins()
    assert all(map(broadcasts, broadcast_joins)) and not any(
        map(broadcasts, shuffle_joins)
    )
    expected = [rows_of(df.join(lookup_df, "key", how)) for how in ("inner", "left")]
    assert (
        list(map(rows_of, broadcast_joins))
        == list(map(rows_of, shuffle_joins))
        == expected
    )


def test_prevent_broadcast_disables_auto_broadcast_despite_small_files(spark):
    compressible_df = stage(
        spark.range(100).withColumn("text", F.repeat(F.lit("word "), 1000)), "copies"
    )
    ids_df = stage(spark.range(50), "wanted")
    assert broadcasts(ids_df.join(compressible_df, "id"))
    assert not broadcasts(ids_df.join(staging.prevent_broadcast(compressible_df), "id"))


def test_temporary_staging_deletes_only_its_own_directory(spark):
    persistent_df = stage(spark.range(3), "kept")
    with stage_briefly(spark.range(5)) as temp_df:
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert temp_df.count() == 5 and temp_dir.exists()
    assert not temp_dir.exists() and persistent_df.count() == 3
