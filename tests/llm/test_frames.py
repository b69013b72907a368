"""Test the DataFrame helpers for Arrow batching, staging in shared storage and Bloom filtering."""

from pathlib import Path
from urllib.parse import urlparse

from depotflow.llm.frames import (
    map_arrow_batches,
    materialize,
    bloom_prefilter,
    workspace,
)


def test_limits_arrow_batch_size_and_preserves_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(config_key)
    texts_df = spark.range(0, 30, 1, 1).selectExpr(
        "repeat('x', 1000000 + int(id)) AS text"
    )
    sizes_df = materialize(
        map_arrow_batches(
            texts_df,
            lambda batches: ([[batch.nbytes]] for batch in batches),
            "size bigint",
        )
    )
    assert (
        max(row.size for row in sizes_df.collect()) < 10_000_000
        and spark.conf.get(config_key) == original_limit
    )


def test_workspace_cleans_up_only_its_own_files(spark):
    with workspace(spark) as stage:
        temp_df = stage(spark.range(5))
        materialized_df = materialize(temp_df)
        temp_files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and not file.exists()
        for file in temp_files
    )
    assert temp_files and materialized_df.count() == 5


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000)
    filtered_df = bloom_prefilter(df, df.filter("id % 10 = 0"), "id")
    assert (
        filtered_df.filter("id % 10 = 0").count() == 20_000
        and filtered_df.count() < 20_200
    )
