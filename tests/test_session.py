from types import SimpleNamespace

import pytest

from barloom.session import (
    broadcast_if_small,
    materialise_and_count,
    run_in_parallel,
    materialise,
    measure,
    new_scratch_path,
    get_shared_dir,
)


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "lake").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_materialise_is_idempotent(spark):
    df = materialise(spark.range(3))
    assert materialise(df) is df


def test_metrics_are_collected_during_materialisation(spark):
    df, metrics = measure(spark.range(4), top="max(id)", odd="count_if(id % 2 = 1)")
    assert metrics == {"top": 3, "odd": 2}
    assert materialise(df) is df
    assert materialise_and_count(df.limit(0))[1] == 0


@pytest.mark.parametrize(
    ("n_rows", "text", "hinted"),
    [(5, "", True), (6, "", False), (1, "wide" * 25, False)],
)
def test_only_small_lookups_are_broadcast(spark, capsys, n_rows, text, hinted):
    lookup_df = spark.range(n_rows).selectExpr("id", f"'{text}' AS text")
    broadcast_if_small(lookup_df, max_bytes=120).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(1).count, lambda: 1 / 0)
