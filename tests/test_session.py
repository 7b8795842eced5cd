"""Session helpers: storage under the checkpoint folder, spreading small inputs."""

from tierflow.operators.flatten import spread
from tierflow.session import run_folder, run_namespace, storage_root


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = storage_root(spark)
    assert "checkpoints" in root
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert run_namespace(a, "layers").startswith("layers_")


def test_spread_only_touches_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    assert spread(few).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread(many) is many
    assert sorted(r.id for r in spread(few).collect()) == list(range(100))
