import shutil
from pathlib import Path

from pyspark import TaskContext

from brookmill.sinks.topics import Topics
from brookmill.streaming.throughput import measure_sustained_rate
from tests.support import utc_timestamp


def _new_stage_id(spark) -> int:
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().stageId())
        .first()
    )


def test_load_test_does_not_launch_one_task_per_topic_commit(spark, path):
    topics = Topics(spark, path("load/topics"))
    topics.heartbeat("load-test", utc_timestamp("00:00"))
    (commit_dir,) = Path(topics.root).glob("commit=*")
    num_commits = 50 + 2 * spark.sparkContext.defaultParallelism
    for n in range(num_commits):
        shutil.copytree(commit_dir, commit_dir.with_name(f"commit=earlier-{n}"))
    original_conf = spark.conf.getAll
    first_stage_id = _new_stage_id(spark)

    metrics = measure_sustained_rate(
        spark, {"n": {"kind": "sequence"}}, 100, 200, path("load")
    ).first()

    assert (metrics.published, metrics.ingested) == (200, 200)
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, _new_stage_id(spark)),
    )
    assert max(stage.numTasks for stage in stages if stage) < num_commits
    assert spark.conf.getAll == original_conf
