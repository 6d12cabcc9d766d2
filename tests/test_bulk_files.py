"""File listing for directories with many files. All test data is synthetic."""

from swipesieve.sources.text_files import stream_lines


def test_listing_many_paths_uses_bounded_task_count(spark, tmp_path):
    for i in range(100):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "lines.json").write_text("{}\n")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        stream_lines(spark.newSession(), str(tmp_path), {})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= 2 * sc.defaultParallelism
    )
