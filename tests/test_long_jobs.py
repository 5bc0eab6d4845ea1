"""Jobs that are stopped and started again lose and repeat nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stancekit.operators.scoring import LexiconScorer
from stancekit.stages import StagedJob
from stancekit.streaming import hourly as H


def test_hours_as_written(spark):
    # Made-up dates: two readable ones and some that are not.
    dates = ["Mon Apr 06 22:19:45 PDT 2009", "xx Jun 1 00:00:00 UTC 2009", "Mon Feb 30 22:19:45 PDT 2009",
             "Mon Apr 06 25:19:45 PDT 2009", "2009-04-06 22:19:45", "", None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, d string")
    assert [r[0] for r in df.orderBy("i").select(H.hour_of(F.col("d"))).collect()] == [
        "2009-04-06 22", "2009-06-01 00", None, None, None, None, None]


def failing(cues: list[list[str]], start: list[float]) -> LexiconScorer:
    """A scorer that breaks on a text that holds 'stop'; its class is local, so tasks get it by value."""

    class Failing(LexiconScorer):
        def __call__(self, texts):
            if any("stop" in t for t in texts):
                raise ValueError("made to fail")
            return LexiconScorer.__call__(self, texts)

    return Failing(cues, start)


def test_hourly_counts_survive_a_failure_and_late_posts(spark, tmp_path):
    schema = "id long, date string, text string"
    hour = "Mon Apr 06 {:02d}:00:00 PDT 2009"
    first = [(1, hour.format(5), "good"), (2, hour.format(5), "bad"), (3, "no date", "good"), (4, hour.format(6), "")]
    later = [(5, hour.format(5), "stop good"), (6, hour.format(7), "dull"), (6, hour.format(7), "dull")]
    inbox, cues = str(tmp_path / "in"), [["bad"], [], ["good"]]

    def run(scorer):
        return H.count_hourly(spark, inbox, str(tmp_path / "out"), str(tmp_path / "ckpt"), F.trim, scorer, schema,
                              files_per_trigger=1)

    spark.createDataFrame(first, schema).coalesce(1).write.parquet(inbox)
    run(failing(cues, [0.0, 0.5, 0.0]))
    spark.createDataFrame(later, schema).repartition(3).write.mode("append").parquet(inbox)
    with pytest.raises(Exception):
        run(failing(cues, [0.0, 0.5, 0.0]))
    want = {("2009-04-06 05", 3, 1, 0, 2), ("2009-04-06 06", 1, 0, 0, 0), ("2009-04-06 07", 2, 0, 2, 0)}
    for _ in range(2):  # nothing new arrives before the second call
        assert {tuple(r) for r in run(LexiconScorer(cues, [0.0, 0.5, 0.0])).collect()} == want
    assert [r["id"] for r in spark.read.parquet(str(tmp_path / "out" / "unreadable")).collect()] == [3]


def test_finished_stages_are_not_built_again(spark, tmp_path):
    built = []

    def build(name, fail=False):
        def rows():
            built.append(name)
            if fail:
                raise ValueError("made to fail")
            return spark.range(3)
        return rows

    job = StagedJob(spark, str(tmp_path))
    job.stage("a", build("a"))
    with pytest.raises(ValueError):
        job.stage("b", build("b", fail=True))
    again = StagedJob(spark, str(tmp_path))
    assert again.stage("a", build("a")).count() == again.stage("b", build("b")).count() == 3
    assert built == ["a", "b", "b"]
