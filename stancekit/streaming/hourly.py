"""Hourly opinion counts over a stream of posts.

Two queries read the arriving files. One cleans and classifies the posts and
keeps a running count per hour in the state store: a row per hour, without a
watermark, so a post counts in its own hour however late it comes. Each
micro-batch writes the hours it changed to a folder of its own number, which a
repeated batch replaces, and the latest row of an hour holds its counts. The
other query sets rows with unreadable dates aside.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.functions import scores as S
from stancekit.operators import scoring as P

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Weekday, month, day, time, zone and year; the weekday and the zone may be any word.
DATE_PATTERN = r"^\s*\S+\s+([A-Z][a-z]{2})\s+(\d{1,2})\s+(\d{2}):(\d{2}):(\d{2})\s+\S+\s+(\d{4})\s*$"
COUNTS = ["posts", "negative", "neutral", "positive"]


def hour_of(date: Column) -> Column:
    """The hour of a date as written: 'Mon Apr 06 22:19:45 PDT 2009' gives '2009-04-06 22'.

    No zone shift takes place. Anything that is no such date gives null.
    """
    month, day, hour, minute, second, year = (F.regexp_extract(date, DATE_PATTERN, i) for i in range(1, 7))
    number = lambda c: c.try_cast("int")
    position = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month).cast("int")
    exists = F.try_make_timestamp_ntz(number(year), position, number(day), number(hour), number(minute),
                                      number(second).cast("double")).isNotNull()
    text = F.concat(year, F.lit("-"), F.lpad(position.cast("string"), 2, "0"), F.lit("-"), F.lpad(day, 2, "0"), F.lit(" "), hour)
    return F.when(exists, text)


def count_hourly(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, clean: Callable[[Column], Column],
                 scorer, schema: T.StructType | str, text_col: str = "text", date_col: str = "date",
                 batch_size: int = 64, files_per_trigger: int = 100, fmt: str = "parquet") -> DataFrame:
    """Count every post now in ``input_dir`` and return the counts of all hours so far.

    ``scorer`` sees texts as ``clean`` leaves them; a text that is empty then
    counts in ``posts`` only. With the same folders a later call goes on where
    this one ended or failed, and neither loses nor repeats a post.
    """
    posts = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).format(fmt)
             .load(input_dir).withColumn("_hour", hour_of(F.col(date_col))))

    aside = posts.where("_hour is null").drop("_hour").writeStream.format("parquet").outputMode("append")
    aside = (aside.option("checkpointLocation", os.path.join(checkpoint_dir, "unreadable")).trigger(availableNow=True)
             .start(os.path.join(output_dir, "unreadable")))

    texts = posts.where("_hour is not null").select(F.col("_hour").alias("hour"), clean(F.col(text_col)).alias("clean"))
    scored = P.with_logits(texts, scorer, "clean", batch_size, score_when=F.col("clean") != "")
    label = S.first_argmax(F.col("logits"))
    counts = scored.groupBy("hour").agg(F.count(F.lit(1)).alias("posts"), *[
        F.count_if(label == k).alias(name) for k, name in enumerate(COUNTS[1:])])

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output_dir, "hours", f"batch={number}"))

    running = (counts.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
               .option("checkpointLocation", os.path.join(checkpoint_dir, "hours")).start())
    try:
        running.awaitTermination()
        aside.awaitTermination()
    finally:
        running.stop()
        aside.stop()
    return hourly_counts(spark, output_dir)


def hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per hour: its latest counts."""
    schema = "hour string, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", batch bigint"
    saved = spark.read.schema(schema).parquet(os.path.join(output_dir, "hours"))
    latest = saved.groupBy("hour").agg(F.max_by(F.struct(*COUNTS), "batch").alias("last"))
    return latest.select("hour", "last.*")
