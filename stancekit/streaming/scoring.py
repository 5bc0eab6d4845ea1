"""Incremental scoring: a file stream of posts, and a restartable labelling job.

``score_stream`` reads new files as they arrive, scores non-blank texts with
a supplied scorer and appends to a Parquet table. The file sink and the
checkpoint make each micro-batch land exactly once, so a stop and restart
with the same checkpoint neither loses nor repeats rows.

``label_corpus`` labels a table in fixed-size chunks. Chunks are cut once, by
rank in a seeded hash order, into a staging table partitioned by chunk, so
each chunk job reads only its own partition. A chunk's output is written to
a private folder and renamed into place; a chunk whose folder exists is
committed and is skipped on restart.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.functions.text import is_nonblank
from stancekit.operators import sampling as W
from stancekit.operators import scoring as P


def score_stream(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, scorer,
                 schema: T.StructType | str, text_col: str = "text", keep: tuple[str, ...] = ("id",),
                 batch_size: int = 16, files_per_trigger: int | None = 100, fmt: str = "parquet") -> DataFrame:
    """Drain every file now in ``input_dir`` into ``output_dir``; return the whole output table.

    Each micro-batch takes at most ``files_per_trigger`` new files (None: all),
    which bounds its size when a large backlog has built up.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.format(fmt).load(input_dir)
    rows = stream.where(is_nonblank(F.col(text_col))).select(*keep, text_col)
    scored = P.with_logits(rows, scorer, text_col, batch_size)
    pred, conf, _ = P.decode_columns(F.col("logits"), F.col("failed"))
    out = scored.select(*keep, text_col, pred.alias("predicted_label"), conf.alias("confidence"))
    query = (out.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(output_dir))
    query.awaitTermination()
    return spark.read.parquet(output_dir)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_chunks(spark: SparkSession, out_path: str) -> set[int]:
    """Chunk numbers whose output folder has been renamed into place."""
    if not _exists(spark, out_path):
        return set()
    fs, p = _fs(spark, out_path)
    done = set()
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("chunk="):
            done.add(int(name.split("=", 1)[1]))
    return done


def stage_chunks(spark: SparkSession, df: DataFrame, staging: str, chunk_size: int, key: str, seed) -> int:
    """Write the input once, tagged with its chunk, partitioned by chunk; return the chunk count.

    Chunks hold ``chunk_size`` rows each. Ranks follow hash buckets, so each task writes
    only the few chunks its buckets fall in.
    """
    marker = os.path.join(staging, "_SUCCESS")
    if not _exists(spark, marker):
        ranked = W.hash_rank(df, key, seed)
        tagged = ranked.withColumn("chunk", ((F.col("_rank") - 1) / chunk_size).cast("int")).drop("_rank")
        tagged.write.mode("overwrite").partitionBy("chunk").parquet(staging)
    staged = spark.read.parquet(staging)
    top = staged.agg(F.max("chunk")).first()[0]
    return 0 if top is None else int(top) + 1


def label_corpus(spark: SparkSession, df: DataFrame, out_path: str, scorer, chunk_size: int = 10_000,
                 batch_size: int = 64, key: str = "doc_id", text_col: str = "text",
                 out_col: str = "teacher_label", max_chunks: int | None = None, seed="chunks") -> DataFrame:
    """Label ``df`` chunk by chunk into ``out_path``; resumes after the last committed chunk.

    ``max_chunks`` stops after that many new chunks (for a bounded run); a
    later call with the same ``out_path`` continues where it stopped.
    """
    staging = os.path.join(out_path, "_staging")
    n_chunks = stage_chunks(spark, df, staging, chunk_size, key, seed)
    staged = spark.read.parquet(staging)
    done = committed_chunks(spark, out_path)
    processed = 0
    for chunk in range(n_chunks):
        if chunk in done:
            continue
        if max_chunks is not None and processed >= max_chunks:
            break
        part = staged.where(F.col("chunk") == chunk).drop("chunk")
        labelled = P.pseudo_label(part, scorer, text_col, out_col, batch_size)
        tmp = os.path.join(out_path, "_attempts", f"chunk={chunk}-{uuid.uuid4().hex[:8]}")
        labelled.write.mode("overwrite").parquet(tmp)
        fs, src = _fs(spark, tmp)
        _, dst = _fs(spark, os.path.join(out_path, f"chunk={chunk}"))
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not commit chunk {chunk}")
        processed += 1
    return read_labelled(spark, out_path, T.StructType([*df.schema.fields, T.StructField(out_col, T.IntegerType())]))


def read_labelled(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """The committed output: every chunk folder, without the chunk column."""
    done = sorted(committed_chunks(spark, out_path))
    if not done:
        return spark.createDataFrame([], schema)
    paths = [os.path.join(out_path, f"chunk={c}") for c in done]
    return spark.read.option("basePath", out_path).parquet(*paths).drop("chunk")
