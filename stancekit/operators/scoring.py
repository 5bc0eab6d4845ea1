"""Batched inference with a supplied scorer, and pseudo-labelling.

A *scorer* is a picklable object; calling it with a list of texts returns one
list of class logits per text. If it has a ``load()`` method, that is called
once per task and its result is used instead, so heavy models are loaded on
executors, never shipped from the driver. Python runs only inside
``mapInPandas`` (Arrow batches); logits are decoded to classes in the JVM.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.functions import scores as S
from stancekit.functions.text import is_nonblank, split_whitespace

# The opt-in fallback for a failed batch: class 1 with these probabilities.
FALLBACK_PROBABILITIES = [0.33, 0.34, 0.33]
FALLBACK_CLASS = 1


class LexiconScorer:
    """A scorer whose logit for class k counts the text's words in cue list k.

    Words are the lower-cased text split on white space. ``start`` holds the
    logits of a text without cues, 0 by default.
    """

    def __init__(self, cues: list[list[str]], start: list[float] | None = None):
        self.cues = [frozenset(c) for c in cues]
        self.start = start or [0.0] * len(cues)

    def __call__(self, texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            words = (t or "").lower().split()
            out.append([b + sum(1 for w in words if w in cue) for b, cue in zip(self.start, self.cues)])
        return out


def _loaded(scorer):
    load = getattr(scorer, "load", None)
    return load() if callable(load) else scorer


def with_logits(df: DataFrame, scorer, text_col: str = "text", batch_size: int = 16,
                fallback: bool = False, score_when: Column | None = None) -> DataFrame:
    """Add ``logits array<double>`` and ``failed boolean`` to every row.

    Rows where ``score_when`` is false get null logits. A scorer error fails
    the job unless ``fallback`` is set; then the batch's rows get null logits
    and ``failed`` true.
    """
    flag = "_score"
    src = df.withColumn(flag, score_when if score_when is not None else F.lit(True))
    schema = T.StructType(src.schema.fields + [
        T.StructField("logits", T.ArrayType(T.DoubleType())), T.StructField("failed", T.BooleanType())])

    flag_at, text_at = src.columns.index(flag), src.columns.index(text_col)

    def run(batches):
        model = _loaded(scorer)
        for batch in batches:
            logits = [None] * batch.num_rows
            failed = [False] * batch.num_rows
            idx = [i for i, ok in enumerate(batch.column(flag_at).to_pylist()) if ok]
            texts = batch.column(text_at).to_pylist()
            for start in range(0, len(idx), batch_size):
                part = idx[start:start + batch_size]
                try:
                    scores = model([texts[i] for i in part])
                    if len(scores) != len(part):
                        raise ValueError("scorer returned a wrong number of rows")
                    for i, s in zip(part, scores):
                        logits[i] = [float(x) for x in s]
                except Exception:
                    if not fallback:
                        raise
                    for i in part:
                        failed[i] = True
            added = [pa.array(logits, pa.list_(pa.float64())), pa.array(failed, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return src.mapInArrow(run, schema).drop(flag)


def decode_columns(logits: Column, failed: Column) -> tuple[Column, Column, Column]:
    """(predicted_label, confidence, probabilities), with the fallback for failed rows."""
    pred, conf, probs = S.decode(logits)
    fb = F.array(*[F.lit(p) for p in FALLBACK_PROBABILITIES])
    return (
        F.when(failed, F.lit(FALLBACK_CLASS)).otherwise(pred).cast("int"),
        F.when(failed, F.lit(FALLBACK_PROBABILITIES[FALLBACK_CLASS])).otherwise(conf),
        F.when(failed, fb).otherwise(probs),
    )


def predict_batches(df: DataFrame, scorer, text_col: str = "text", key: str = "doc_id",
                    batch_size: int = 16, fallback: bool = False) -> DataFrame:
    """Class, confidence and probabilities for every non-blank text."""
    rows = df.where(is_nonblank(F.col(text_col))).select(key, text_col)
    scored = with_logits(rows, scorer, text_col, batch_size, fallback)
    pred, conf, probs = decode_columns(F.col("logits"), F.col("failed"))
    return scored.select(key, pred.alias("predicted_label"), conf.alias("confidence"),
                         probs.alias("probabilities"), "failed")


def pseudo_label(df: DataFrame, scorer, text_col: str = "text", out_col: str = "teacher_label",
                 batch_size: int = 64, fallback: bool = False) -> DataFrame:
    """Every input row with the teacher's class; blank text gets null."""
    scored = with_logits(df, scorer, text_col, batch_size, fallback, score_when=is_nonblank(F.col(text_col)))
    pred, _, _ = decode_columns(F.col("logits"), F.col("failed"))
    label = F.when(F.col("logits").isNotNull() | F.col("failed"), pred)
    return scored.withColumn(out_col, label.cast("int")).drop("logits", "failed")
