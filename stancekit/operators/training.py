"""Distributed training with MLlib: TF-IDF logistic models, tuning, embedding networks.

Gradients are summed on executors; only coefficients (bounded by classes x
vocabulary size) reach the driver.

Penalties are stated as in the objective ``C * sum_i w_i * CE_i + |W|^2 / 2``.
A ``reg_param`` is MLlib's: the penalty beside the mean loss, with
standardisation off and intercepts unpenalised. Both have the same optimum
when ``reg_param = 1 / (C * sum_i w_i)``.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       MultilayerPerceptronClassificationModel)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.functions import scores as S
from stancekit.functions.labels import class_name
from stancekit.operators import evaluation as E
from stancekit.operators import features as X
from stancekit.operators import sampling as W
from stancekit.operators.logistic import TrainingRows, logistic_model
from stancekit.operators.network import fit_network
from stancekit.operators.store import StoredModel
from stancekit.session import materialize

# Convergence tolerance while comparing settings; final fits use a tighter one.
TUNING_TOL = 1e-6


# Rows per task for iterative optimisers. Every optimiser step is one job over
# all partitions, so many tiny partitions cost more in scheduling than they
# save; large inputs still get one task per this many rows. Features are
# computed and kept first, at full parallelism.
ROWS_PER_TASK = 200_000


# A network costs far more time per row than a linear model, so small inputs
# are worth spreading over all cores too.
NETWORK_ROWS_PER_CORE = 5_000


def sized_for_training(df: DataFrame, rows: int, per_core: int = ROWS_PER_TASK) -> DataFrame:
    """Coalesce (no shuffle) so each task holds at most about ``ROWS_PER_TASK`` rows.

    While there are cores left, a task takes only ``per_core`` rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    want = max(1, math.ceil(rows / ROWS_PER_TASK), min(cores, math.ceil(rows / per_core)))
    return df.coalesce(want) if want < df.rdd.getNumPartitions() else df


def fit_logistic(df: DataFrame, features_col: str, label_col: str, weight_col: str | None = None,
                 c: float = 1.0, max_iter: int = 300, tol: float = 1e-9, reg_param: float | None = None,
                 vocabulary: tuple[list[str], list[float]] | None = None) -> LogisticRegressionModel:
    """Multinomial logistic regression with an L2 penalty on coefficients only.

    With a ``vocabulary``, rows hold ``_terms`` and need no features yet.
    """
    rows = TrainingRows(df, features_col, label_col, weight_col, vocabulary)
    if rows.first_class >= rows.classes - 1:  # one class or no rows: nothing to optimise
        rows.release()
        if vocabulary:
            df = X.tfidf_of_terms(*vocabulary, features_col=features_col).transform(df)
        lr = LogisticRegression(featuresCol=features_col, labelCol=label_col, family="multinomial")
        found = (lr.setWeightCol(weight_col) if weight_col else lr).fit(df)
        # Made anew without its training summary, which holds the session and can't be sent to tasks.
        return logistic_model(found.coefficientMatrix.toArray(), found.interceptVector.toArray(), features_col)
    model = rows.fit(1.0 / c if reg_param is None else reg_param * rows.weight, max_iter, tol)
    rows.release()
    return model


def with_class_weights(df: DataFrame, label_col: str, out_col: str = "_w") -> DataFrame:
    """Add the balanced weight N / (K * n_c) of each row's class.

    Class sizes come from one grouped pass (their number is checked by
    ``class_counts``); the weights are then looked up from a small literal
    map, so no table is joined or broadcast.
    """
    counts = W.class_counts(df, label_col)
    n, k = sum(counts.values()), len(counts)
    weights = {c: n / (k * m) for c, m in counts.items()}
    return df.withColumn(out_col, W.class_value(weights, label_col))


@dataclass
class TextClassifier:
    """A TF-IDF featuriser and a logistic model, plus what scoring needs."""

    pipeline: PipelineModel
    terms: list[str]
    idf: list[float]
    settings: dict = field(default_factory=dict)

    @property
    def model(self) -> LogisticRegressionModel:
        return self.pipeline.stages[-1]

    def coefficients(self, spark) -> DataFrame:
        """Long coefficient table (class_id, term, coefficient)."""
        m = self.model.coefficientMatrix.toArray()
        rows = [(k, t, float(m[k, j])) for k in range(m.shape[0]) for j, t in enumerate(self.terms)]
        return spark.createDataFrame(rows, "class_id int, term string, coefficient double")

    def intercepts(self) -> list[float]:
        return [float(x) for x in self.model.interceptVector.toArray()]

    def stored(self, spark, tables: dict | None = None) -> StoredModel:
        """This model for a store, with its vocabulary; ``tables`` are the word lists that cleaned its texts."""
        vocab = spark.createDataFrame([(t, i, v) for i, (t, v) in enumerate(zip(self.terms, self.idf))],
                                      "term string, term_index int, idf double")
        return StoredModel(self.pipeline, "cleaned terms" if tables else "terms", self.settings,
                           {"vocabulary": vocab, **(tables or {})})

    def score(self, df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Class, name, confidence and probabilities from the model's logits."""
        out = self.pipeline.transform(df)
        logits = vector_to_array(F.col("rawPrediction"))
        pred, conf, probs = S.decode(logits)
        return out.select(key, pred.alias("predicted_label"), class_name(pred).alias("predicted_name"),
                          conf.alias("confidence"), probs.alias("probabilities"))


def train_text_classifier(rows: DataFrame, stops: list[str], label_col: str = "review_label",
                          text_col: str = "text", key: str = "doc_id", max_terms: int = 30_000,
                          c: float = 1.0, max_iter: int = 300, balanced: bool = True) -> TextClassifier:
    """Fit the TF-IDF vocabulary on ``rows``, then a class-weighted logistic model."""
    data = rows.select(F.col(label_col), F.col(label_col).cast("double").alias("_label"),
                       X.ngram_terms_column(F.col(text_col), stops).alias("_terms"))
    terms, idf = X.vocabulary_lists(X.tfidf_fit(data, max_terms, key, "_terms"))
    features = X.tfidf_pipeline(terms, idf, text_col, stops)
    weight_col = None
    if balanced:
        data = with_class_weights(data, label_col)
        weight_col = "_w"
    model = fit_logistic(data, "features", "_label", weight_col, c, max_iter, vocabulary=(terms, idf))
    pipeline = PipelineModel(stages=list(features.stages) + [model])
    settings = {"text_col": text_col, "label_col": label_col, "max_terms": max_terms, "c": c,
                "max_iter": max_iter, "balanced": balanced}
    return TextClassifier(pipeline, terms, idf, settings)


def objective(df: DataFrame, model: LogisticRegressionModel, label_col: str, weight_col: str | None,
              c: float) -> float:
    """C * sum_i w_i * CE_i + |W|^2 / 2 for a fitted model (to check optimality)."""
    out = model.transform(df)
    ce = S.cross_entropy(vector_to_array(F.col("rawPrediction")), F.col(label_col).cast("int"))
    w = F.col(weight_col) if weight_col else F.lit(1.0)
    loss = out.agg(F.sum(w * ce)).first()[0]
    coef = model.coefficientMatrix.toArray()
    return c * float(loss) + float((coef ** 2).sum()) / 2


def macro_f1(predictions: DataFrame) -> float:
    """Macro F1 of (true_label, predicted_label) rows, as overall_metrics defines it."""
    rows = predictions.withColumn("model", F.lit("m"))
    overall = E.overall_metrics(E.per_class_metrics(E.cell_counts(rows))).first()
    return float(overall["f1_macro"]) if overall else 0.0


def tuning_grid(seed: int = 42, trials: int = 6) -> list[tuple[float, int]]:
    """A seeded choice of ``trials`` settings from C in logspace(-2, 1, 6) x {300, 500, 700}."""
    cs = [10 ** (-2 + 3 * i / 5) for i in range(6)]
    grid = [(c, it) for c in cs for it in (300, 500, 700)]
    return sorted(random.Random(seed).sample(grid, trials))


@dataclass
class ClassModel:
    """A logistic model over the classes that its training rows hold.

    A class absent from training has no logit of its own: it gets probability 0.
    """

    classes: list[int]
    model: LogisticRegressionModel | None  # None when all training rows have one class

    def probabilities(self, df: DataFrame, positions: int = 3) -> DataFrame:
        """``df`` with ``probabilities`` for the class ids 0 .. positions - 1; null without training rows."""
        if not self.classes:
            return df.withColumn("probabilities", F.lit(None).cast("array<double>"))
        if self.model is None:
            known = {self.classes[0]: F.lit(1.0)}
        else:
            df = self.model.transform(df)
            known = {c: F.get("_p", i) for i, c in enumerate(self.classes)}
            df = df.withColumn("_p", S.softmax(vector_to_array(F.col("rawPrediction"))))
        out = df.withColumn("probabilities", F.array(*[known.get(k, F.lit(0.0)) for k in range(positions)]))
        return out.drop("_p", "rawPrediction", "probability", "prediction")


class ClassRows:
    """Rows of ``_terms`` with balanced weights for the classes present, for any number of fits."""

    def __init__(self, df: DataFrame, label_col: str, vocabulary: tuple[list[str], list[float]]):
        counts = W.class_counts(df, label_col)
        present = sorted(counts)
        self.classes, self.rows = [int(k) for k in present], None
        if len(present) > 1:
            n = sum(counts.values())
            weight = W.class_value({k: n / (len(present) * m) for k, m in counts.items()}, label_col)
            position = W.class_value({k: float(i) for i, k in enumerate(present)}, label_col)
            data = df.select("_terms", position.alias("_label"), weight.alias("_w"))
            self.rows = TrainingRows(data, "features", "_label", "_w", vocabulary)

    def fit(self, c: float = 1.0, max_iter: int = 300, tol: float = 1e-9) -> ClassModel:
        return ClassModel(self.classes, self.rows and self.rows.fit(1.0 / c, max_iter, tol))

    def release(self) -> None:
        if self.rows:
            self.rows.release()


class PartedCorpus:
    """Training rows in numbered parts, ready to fit on all parts but one.

    Terms are cut once and stored. The vocabulary and idf of each training
    side follow from one table of counts (:class:`TermCounts`).
    """

    def __init__(self, rows: DataFrame, part: Column, stops: list[str], label_col: str = "review_label",
                 text_col: str = "text", key: str = "doc_id", max_terms: int = 30_000):
        terms = X.ngram_terms_column(F.col(text_col), stops).alias("_terms")
        rows = rows.select(F.col(key).alias("key"), F.col(label_col).cast("int").alias("true_label"),
                           part.cast("int").alias("part"), terms)
        self.rows = materialize(rows, rows.sparkSession, "parted_terms")
        self.counts = X.TermCounts(self.rows, "part", "_terms")
        self.max_terms = max_terms

    def sides(self, part: int) -> tuple[ClassRows, DataFrame]:
        """Training rows outside ``part`` and the rows of ``part``, both with the training side's features."""
        terms, idf = X.vocabulary_lists(self.counts.without(part, self.max_terms))
        if not terms:  # nothing to tell rows apart by: one feature that no text has
            terms, idf = [" "], [1.0]
        train, test = self.rows.where(F.col("part") != part), self.rows.where(F.col("part") == part)
        test = X.tfidf_of_terms(terms, idf).transform(test).select("key", "true_label", "part", "features")
        return ClassRows(train, "true_label", (terms, idf)), test

    def predict_each(self, c: float = 1.0, max_iter: int = 300, tol: float = 1e-7) -> DataFrame:
        """Every row scored by the model of all other parts: key, part, true_label, probabilities."""
        out = self.rows.select("key", "part", "true_label", F.lit(None).cast("array<double>").alias("probabilities")).limit(0)
        for part in sorted(self.counts.sizes):
            rows, test = self.sides(part)
            scored = rows.fit(c, max_iter, tol).probabilities(test)
            rows.release()
            out = out.unionByName(materialize(scored.select(*out.columns), self.rows.sparkSession, "part_scores"))
        return out


def tune_logistic(rows: DataFrame, stops: list[str], label_col: str = "review_label", text_col: str = "text",
                  key: str = "doc_id", k: int = 3, settings: list[tuple[float, int]] | None = None,
                  max_terms: int = 30_000, seed: int = 42, parallelism: int = 3) -> DataFrame:
    """Score each setting on each stratified fold, refitting the vocabulary per fold.

    Features are computed once per fold and kept while every setting is
    fitted on them; up to ``parallelism`` settings are fitted at once (each
    fit is its own series of Spark jobs, as in MLlib's cross-validator).
    """
    settings = settings or tuning_grid(seed)
    folds = PartedCorpus(W.stratified_folds(rows, label_col, k, seed, key), F.col("fold"), stops, label_col,
                         text_col, key, max_terms)
    results = []
    for fold in sorted(folds.counts.sizes):
        train, held = folds.sides(fold)
        held = held.persist(StorageLevel.MEMORY_AND_DISK)

        def score(setting, train=train, held=held, fold=fold):
            c, it = setting
            scored = train.fit(c, it, TUNING_TOL).probabilities(held)
            pred = scored.select("true_label", S.first_argmax(F.col("probabilities")).alias("predicted_label"))
            return (float(c), int(it), fold, macro_f1(pred))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results.extend(pool.map(score, settings))
        train.release()
        held.unpersist()
    means = {}
    for c, it, _, f1 in results:
        means.setdefault((c, it), []).append(f1)
    best = max(sorted(means), key=lambda s: sum(means[s]) / len(means[s]), default=None)
    spark = rows.sparkSession
    return spark.createDataFrame(
        [(c, it, fold, f1, (c, it) == best) for c, it, fold, f1 in results],
        "c double, max_iter int, fold int, f1_macro double, best boolean")


def best_setting(trials: DataFrame) -> tuple[float, int]:
    r = trials.where("best").select("c", "max_iter").first()
    return float(r["c"]), int(r["max_iter"])


def evaluate_classifier(clf: TextClassifier, rows: DataFrame, label_col: str = "review_label",
                        key: str = "doc_id", name: str = "tfidf_logreg") -> DataFrame:
    """Classification report of a text classifier on labelled rows."""
    scored = clf.score(rows, key).join(
        rows.select(key, F.col(label_col).cast("int").alias("true_label")), key)
    return E.classification_report(E.per_class_metrics(E.cell_counts(scored.withColumn("model", F.lit(name)))))


# --- Networks over pooled word vectors ---------------------------------------

def fit_mlp(df: DataFrame, features_col: str, label_col: str, layers: list[int], max_iter: int = 100,
            seed: int = 42, initial=None) -> MultilayerPerceptronClassificationModel:
    """Sigmoid hidden layers and a softmax output, fitted with L-BFGS."""
    # The rows are kept before their partitions are merged. Otherwise the few
    # merged tasks of a small sample would read all that it was drawn from.
    df = df.select(features_col, label_col).persist(StorageLevel.MEMORY_AND_DISK)
    merged = sized_for_training(df, df.count(), NETWORK_ROWS_PER_CORE)
    rows = TrainingRows(merged, features_col, label_col, per_core=NETWORK_ROWS_PER_CORE)
    df.unpersist()
    model = fit_network(rows, layers, max_iter, 1e-6, seed, initial)
    rows.release()
    return model


def network_metrics(model, df: DataFrame, features_col: str, label_col: str) -> dict:
    """Accuracy, macro F1 and mean log loss of a network on labelled rows."""
    out = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    y = F.col(label_col).cast("int")
    pred = out.select(y.alias("true_label"), F.col("prediction").cast("int").alias("predicted_label"),
                      (-F.log(F.greatest(F.element_at(probs, y + 1), F.lit(1e-15)))).alias("loss"))
    pred = pred.persist(StorageLevel.MEMORY_AND_DISK)
    agg = pred.agg(F.avg((F.col("true_label") == F.col("predicted_label")).cast("double")).alias("acc"),
                   F.avg("loss").alias("loss")).first()
    f1 = macro_f1(pred)
    pred.unpersist()
    return {"accuracy": float(agg["acc"] or 0.0), "f1_macro": f1, "loss": float(agg["loss"] or 0.0)}


def train_early_stopping(train: DataFrame, valid: DataFrame, features_col: str, label_col: str,
                         layers: list[int], round_iters: int = 10, max_rounds: int = 20,
                         acc_patience: int = 5, f1_patience: int = 3, min_f1_gain: float = 0.001,
                         seed: int = 42):
    """Train in rounds (warm-started), keep the best round, stop early.

    Stops after ``acc_patience`` rounds without an accuracy gain or
    ``f1_patience`` rounds without a macro-F1 gain above ``min_f1_gain``.
    Returns (best model, history rows).
    """
    weights, best_model, history = None, None, []
    best_acc = best_f1 = last_gain = -1.0
    since_acc = since_f1 = 0
    best_round = 0
    for r in range(1, max_rounds + 1):
        model = fit_mlp(train, features_col, label_col, layers, round_iters, seed, weights)
        weights = model.weights
        m = network_metrics(model, valid, features_col, label_col)
        if m["accuracy"] > best_acc:
            best_acc, since_acc = m["accuracy"], 0
        else:
            since_acc += 1
        if m["f1_macro"] > best_f1:
            best_f1, best_round, best_model = m["f1_macro"], r, model
        if m["f1_macro"] > last_gain + min_f1_gain:
            last_gain, since_f1 = m["f1_macro"], 0
        else:
            since_f1 += 1
        stop = since_acc >= acc_patience or since_f1 >= f1_patience
        history.append((r, m["accuracy"], m["f1_macro"], m["loss"], stop))
        if stop:
            break
    rows = [(r, a, f, loss, r == best_round, s) for r, a, f, loss, s in history]
    return best_model, rows
