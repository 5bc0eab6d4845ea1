"""Training jobs: TF-IDF logistic models, tuning, refits, encoder heads,
distilled students, networks over pooled word vectors, and tests of the linear
model on texts it never saw. Jobs that score with stored models are in
:mod:`stancekit.plans.stored`."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.functions import scores as S
from stancekit.functions import text as T
from stancekit.functions.labels import CLASS_NAMES, VALID_CLASSES, class_name
from stancekit.operators import evaluation as E
from stancekit.operators import features as X
from stancekit.operators import sampling as W
from stancekit.operators import training as TR
from stancekit.operators.ranking import with_rank
from stancekit.operators.store import StoredModel, save_model
from stancekit.plans.corpus import training_rows
from stancekit.session import materialize, read_table, scratch_path

LABEL = "review_label"
MODEL_NAME = "tfidf_logreg"
LAYERS_HIDDEN = 128


def train_logistic(spark: SparkSession, folder: str, c: float = 1.0, max_iter: int = 300) -> DataFrame:
    """Coefficient table of a class-balanced logistic model on TF-IDF of the raw text."""
    stops = X.stop_list(read_table(spark, folder, "stop_words"))
    clf = TR.train_text_classifier(training_rows(spark, folder), stops, LABEL, c=c, max_iter=max_iter)
    return clf.coefficients(spark)


def tune_logistic(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    stops = X.stop_list(read_table(spark, folder, "stop_words"))
    rows = materialize(training_rows(spark, folder), spark, "tune_rows")
    return TR.tune_logistic(rows, stops, LABEL, seed=seed)


def _tune_and_report(spark: SparkSession, rows: DataFrame, stops: list[str], seed: int):
    """Tune on the training side, report the best setting on the held-out side."""
    split = materialize(W.stratified_split(rows, LABEL, 0.2, seed), spark, "split_rows")
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    trials = TR.tune_logistic(train, stops, LABEL, seed=seed)
    c, it = TR.best_setting(trials)
    held_out = TR.evaluate_classifier(TR.train_text_classifier(train, stops, LABEL, c=c, max_iter=it), test)
    return trials, c, it, held_out


def refit_best(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Held-out report of the best tuned setting; the model is then refitted on all rows."""
    stops = X.stop_list(read_table(spark, folder, "stop_words"))
    rows = materialize(training_rows(spark, folder), spark, "refit_rows")
    _, c, it, held_out = _tune_and_report(spark, rows, stops, seed)
    final = TR.train_text_classifier(rows, stops, LABEL, c=c, max_iter=it)
    path = save_model(spark, final.stored(spark), scratch_path(spark, "model_store"), MODEL_NAME)
    return held_out.select("*", F.lit(c).alias("c"), F.lit(it).alias("max_iter"), F.lit(path).alias("stored_at"))


def train_tfidf_logreg_job(spark: SparkSession, folder: str, frac: float = 0.1, seed: int = 42,
                           store: str | None = None) -> DataFrame:
    """Filter, tune and evaluate on a sample, then refit on every row and store the model."""
    stops = X.stop_list(read_table(spark, folder, "stop_words"))
    rows = materialize(training_rows(spark, folder), spark, "job_rows")
    sample = materialize(W.sample_fraction(rows, frac, seed), spark, "job_sample")
    trials, c, it, held_out = _tune_and_report(spark, sample, stops, seed)
    final = TR.train_text_classifier(rows, stops, LABEL, c=c, max_iter=it)
    path = save_model(spark, final.stored(spark), store or scratch_path(spark, "model_store"), MODEL_NAME)
    return held_out.select("*", F.lit(c).alias("c"), F.lit(it).alias("max_iter"), F.lit(path).alias("stored_at"))


def fit_encoder_head(df: DataFrame, vector_col: str, label_col: str, lam: float = 1e-3):
    """Class-weighted logistic head on vectors; a penalty of ``lam`` on the coefficients, none on intercepts."""
    data = TR.with_class_weights(df, label_col).select(
        array_to_vector(F.transform(vector_col, lambda x: x.cast("double"))).alias("features"),
        F.col(label_col).cast("double").alias("_label"), "_w")
    reg = lam / float(data.agg(F.sum("_w")).first()[0])
    return TR.fit_logistic(data, "features", "_label", "_w", reg_param=reg, max_iter=500)


def is_sound_vector(vector) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def train_encoder_head(spark: SparkSession, folder: str, lam: float = 1e-3, seed: int = 42) -> DataFrame:
    """Class-weighted logistic head on frozen encoder outputs (the embeddings table)."""
    # Rows without a sound vector or a class cannot be trained on.
    emb = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label").where(
        is_sound_vector(F.col("embedding")) & F.col("label").isNotNull())
    split = W.train_val_test_split(emb, "label", seed=seed, key="vec_id")
    model = fit_encoder_head(split.where(F.col("split") == "train"), "embedding", "label", lam)
    m = model.coefficientMatrix.toArray()
    rows = [(k, j, float(m[k, j])) for k in range(m.shape[0]) for j in range(m.shape[1])]
    return spark.createDataFrame(rows, "class_id int, feature int, coefficient double")


def distill_student(spark: SparkSession, folder: str, alpha: float = 0.7, temperature: float = 2.0,
                    teacher: str = "teacher", max_terms: int = 30_000) -> DataFrame:
    """Linear student fitted to alpha * hard labels + (1 - alpha) * softened teacher targets.

    Each row becomes one row per class k weighted by its target, so the
    weighted multinomial loss equals sum_i sum_k -target_ik log p_ik.
    """
    stops = X.stop_list(read_table(spark, folder, "stop_words"))
    logits = read_table(spark, folder, "model_logits").where(
        (F.col("model") == teacher) & F.col("logits").isNotNull()).select("doc_id", "logits")
    # The vocabulary is that of all training rows; rows without teacher logits add no target.
    everything = training_rows(spark, folder)
    terms_df = everything.select("doc_id", X.ngram_terms_column(F.col("text"), stops).alias("terms"))
    terms, idf = X.vocabulary_lists(X.tfidf_fit(terms_df, max_terms))
    rows = everything.join(logits, "doc_id")
    soft = S.softmax(F.col("logits"), temperature)
    y = F.col(LABEL).cast("int")
    targets = F.array(*[F.struct(
        F.lit(k).cast("double").alias("_label"),
        (F.lit(alpha) * (y == k).cast("double") + F.lit(1.0 - alpha) * F.element_at(soft, k + 1)).alias("_w"))
        for k in range(3)])
    rows = materialize(rows.select("doc_id", "text", F.inline(targets)), spark, "distill_rows")
    data = X.tfidf_pipeline(terms, idf, "text", stops).transform(rows)
    model = TR.fit_logistic(data, "features", "_label", "_w", c=1.0, max_iter=500)
    clf = TR.TextClassifier(X.tfidf_pipeline(terms, idf, "text", stops), terms, idf)
    clf.pipeline.stages.append(model)
    return clf.coefficients(spark)


def word_vector_table(spark: SparkSession, folder: str, dim: int = 100) -> DataFrame:
    """Vectors of the training vocabulary's words: what a stored network needs to read texts."""
    vectors, _ = X.scan_word_vectors(read_table(spark, folder, "word_vectors"), dim)
    return materialize(X.covered_words(X.build_vocabulary(training_rows(spark, folder)), vectors), spark, "covered_words")


def pooled_vectors(spark: SparkSession, folder: str, dim: int = 100, table: DataFrame | None = None) -> DataFrame:
    """Training rows with the mean of all their words' vectors as ``features``."""
    table = word_vector_table(spark, folder, dim) if table is None else table
    words = training_rows(spark, folder).select("doc_id", LABEL, T.split_whitespace(F.lower("text")).alias("_w"))
    out = X.mean_word_vectors(words, "_w", table, dim=dim).select(
        "doc_id", LABEL, array_to_vector(F.col("vector")).alias("features"),
        F.col(LABEL).cast("double").alias("_label"))
    return materialize(out, spark, "pooled_vectors")


def vector_model(model, table: DataFrame, dim: int = 100) -> StoredModel:
    """A model on mean word vectors, ready for a store."""
    return StoredModel(PipelineModel(stages=[model]), "word vectors", {"dim": dim}, {"vectors": table})


def train_embedding_classifier(spark: SparkSession, folder: str, frac: float = 0.1, seed: int = 42,
                               dim: int = 100, max_iter: int = 100, store: str | None = None) -> DataFrame:
    """A [D, 128, 3] network on pooled vectors: fitted on a sample, then on all training rows.

    Returns held-out accuracy, macro F1 and log loss of both fits. The network
    that is stored is fitted on every row, held-out ones included.
    """
    table = word_vector_table(spark, folder, dim)
    data = pooled_vectors(spark, folder, dim, table)
    split = W.stratified_split(data, LABEL, 0.2, seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    layers = [dim, LAYERS_HIDDEN, 3]
    sample = W.sample_fraction(train, frac, seed)
    first = TR.fit_mlp(sample, "features", "_label", layers, max_iter, seed)
    # The all-rows fit starts from fresh weights: weights fitted to a small
    # sample can give some other rows probability 0, an infinite loss that
    # stops the optimiser at its starting point.
    full = TR.fit_mlp(train, "features", "_label", layers, max_iter, seed)
    out = []
    for stage, model, n in (("sample", first, sample.count()), ("full", full, train.count())):
        m = TR.network_metrics(model, test, "features", "_label")
        out.append((stage, n, m["accuracy"], m["f1_macro"], m["loss"]))
    final = TR.fit_mlp(split, "features", "_label", layers, max_iter, seed)
    save_model(spark, vector_model(final, table, dim), store or scratch_path(spark, "model_store"), "embedding_mlp")
    split.unpersist()
    return spark.createDataFrame(
        out, "stage string, train_rows bigint, accuracy double, f1_macro double, loss double")


def train_early_stopping(spark: SparkSession, folder: str, seed: int = 42, dim: int = 100,
                         round_iters: int = 10, max_rounds: int = 20, store: str | None = None) -> DataFrame:
    """Round-by-round history of a warm-started network with early stopping on validation rows.

    The best round's network is stored.
    """
    table = word_vector_table(spark, folder, dim)
    data = pooled_vectors(spark, folder, dim, table)
    split = W.train_val_test_split(data, LABEL, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    valid = split.where(F.col("split") == "validation")
    best, history = TR.train_early_stopping(train, valid, "features", "_label", [dim, LAYERS_HIDDEN, 3],
                                         round_iters, max_rounds, seed=seed)
    if best is not None:
        save_model(spark, vector_model(best, table, dim), store or scratch_path(spark, "model_store"), "embedding_mlp")
    split.unpersist()
    return spark.createDataFrame(
        history, "round int, accuracy double, f1_macro double, loss double, best boolean, stopped boolean")


# --- Models tested on rows they never saw ----------------------------------------

def held_out_report(spark: SparkSession, folder: str, seed: int = 42, store: str | None = None) -> DataFrame:
    """How the tuned linear model does on held-out rows: metrics and confusion counts in one table.

    The setting, vocabulary and model come from the training side alone. That
    model is stored with its vocabulary.
    """
    stops = X.stop_list(read_table(spark, folder, "stop_words"))
    split = materialize(W.stratified_split(training_rows(spark, folder), LABEL, 0.2, seed), spark, "split_rows")
    train, test = split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")
    c, it = TR.best_setting(TR.tune_logistic(train, stops, LABEL, seed=seed))
    clf = TR.train_text_classifier(train, stops, LABEL, c=c, max_iter=it)
    save_model(spark, clf.stored(spark), store or scratch_path(spark, "model_store"), MODEL_NAME)
    scored = clf.score(test).join(test.select("doc_id", F.col(LABEL).cast("int").alias("true_label")), "doc_id")
    cells = materialize(E.cell_counts(scored.withColumn("model", F.lit(MODEL_NAME))), spark, "held_out_cells")
    wide = E.confusion_matrix(cells).groupBy(class_name(F.col("true_label")).alias("row_name")).pivot(
        "predicted_label", VALID_CLASSES).agg(F.sum("rows"))
    names = [F.col(str(k)).alias(f"as_{n.lower()}") for k, n in zip(VALID_CLASSES, CLASS_NAMES)]
    report = E.classification_report(E.per_class_metrics(cells)).drop("model")
    return report.join(wide.select("row_name", *names), "row_name", "left")


def leave_source_out(spark: SparkSession, folder: str) -> DataFrame:
    """How well the linear model does on a source corpus when it is trained on the others only."""
    stops = X.stop_list(read_table(spark, folder, "stop_words"))
    rows = training_rows(spark, folder)
    sources = sorted(W.class_counts(rows, "source"))
    if not sources:
        return spark.createDataFrame([], LEFT_OUT_SCHEMA)
    number = W.class_value({s: i for i, s in enumerate(sources)}, "source")
    parted = TR.PartedCorpus(rows, number, stops, LABEL)
    sizes = parted.counts.sizes
    known = parted.predict_each().where("probabilities is not null").withColumn(
        "predicted_label", S.first_argmax(F.col("probabilities")))
    metrics = E.overall_metrics(E.per_class_metrics(E.cell_counts(known, by=("part",)), by=("part",)), by=("part",))
    found = {r["part"]: (r["accuracy"], r["f1_macro"]) for r in metrics.collect()}
    return spark.createDataFrame(
        [(s, sum(sizes.values()) - sizes[i], sizes[i], *found.get(i, (None, None))) for i, s in enumerate(sources)],
        LEFT_OUT_SCHEMA)


LEFT_OUT_SCHEMA = "source string, train_rows bigint, test_rows bigint, accuracy double, f1_macro double"


def suspect_labels(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Training rows ranked by how unlikely their label is to a model that never saw their text.

    Rows with equal text share a part, and each part is scored by the model of
    the others. Rank 1 is the label to check first.
    """
    stops = X.stop_list(read_table(spark, folder, "stop_words"))
    rows = training_rows(spark, folder)
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    scored = TR.PartedCorpus(rows, part, stops, LABEL).predict_each()
    # A part without others to learn from knows no class.
    probs = F.coalesce("probabilities", F.array_repeat(F.lit(0.0), len(VALID_CLASSES)))
    scored = scored.select(
        F.col("key").alias("doc_id"), F.col("true_label").cast("long").alias(LABEL),
        S.first_argmax(probs).alias("suggested_label"),
        F.get(probs, F.col("true_label")).alias("label_probability"), probs.alias("probabilities"))
    return with_rank(materialize(scored, spark, "label_scores"), "label_probability")
