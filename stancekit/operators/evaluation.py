"""Evaluation and model comparison over a long prediction table.

The prediction table has one row per (doc_id, model). Every metric groups by
``model``, so one pass serves any number of models. Per-model confusion counts
come from a single aggregation with one conditional count per cell, which also
zero-fills absent cells without any grid join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stancekit.functions import scores as S
from stancekit.functions.labels import CLASS_NAMES, VALID_CLASSES, class_name

# Model order used for ties and for side-by-side columns; other models follow by name.
MODEL_ORDER = ["tfidf_logreg", "embedding_mlp", "encoder_head", "teacher"]


def present_models(predictions: DataFrame) -> list[str]:
    """The models in ``predictions``: known ones in their order, then the others by name."""
    found = {r["model"] for r in predictions.select("model").distinct().collect()} - {None}
    return [m for m in MODEL_ORDER if m in found] + sorted(found - set(MODEL_ORDER))


def all_models(predictions: DataFrame) -> list[str]:
    """The known models in their order, present or not, then every further one by name."""
    return MODEL_ORDER + [m for m in present_models(predictions) if m not in MODEL_ORDER]


def decode_scores(logits: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Per row with logits: softmax probabilities, first arg-max and its probability."""
    pred, conf, probs = S.decode(F.col(logits_col))
    return logits.where(F.col(logits_col).isNotNull()).select(
        "doc_id", "model",
        pred.alias("predicted_label"), conf.alias("confidence"), probs.alias("probabilities"),
    )


def truth_table(labelled: DataFrame, label_col: str = "review_label",
                classes: list[int] = VALID_CLASSES) -> DataFrame:
    """doc_id and its true class, for rows whose label is a known class."""
    return labelled.where(F.col(label_col).isin(classes)).select(
        "doc_id", F.col(label_col).cast("int").alias("true_label"))


def scored_rows(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Predictions whose document has a known true class."""
    return predictions.join(truth, "doc_id")


def _cell(t: int, p: int) -> str:
    return f"c_{t}_{p}"


def cell_counts(scored: DataFrame, classes: list[int] = VALID_CLASSES, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """One row per ``by`` group (default: model): row count and one count per (true, predicted) cell."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for t in classes:
        for p in classes:
            aggs.append(F.count_if((F.col("true_label") == t) & (F.col("predicted_label") == p)).alias(_cell(t, p)))
    return scored.groupBy(*by).agg(*aggs)


def confusion_matrix(cells: DataFrame, classes: list[int] = VALID_CLASSES) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(t).alias("true_label"), F.lit(p).alias("predicted_label"), F.col(_cell(t, p)).alias("rows"))
        for t in classes for p in classes
    ])
    return cells.select("model", F.inline(entries))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class_metrics(cells: DataFrame, classes: list[int] = VALID_CLASSES,
                      by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Precision, recall, F1 and support per ``by`` group and class; 0 when undefined."""
    entries = []
    for c in classes:
        tp = F.col(_cell(c, c))
        predicted = sum((F.col(_cell(t, c)) for t in classes), F.lit(0))
        support = sum((F.col(_cell(c, p)) for p in classes), F.lit(0))
        entries.append(F.struct(
            F.lit(c).alias("class_id"), tp.alias("tp"), predicted.alias("predicted"), support.alias("support")))
    long = cells.select(*by, F.inline(F.array(*entries)))
    precision = _safe_ratio(F.col("tp"), F.col("predicted"))
    recall = _safe_ratio(F.col("tp"), F.col("support"))
    return (
        long.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .select(*by, "class_id", "precision", "recall", "f1", F.col("support").cast("long"),
                F.col("predicted").cast("long"), F.col("tp").cast("long"))
    )


def overall_metrics(per_class: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Accuracy, micro/macro/weighted F1 and macro precision and recall per ``by`` group.

    Macro averages run over classes seen in truth or prediction for the model.
    """
    present = (F.col("support") > 0) | (F.col("predicted") > 0)
    rows = F.sum("support")
    return per_class.groupBy(*by).agg(
        (F.sum("tp") / rows).alias("accuracy"),
        (F.sum("tp") / rows).alias("f1_micro"),
        F.avg(F.when(present, F.col("f1"))).alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / rows).alias("f1_weighted"),
        F.avg(F.when(present, F.col("precision"))).alias("precision_macro"),
        F.avg(F.when(present, F.col("recall"))).alias("recall_macro"),
        rows.cast("long").alias("rows"),
    )


def classification_report(per_class: DataFrame, names: list[str] = CLASS_NAMES) -> DataFrame:
    """Per-class rows plus accuracy, macro-average and weighted-average rows."""
    present = (F.col("support") > 0) | (F.col("predicted") > 0)
    classes = per_class.select(
        "model", class_name(F.col("class_id"), names).alias("row_name"),
        "precision", "recall", "f1", "support")
    rows = F.sum("support")
    summary = per_class.groupBy("model").agg(
        (F.sum("tp") / rows).alias("accuracy"),
        F.avg(F.when(present, F.col("precision"))).alias("macro_p"),
        F.avg(F.when(present, F.col("recall"))).alias("macro_r"),
        F.avg(F.when(present, F.col("f1"))).alias("macro_f"),
        (F.sum(F.col("precision") * F.col("support")) / rows).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / rows).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / rows).alias("w_f"),
        rows.cast("long").alias("support"),
    )
    null = F.lit(None).cast("double")
    extra = summary.select("model", F.inline(F.array(
        F.struct(F.lit("accuracy").alias("row_name"), null.alias("precision"), null.alias("recall"),
                 F.col("accuracy").alias("f1"), F.col("support").alias("support")),
        F.struct(F.lit("macro avg").alias("row_name"), F.col("macro_p").alias("precision"),
                 F.col("macro_r").alias("recall"), F.col("macro_f").alias("f1"), F.col("support").alias("support")),
        F.struct(F.lit("weighted avg").alias("row_name"), F.col("w_p").alias("precision"),
                 F.col("w_r").alias("recall"), F.col("w_f").alias("f1"), F.col("support").alias("support")),
    )))
    return classes.unionByName(extra)


def confidence_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("model").agg(
        F.avg("confidence").alias("mean_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


def calibration_table(scored: DataFrame, buckets: int = 10) -> DataFrame:
    """Per model and confidence bucket: rows, mean confidence and accuracy.

    Bucket b holds confidences in [b / buckets, (b + 1) / buckets); a
    confidence of 1 falls in the last bucket. A well-calibrated model has
    accuracy close to mean confidence in every bucket.
    """
    b = F.least(F.floor(F.col("confidence") * buckets), F.lit(buckets - 1)).cast("int")
    return scored.groupBy("model", b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("predicted_label") == F.col("true_label")).cast("double")).alias("accuracy"))


def model_leaderboard(overall: DataFrame) -> DataFrame:
    """Models ranked by macro F1, ties by name; the window runs over one row per model."""
    w = Window.orderBy(F.desc("f1_macro"), F.asc("model"))
    return overall.select(
        F.row_number().over(w).cast("int").alias("rank"), "model", "accuracy",
        "precision_macro", "recall_macro", "f1_macro", "rows")


def prediction_table(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", "model", "true_label", "predicted_label", "confidence",
        class_name(F.col("true_label")).alias("true_sentiment"),
        class_name(F.col("predicted_label")).alias("predicted_sentiment"),
    )


def _listed(predictions: DataFrame, models: list[str]) -> DataFrame:
    return predictions.where(F.col("model").isin(models))


def compare_predictions(predictions: DataFrame, models: list[str] | None = None) -> DataFrame:
    """One row per document: each model's class name and confidence side by side."""
    models = models or all_models(predictions)
    preds = _listed(predictions, models)
    aggs = []
    for m in models:
        hit = F.col("model") == m
        aggs.append(F.max(F.when(hit, class_name(F.col("predicted_label")))).alias(f"{m}_sentiment"))
        aggs.append(F.max(F.when(hit, F.col("confidence"))).alias(f"{m}_confidence"))
    return preds.groupBy("doc_id").agg(*aggs)


def confidence_pairs(predictions: DataFrame, model_a: str, model_b: str) -> DataFrame:
    a = predictions.where(F.col("model") == model_a).select("doc_id", F.col("confidence").alias("confidence_a"))
    b = predictions.where(F.col("model") == model_b).select("doc_id", F.col("confidence").alias("confidence_b"))
    return a.join(b, "doc_id")


def model_consensus(predictions: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Per document with two or more predictions: do all models agree, and on what."""
    models = models or present_models(predictions)
    g = _listed(predictions, models).groupBy("doc_id").agg(
        F.count(F.lit(1)).cast("int").alias("models"),
        F.min("predicted_label").alias("lo"), F.max("predicted_label").alias("hi"))
    agree = F.col("lo") == F.col("hi")
    return g.where(F.col("models") >= 2).select(
        "doc_id", "models", agree.alias("agree"), F.when(agree, F.col("lo")).alias("agreed_label"))


def model_position(models: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in models]).cast("array<string>"), F.col("model"))


def most_confident_model(predictions: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Per document, the most confident model; the model listed first wins ties."""
    models = models or present_models(predictions)
    preds = _listed(predictions, models).withColumn("_pos", model_position(models))
    best = preds.groupBy("doc_id").agg(F.max_by(
        F.struct("model", "predicted_label", "confidence"),
        F.struct(F.col("confidence"), -F.col("_pos"))).alias("b"))
    return best.select("doc_id", "b.model", "b.predicted_label", "b.confidence")


def prediction_distribution(predictions: DataFrame, models: list[str] | None = None,
                            classes: list[int] = VALID_CLASSES) -> DataFrame:
    """Class counts per model, zero-filled over every class some model predicted.

    One grouped pass counts each class per model (no pivot-value discovery
    pass); classes no model predicted are then dropped over the small result.
    """
    models = models or present_models(predictions)
    counts = _listed(predictions, models).groupBy("model").agg(*[
        F.count_if(F.col("predicted_label") == c).alias(f"_c{c}") for c in classes])
    long = counts.select("model", F.inline(F.array(*[
        F.struct(F.lit(c).alias("predicted_label"), F.col(f"_c{c}").alias("rows")) for c in classes])))
    # The window runs over models x classes rows.
    seen = F.sum("rows").over(Window.partitionBy("predicted_label"))
    return long.withColumn("_seen", seen).where(F.col("_seen") > 0).select(
        "model", F.col("predicted_label").cast("int"), F.col("rows").cast("long"))


def pairwise_agreement(predictions: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Per model pair: matching predictions over all texts any model predicted.

    Predictions are spread into one column per model (one row per text), then
    a single aggregation counts the matches of every pair. A text lacking one
    of the two predictions counts as a mismatch.
    """
    models = models or present_models(predictions)
    pairs = [(i, j) for i in range(len(models)) for j in range(i + 1, len(models))]
    if not pairs:
        return predictions.sparkSession.createDataFrame(
            [], "model_a string, model_b string, matches bigint, total bigint, percent double")
    preds = _listed(predictions, models)
    wide = preds.groupBy("doc_id").agg(*[
        F.max(F.when(F.col("model") == m, F.col("predicted_label"))).alias(f"p{i}") for i, m in enumerate(models)])
    counts = wide.agg(F.count(F.lit(1)).alias("total"), *[
        F.count_if(F.col(f"p{i}") == F.col(f"p{j}")).alias(f"m{i}_{j}") for i, j in pairs])
    entries = F.array(*[
        F.struct(F.lit(models[i]).alias("model_a"), F.lit(models[j]).alias("model_b"),
                 F.col(f"m{i}_{j}").alias("matches")) for i, j in pairs])
    long = counts.select("total", F.inline(entries))
    return long.select(
        "model_a", "model_b", F.col("matches").cast("long"), F.col("total").cast("long"),
        (F.try_divide(F.col("matches").cast("double"), F.col("total").cast("double")) * 100.0).alias("percent"))


def mean_agreement(pairwise: DataFrame) -> DataFrame:
    return pairwise.agg(F.count(F.lit(1)).cast("long").alias("pairs"), F.avg("percent").alias("mean_percent"))


def cross_entropy(logits: DataFrame, truth: DataFrame) -> DataFrame:
    """Mean log loss per model, plain and with balanced class weights.

    With w_c = N / (K * n_c) the weighted mean sum(w * loss) / sum(w) equals the
    plain mean over classes of each class's mean loss, so one grouped pass
    per (model, class) gives both.
    """
    rows = logits.where(F.col("logits").isNotNull()).join(truth, "doc_id").select(
        "model", "true_label", S.cross_entropy(F.col("logits"), F.col("true_label")).alias("loss"))
    per_class = rows.groupBy("model", "true_label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("loss").alias("s"))
    return per_class.groupBy("model").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("s") / F.sum("n")).alias("loss"),
        F.avg(F.col("s") / F.col("n")).alias("weighted_loss"),
    )


def soft_targets(logits: DataFrame, teacher: str = "teacher", temperature: float = 2.0) -> DataFrame:
    t = logits.where((F.col("model") == teacher) & F.col("logits").isNotNull())
    return t.select("doc_id", S.softmax(F.col("logits"), temperature).alias("soft"))


def distillation_loss(logits: DataFrame, truth: DataFrame, teacher: str = "teacher",
                      alpha: float = 0.7, temperature: float = 2.0) -> DataFrame:
    """alpha * CE(student, y) + (1 - alpha) * KL(teacher_T || student_T), mean per student."""
    valid = logits.where(F.col("logits").isNotNull())
    t = valid.where(F.col("model") == teacher).select("doc_id", F.col("logits").alias("t"))
    s = valid.where(F.col("model") != teacher).select("doc_id", "model", F.col("logits").alias("s"))
    rows = s.join(t, "doc_id").join(truth, "doc_id")
    ce = S.cross_entropy(F.col("s"), F.col("true_label"))
    kl = S.kl_divergence(S.softmax(F.col("t"), temperature), S.softmax(F.col("s"), temperature))
    loss = F.lit(alpha) * ce + F.lit(1.0 - alpha) * kl
    return rows.groupBy("model").agg(F.count(F.lit(1)).cast("long").alias("rows"), F.avg(loss).alias("loss"))
