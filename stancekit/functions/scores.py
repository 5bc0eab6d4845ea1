"""Column expressions over arrays of class scores (logits).

Softmax, the first arg-max, confidence and log-loss are written with Spark's
higher-order array functions so that decoding stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def softmax(logits: Column, temperature: float = 1.0) -> Column:
    """Numerically stable softmax of an array<double>, optionally tempered."""
    t = max(float(temperature), 1e-8)
    scaled = F.transform(logits, lambda x: x / F.lit(t)) if t != 1.0 else logits
    m = F.array_max(scaled)
    e = F.transform(scaled, lambda x: F.exp(x - m))
    s = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / s)


def first_argmax(logits: Column) -> Column:
    """0-based position of the first largest value."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def log_sum_exp(logits: Column) -> Column:
    m = F.array_max(logits)
    return m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def cross_entropy(logits: Column, label: Column) -> Column:
    """-log softmax(logits)[label] = logsumexp(logits) - logits[label]."""
    return log_sum_exp(logits) - F.element_at(logits, (label + 1).cast("int"))


def kl_divergence(p: Column, q: Column) -> Column:
    """sum_k p_k * (log p_k - log q_k) over two probability arrays."""
    terms = F.zip_with(p, q, lambda a, b: F.when(a > 0, a * (F.log(a) - F.log(b))).otherwise(F.lit(0.0)))
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def decode(logits: Column) -> tuple[Column, Column, Column]:
    """(predicted_label, confidence, probabilities) for a logits array."""
    probs = softmax(logits)
    pred = first_argmax(logits)
    conf = F.element_at(probs, pred + 1)
    return pred, conf, probs
