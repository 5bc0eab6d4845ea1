"""Label spaces and their encodings.

Two label spaces exist: the three opinion classes a teacher model assigns
(0 Negative, 1 Neutral, 2 Positive) and the two source polarities (0 negative,
1 positive). Lookups are literal arrays and maps, so they fold into the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opinion class names by class id 0, 1, 2.
CLASS_NAMES = ["Negative", "Neutral", "Positive"]
# Source polarity names by label 0, 1.
POLARITY_NAMES = ["negative", "positive"]
VALID_CLASSES = [0, 1, 2]


def class_name(class_id: Column, names: list[str] = CLASS_NAMES) -> Column:
    """Class id to name; other ids and null give null."""
    arr = F.array(*[F.lit(n) for n in names])
    idx = class_id.cast("int")
    return F.when((idx >= 0) & (idx < len(names)), F.get(arr, idx))


def polarity_name(label: Column) -> Column:
    return class_name(label, POLARITY_NAMES)


def as_class_id(value: Column) -> Column:
    """A label read as an integer: numbers and numeric text ('1.0' is 1).

    Text that is not a whole number gives null.
    """
    d = value.cast("string").try_cast("double")
    return F.when(d == F.floor(d), d.cast("long"))


def encode_class(value: Column, names: list[str] = CLASS_NAMES) -> Column:
    """Class names (case and surrounding spaces ignored) or ids to 0, 1, 2; else -1."""
    text = F.lower(F.trim(value.cast("string")))
    by_name = F.try_element_at(
        F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n.lower()), F.lit(i))]), text
    )
    num = as_class_id(value)
    by_id = F.when(num.isin(list(range(len(names)))), num.cast("int"))
    return F.coalesce(by_name, by_id, F.lit(-1)).cast("int")


def is_valid_class(value: Column, classes: list[int] = VALID_CLASSES) -> Column:
    return F.coalesce(as_class_id(value).isin(classes), F.lit(False))
