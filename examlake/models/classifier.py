"""Logistic regression over scalar feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    exp,
    get,
    greatest,
    isnotnull,
    least,
    lit,
)

_MIN_PROBABILITY = 1e-4


def clip_probability(probability: Column) -> Column:
    """Clip a probability so that it lies strictly between 0 and 1."""
    return least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )


def _softmax(logits_col: str, num_classes: int) -> Column:
    exp_logits = [
        exp(get(logits_col, index) - array_max(logits_col))
        for index in range(num_classes)
    ]
    return array(*(exp_logit / sum(exp_logits) for exp_logit in exp_logits))


def with_class_probabilities(
    df: DataFrame, features: Sequence[Column], label: Column, classes: int
) -> DataFrame:
    """Fit on rows with a non-null ``label`` and add ``chances``, an array of class probabilities, to all rows.

    Labels range from 0 to ``classes`` - 1. If fewer than two classes are present, no model is fitted and
    every row gets the Laplace-smoothed class priors. ``df`` is scanned several times.
    """
    examples = df.withColumns(
        {"features": array_to_vector(array(*features)), "label": label.cast("int")}
    )
    train_df = examples.filter(isnotnull("label"))
    class_counts = train_df.agg(
        *(count_if(col("label") == class_index) for class_index in range(classes))
    ).first()
    if sum(count > 0 for count in class_counts) < 2:
        return df.withColumn(
            "chances",
            lit(
                [(count + 1) / (sum(class_counts) + classes) for count in class_counts]
            ),
        )
    model = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=50, tol=1e-4
    ).fit(train_df)
    coefficients = model.coefficientMatrix.toArray().tolist()
    intercepts = model.interceptVector.toArray().tolist()
    # Score with column expressions to avoid a vector per row and stay within whole-stage codegen.
    logits = [
        sum(
            (
                feature * weight
                for feature, weight in zip(features, weights, strict=True)
            ),
            lit(intercept),
        )
        for weights, intercept in zip(coefficients, intercepts, strict=True)
    ]
    return df.withColumn("chances", array(*logits)).withColumn(
        "chances", _softmax("chances", len(logits))
    )
