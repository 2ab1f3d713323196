"""Joint estimation of student ability and question difficulty using a Rasch model with a standard normal prior.

Students and questions are the nodes of a graph whose edges are responses. There can be billions of
them, so their parameters are stored in a table. Each iteration joins that table to the responses,
aggregates each node's gradient and curvature, and updates all nodes with a Newton step. Anderson
acceleration combines the last few steps and only needs to collect a small matrix of inner products.

The objective's Hessian is the identity plus a graph Laplacian. The largest absolute gradient therefore
bounds every parameter's distance from its optimum, so the stopping criterion guarantees the tolerance.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)

from examlake.models.responses import RESPONSE_KEY, first_responses
from examlake.operators.joins import lookup_join
from examlake.runtime import materialize, write_through
from examlake.schemas import QUESTION_KEY

# Number of recent iterations used for Anderson acceleration.
_HISTORY_SIZE = 8

# Fallback step that always lowers the loss, because it uses an upper bound on the curvature.
_SAFE_STEP = "values[0] - slopes[0] / (1 + responses / 2)"


@dataclass(frozen=True)
class _Pass:
    """Per-node history of ``values`` and gradients (``slopes``), newest first, with aggregate metrics."""

    nodes: DataFrame
    loss: float
    steepest_slope: float
    mean_steps: list[float]
    inner_products: np.ndarray

    def blended_step(self) -> str:
        """Return the SQL expression for a node's next value using Anderson acceleration.

        This is a Newton step from the combination of recent iterates that minimizes the combined gradient norm.
        Shifting all values by a constant changes only the prior, so the optimum has mean zero. Steps are
        centred to preserve that mean.
        """
        norms = np.sqrt(np.diag(self.inner_products))
        correlations = self.inner_products / np.outer(norms, norms) + 1e-10 * np.eye(
            len(norms)
        )
        weights = np.linalg.solve(correlations, 1 / norms) / norms
        return " + ".join(
            f"{weight!r}D * (values[{i}] - slopes[{i}] / curvature + {self.mean_steps[i]!r}D)"
            for i, weight in enumerate((weights / weights.sum()).tolist())
        )


def _build_indexed_graph(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes and edges, with a numeric ``node`` id per student and question to keep shuffled rows narrow."""
    counts = responses.groupingSets([["student_id"], QUESTION_KEY], *RESPONSE_KEY).agg(
        count("*").alias("responses"), count_if("is_correct").alias("correct")
    )
    nodes = write_through(counts.withColumn("node", monotonically_increasing_id()))
    students = nodes.filter(isnotnull("student_id")).selectExpr(
        "student_id", "node AS student"
    )
    questions = nodes.filter(isnull("student_id")).selectExpr(
        *QUESTION_KEY, "node AS question"
    )
    edges = lookup_join(
        lookup_join(responses, students, ["student_id"]), questions, QUESTION_KEY
    )
    return nodes, write_through(edges.select("student", "question", "is_correct"))


def _evaluate_derivatives(
    edges: DataFrame, nodes: DataFrame, history_size: int
) -> _Pass:
    """Compute gradient and curvature at each node's ``value``, keeping ``history_size`` iterates including this one."""
    abilities = nodes.selectExpr("node AS student", "value AS ability")
    difficulties = nodes.selectExpr("node AS question", "value AS difficulty")
    node_totals = (
        edges.join(abilities, "student", "left")
        .join(difficulties, "question", "left")
        .selectExpr(
            "student",
            "question",
            "1 / (1 + exp(difficulty - ability)) - int(is_correct) AS error",
        )
        .selectExpr("stack(2, student, error, question, -error) AS (node, error)")
        .groupBy("node")
        .agg(
            expr("sum(error) AS error"),
            expr("1 + sum(abs(error) * (1 - abs(error))) AS curvature"),
            expr("-sum(ln(greatest(1 - abs(error), 1e-300))) AS surprise"),
        )
    )
    derivatives = node_totals.join(nodes.drop("curvature", "loss"), "node").selectExpr(
        "node",
        "responses",
        "curvature",
        f"slice(array_prepend(values, value), 1, {history_size}) AS values",
        f"slice(array_prepend(slopes, value + error), 1, {history_size}) AS slopes",
        "(surprise + value * value) / 2 AS loss",
    )
    pairs = list(combinations_with_replacement(range(history_size), 2))
    observation = Observation()
    observed = derivatives.observe(
        observation,
        expr("coalesce(sum(loss), 0) AS loss"),
        expr("coalesce(max(abs(slopes[0])), 0) AS steepest_slope"),
        *(
            expr(f"coalesce(avg(slopes[{i}] / curvature), 0) AS mean_step_{i}")
            for i in range(history_size)
        ),
        *(
            expr(
                f"coalesce(sum(slopes[{i}] * slopes[{j}] / curvature), 0) AS product_{i}_{j}"
            )
            for i, j in pairs
        ),
    )
    materialized = write_through(observed)
    metrics = observation.get
    inner_products = np.zeros((history_size, history_size))
    for i, j in pairs:
        inner_products[i, j] = inner_products[j, i] = metrics[f"product_{i}_{j}"]
    mean_steps = [metrics[f"mean_step_{i}"] for i in range(history_size)]
    return _Pass(
        materialized,
        metrics["loss"],
        metrics["steepest_slope"],
        mean_steps,
        inner_products,
    )


def _minimize(
    nodes: DataFrame, edges: DataFrame, tolerance: float, max_passes: int
) -> DataFrame:
    """Minimize the loss and return the ``value`` of each ``node``, within ``tolerance`` of the optimum."""
    empty_array = "CAST(array() AS array<double>)"
    initial_nodes = nodes.selectExpr(
        "node",
        "responses",
        "0D AS value",
        f"{empty_array} AS values",
        f"{empty_array} AS slopes",
    )
    best = _evaluate_derivatives(edges, initial_nodes, 1)
    step_rejected = False
    for _ in range(max_passes):
        if best.steepest_slope <= tolerance:
            return best.nodes.selectExpr("node", "values[0] AS value")
        step_expr = _SAFE_STEP if step_rejected else best.blended_step()
        history_size = (
            1 if step_rejected else min(len(best.inner_products) + 1, _HISTORY_SIZE)
        )
        trial = _evaluate_derivatives(
            edges, best.nodes.withColumn("value", expr(step_expr)), history_size
        )
        step_rejected = not step_rejected and not trial.loss <= best.loss * (1 + 1e-9)
        if not step_rejected:
            best = trial
    raise RuntimeError(
        f"The fit is still up to {best.steepest_slope:.3g} off after {max_passes} passes."
    )


def ability_difficulty_fit(
    events: DataFrame, tolerance: float = 0.009, max_passes: int = 500
) -> DataFrame:
    """Return one row per student and per question, with ``strength`` equal to exp(ability) or exp(difficulty).

    The odds of a correct first attempt are the student's strength divided by the question's. ``tolerance``
    bounds the error of every ability and difficulty, and therefore the relative error of the strengths.
    """
    nodes, edges = _build_indexed_graph(
        materialize(first_responses(events).drop("response_time"))
    )
    return nodes.join(_minimize(nodes, edges, tolerance, max_passes), "node").select(
        when(isnull("student_id"), "question").otherwise("student").alias("kind"),
        *RESPONSE_KEY,
        "responses",
        "correct",
        exp("value").alias("strength"),
    )
