"""Validate the models against exact reference solutions and on held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col, when

from examlake import schemas
from examlake.models import (
    abandonment,
    ability,
    anomalies,
    correctness,
    difficulty_tags,
    practice,
    segments,
)
from examlake.models.responses import RESPONSE_KEY, first_responses
from examlake.queries import predictions
from examlake.queries.catalog import all_queries
from examlake.queries.equivalent_sql import load_sql
from examlake.queries.predictions import TRAINING_CUTOFF
from examlake.sources.dataset import Dataset
from tests.building import at, event, make_events_df, make_df, write_dataset
from tests.comparing import assert_rows, assert_tables_equal, sorted_rows, run_sql
from tests.measuring import measured

MODEL_QUERIES = [
    query
    for query in all_queries().values()
    if query.__module__ == predictions.__name__
]


def make_answer(student, question, is_correct, time=at(), **fields):
    fields |= {
        "student_id": student,
        "question_id": question,
        "is_correct_answer": is_correct,
    }
    return event("answer_submit", time, **fields)


def area_under_curve(labels: pd.Series, probs: pd.Series) -> float:
    positives = labels.sum()
    return (
        (probs.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def log_loss(labels: pd.Series, probs: pd.Series | float) -> float:
    return -np.log(np.where(labels, probs, 1 - probs)).mean()


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_models_return_no_rows_for_empty_input(spark, empty, query):
    assert_rows(query(spark, empty.folder), [])


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_models_handle_empty_training_set(spark, tmp_path, query):
    rows = [
        event("session_start", TRAINING_CUTOFF),
        make_answer("S1", "Q1", True, TRAINING_CUTOFF),
    ]
    data_dir = write_dataset(
        tmp_path,
        exam_events=rows,
        questions_dim=[{"test_id": "T1", "question_id": "Q1"}],
    )
    result = sorted_rows(query(spark, data_dir))
    assert len(result) == {
        "ability_difficulty_fit": 2,
        "recommend_practice_questions": 0,
    }.get(query.__name__, 1)
    assert all(row[-1] is not None for row in result)


def fit_reference_strengths(responses: list[tuple]) -> dict[tuple, tuple]:
    """Minimize the penalized loss by damped Newton steps on the full Hessian."""
    edges = [
        (("student", row[0], None, None), ("question", None, row[1], row[2]))
        for row in responses
    ]
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    design = np.zeros((len(responses), len(index)))
    for row, (student, question) in enumerate(edges):
        design[row, index[student]], design[row, index[question]] = 1, -1
    labels, coefs = np.array([row[3] for row in responses]), np.zeros(len(index))
    for _ in range(60):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(len(index))
        coefs -= np.linalg.solve(hessian, design.T @ (probs - labels) + coefs) / 2
    counts = abs(design).sum(axis=0)
    correct_counts = labels @ abs(design)
    return {
        node: (counts[i], correct_counts[i], np.exp(coefs[i]))
        for node, i in index.items()
    }


@pytest.fixture
def lopsided(spark, tmp_path):
    """Skewed data: a question everyone gets right, a student who gets everything wrong, and a long chain of tests."""
    rows = [make_answer(f"S{i}", "gift", True) for i in range(300)]
    rows += [make_answer("lost", f"Q{i}", False) for i in range(200)]
    rows += [
        make_answer(
            f"year{year}-{student}", f"Q{i}", level == year, test_id=f"level{level}"
        )
        for year in range(5)
        for level in (year, year + 1)
        for student in range(12)
        for i in range(12)
    ]
    return Dataset(spark, write_dataset(tmp_path, exam_events=rows))


def assert_optimal_strengths(dataset):
    expected = fit_reference_strengths(
        [
            row[:4]
            for row in sorted_rows(run_sql(dataset.folder, load_sql("first_responses")))
        ]
    )
    fitted = sorted_rows(ability.ability_difficulty_fit(dataset.events))
    assert len(fitted) == len(expected)
    for row in fitted:
        response_count, correct_count, strength = expected[row[:4]]
        assert row[4:] == (
            response_count,
            correct_count,
            pytest.approx(strength, rel=0.01),
        )


@pytest.mark.parametrize("name", ["awkward", "lopsided"])
def test_strengths_are_within_one_percent_of_optimum(request, name):
    assert_optimal_strengths(request.getfixturevalue(name))


def test_fit_recovers_from_overshooting_step(awkward, monkeypatch):
    original_step = ability._Pass.blended_step
    oversized_steps = iter(["100 * slopes[0]"])
    monkeypatch.setattr(
        ability._Pass,
        "blended_step",
        lambda self: next(oversized_steps, None) or original_step(self),
    )
    assert_optimal_strengths(awkward)


def test_fit_raises_when_not_converged(awkward):
    with pytest.raises(RuntimeError, match="off after 2 passes"):
        ability.ability_difficulty_fit(awkward.events, max_passes=2)


def test_answer_predictions_beat_base_rate(spark, large):
    responses = run_sql(large.folder, load_sql("first_responses")).to_pandas()
    is_train = responses.response_time < TRAINING_CUTOFF
    result = predictions.predict_answer_correctness(spark, large.folder).toArrow()
    assert_rows(
        result.drop_columns("p_correct"),
        [row[:4] for row in responses[~is_train].itertuples(index=False)],
    )
    scored = result.to_pandas()
    assert scored.p_correct.between(0, 1, inclusive="neither").all()
    assert area_under_curve(scored.is_correct, scored.p_correct) >= 0.70
    base_rate = responses.is_correct[is_train].mean()
    assert log_loss(scored.is_correct, scored.p_correct) < log_loss(
        scored.is_correct, base_rate
    )


def test_answer_predictions_have_no_label_leakage(awkward):
    def predict(events):
        return correctness.predict_answer_correctness(
            events, awkward.questions, TRAINING_CUTOFF
        ).drop("is_correct")

    flipped_label = col("is_correct_answer") != (col("event_time") >= TRAINING_CUTOFF)
    assert_tables_equal(
        predict(awkward.events.withColumn("is_correct_answer", flipped_label)),
        predict(awkward.events),
    )


def test_abandonment_predictions_beat_base_rate(spark, large):
    cases = run_sql(large.folder, load_sql("started_cases")).to_pandas()
    is_train = cases.start_time < TRAINING_CUTOFF
    result = predictions.predict_session_abandonment(spark, large.folder).toArrow()
    assert_rows(
        result.drop_columns("p_abandon"),
        [tuple(row) for row in cases[~is_train].itertuples(index=False)],
    )
    scored = result.to_pandas()
    assert scored.p_abandon.between(0, 1, inclusive="neither").all()
    assert area_under_curve(scored.abandoned, scored.p_abandon) >= 0.70
    base_rate = cases.abandoned[is_train].mean()
    assert log_loss(scored.abandoned, scored.p_abandon) < log_loss(
        scored.abandoned, base_rate
    )


def test_abandonment_predictions_use_only_first_three_minutes(spark, awkward):
    def make_session(name, *later_steps):
        steps = [("session_start", 0), ("page_view", 3), *later_steps]
        return [
            event(event_type, at(minutes, days=30), session_id=name, student_id=name)
            for event_type, minutes in steps
        ]

    paired_events = make_events_df(
        spark,
        make_session("leaves")
        + make_session("stays", ("page_view", 3.01), ("test_submit", 4)),
    )
    scored = abandonment.predict_session_abandonment(
        awkward.events.union(paired_events), awkward.tests, TRAINING_CUTOFF
    )
    completed, abandoned = sorted_rows(
        scored.where("session_id IN ('leaves', 'stays')"), "abandoned", "p_abandon"
    )
    assert (completed[0], abandoned[0], completed[1]) == (False, True, abandoned[1])


def test_predicted_tags_beat_majority_class_without_label_leakage(spark, large):
    result = predictions.predict_difficulty_tag(spark, large.folder)
    scored = result.toArrow().to_pandas()
    assert len(scored) == large.questions.count()
    assert set(scored.predicted_tag) == {"easy", "medium", "hard"}
    held_out_by_test = scored.groupby("test_id").held_out
    assert held_out_by_test.nunique().max() == 1
    assert 0.1 <= held_out_by_test.first().mean() <= 0.3
    eval_set = scored[scored.held_out].dropna()
    baseline_accuracy = eval_set.known_tag.value_counts(normalize=True).max()
    assert (
        eval_set.known_tag == eval_set.predicted_tag
    ).mean() >= baseline_accuracy + 0.08

    is_held_out = col("test_id").isin(*set(scored.test_id[scored.held_out]))
    retagged = large.questions.withColumn(
        "difficulty_tag", when(is_held_out, "hard").otherwise(col("difficulty_tag"))
    )
    retagged_result = difficulty_tags.predict_difficulty_tag(large.events, retagged)
    assert_tables_equal(retagged_result.drop("known_tag"), result.drop("known_tag"))


def test_behaviour_features_match_sql(awkward):
    assert_tables_equal(
        segments.student_behaviour(awkward.events),
        run_sql(awkward.folder, load_sql("student_behaviour")),
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_cost_is_close_to_best_kmeans_restart(spark, large):
    students = (
        predictions.student_behaviour_segments(spark, large.folder)
        .toArrow()
        .to_pandas()
    )
    points = np.column_stack(
        [
            students.accuracy,
            students.resubmit_share,
            np.log1p(students.seconds_per_answer),
        ]
    )
    points = points / points.std(axis=0)
    labels = students.segment.to_numpy()
    distances = squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98

    rng, costs = np.random.default_rng(0), []
    for _ in range(60):
        trial_distances = (
            (points[:, None] - rng.choice(points, 4, replace=False)) ** 2
        ).sum(axis=2)
        for _ in range(60):
            trial_distances = squared_distances(points, trial_distances.argmin(axis=1))
        costs.append(trial_distances.min(axis=1).sum())
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * min(costs)


def recommend_with_als(events, top_k: int = 5) -> pd.DataFrame:
    """Return each student's top unseen questions from an implicit ALS baseline trained on incorrect responses."""
    seen = events.select(*RESPONSE_KEY).distinct().toPandas()
    missed = (
        first_responses(events)
        .where("NOT is_correct")
        .orderBy(*RESPONSE_KEY)
        .select(*RESPONSE_KEY)
        .toPandas()
    )
    users, students = pd.factorize(missed.student_id)
    items, questions = pd.factorize(
        pd.MultiIndex.from_frame(missed[["test_id", "question_id"]])
    )
    ratings = events.sparkSession.createDataFrame(
        pd.DataFrame({"user": users, "item": items, "rating": 1.0})
    )
    model = ALS(
        rank=16, implicitPrefs=True, alpha=10, numUserBlocks=2, numItemBlocks=2, seed=0
    ).fit(ratings)
    user_factors, item_factors = (
        np.stack(df.orderBy("id").toPandas().features)
        for df in (model.userFactors, model.itemFactors)
    )
    scores = user_factors @ item_factors.T
    rows = students.get_indexer(seen.student_id)
    columns = questions.get_indexer(
        pd.MultiIndex.from_frame(seen[["test_id", "question_id"]])
    )
    is_known = (rows >= 0) & (columns >= 0)
    scores[rows[is_known], columns[is_known]] = -np.inf
    top_questions = questions[np.argsort(-scores, axis=1)[:, :top_k].ravel()]
    return top_questions.to_frame(index=False, name=["test_id", "question_id"]).assign(
        student_id=students.repeat(top_k)
    )


def test_recommendations_are_unseen_and_predict_mistakes_better_than_baselines(
    large, monkeypatch
):
    train_events = large.events.where(col("event_time") < TRAINING_CUTOFF)
    recommended = (
        practice.recommend_practice_questions(
            train_events, large.questions, large.tests
        )
        .toArrow()
        .to_pandas()
    )
    key_columns = ["student_id", "test_id", "question_id"]
    assert recommended.merge(
        train_events.select(key_columns).toArrow().to_pandas()
    ).empty
    assert not recommended.duplicated(key_columns).any()
    assert (
        recommended.groupby("student_id")
        .place.apply(lambda ranks: set(ranks) == {1, 2, 3, 4, 5})
        .mean()
        > 0.9
    )
    responses = run_sql(large.folder, load_sql("first_responses")).to_pandas()
    later_responses = recommended.merge(responses)
    assert len(later_responses) >= 30
    assert later_responses.is_correct.mean() < responses.is_correct.mean() - 0.25

    assert (
        recommended.student_id.nunique()
        == train_events.where("student_id <> ''")
        .select("student_id")
        .distinct()
        .count()
    )
    linked_questions = practice._linked_questions
    monkeypatch.setattr(
        practice,
        "_linked_questions",
        lambda *tables: linked_questions(*tables).limit(0),
    )
    difficulty_baseline = (
        practice.recommend_practice_questions(
            train_events, large.questions, large.tests
        )
        .toArrow()
        .to_pandas()
    )
    assert (~later_responses.is_correct).sum() > 2 * (
        ~difficulty_baseline.merge(responses).is_correct
    ).sum()
    als_responses = recommend_with_als(train_events).merge(responses)
    assert later_responses.is_correct.mean() < als_responses.is_correct.mean()


def test_recommendations_differ_for_students_with_equal_ability_and_different_mistakes(
    spark,
):
    def make_answers(student, **outcomes):
        return [
            make_answer(student, "Q", is_correct) | {"test_id": test}
            for test, is_correct in outcomes.items()
        ]

    rows = make_answers("Ann", sums=False, verbs=True) + make_answers(
        "Bo", sums=True, verbs=False
    )
    rows += make_answers("like Ann", sums=False, fractions=False, tenses=True)
    rows += make_answers("like Bo", verbs=False, fractions=True, tenses=False)
    question_rows = [
        {"test_id": test, "question_id": "Q"}
        for test in ("sums", "verbs", "fractions", "tenses")
    ]
    tables = (
        make_events_df(spark, rows),
        make_df(spark, schemas.QUESTIONS, question_rows),
        make_df(spark, schemas.TESTS, []),
    )
    recommended = dict(
        sorted_rows(
            practice.recommend_practice_questions(*tables, count=1),
            "student_id",
            "test_id",
        )
    )
    assert (recommended["Ann"], recommended["Bo"]) == ("fractions", "tenses")


def assert_suggestions_match_brute_force(
    spark, missed: dict[str, list[tuple]], viewed: dict[str, list[tuple]]
):
    """Compare with brute-force scores. Questions are (test_id, question_id) pairs, and every answer is incorrect."""
    miss_counts = Counter(
        question for questions in missed.values() for question in questions
    )
    cooccurrences = Counter(
        (a, b)
        for questions in missed.values()
        for a in questions
        for b in questions
        if a[0] != b[0]
    )
    weights = {
        question: (1 + np.exp(-2 * n / (n + 4))) ** -4
        for question, n in miss_counts.items()
    }
    rows, expected = [], {}
    for student, mistakes in missed.items():
        views, evidence = viewed.get(student, []), Counter()
        rows += [
            make_answer(student, name, False, at(seconds=n), test_id=test)
            for n, (test, name) in enumerate(mistakes)
        ]
        rows += [
            event("page_view", None, student_id=student, test_id=test, question_id=name)
            for test, name in views
        ]
        for source in mistakes:
            for question in miss_counts.keys() - {*mistakes, *views}:
                evidence[question] += (
                    cooccurrences[source, question]
                    / (miss_counts[source] + 5)
                    * weights[question]
                )
        ranked = sorted(
            +evidence,
            key=lambda question: (
                -round(evidence[question], 9),
                -miss_counts[question],
                question,
            ),
        )
        expected |= {
            (student, rank, *question): evidence[question]
            for rank, question in enumerate(ranked[:5], 1)
        }

    question_rows = [
        {"test_id": test, "question_id": name} for test, name in miss_counts
    ]
    tables = (
        make_events_df(spark, rows),
        make_df(spark, schemas.QUESTIONS, question_rows),
        make_df(spark, schemas.TESTS, []),
    )
    recommended = practice.recommend_practice_questions(*tables).where("evidence > 0")
    actual = sorted_rows(
        recommended, "student_id", "place", "test_id", "question_id", "evidence"
    )
    assert {tuple(row[:-1]): row[-1] for row in actual} == pytest.approx(
        expected, abs=1e-8
    )


def test_recommendations_do_not_truncate_long_mistake_history(spark):
    history = [("long", f"Q{i:03}") for i in range(200)]
    missed = {f"S{i}": [history[i], ("other", f"Q{i % 3}")] for i in range(0, 200, 10)}
    assert_suggestions_match_brute_force(
        spark, missed | {"veteran": [("earliest", "Q"), *history]}, {}
    )


def test_weak_cooccurrences_are_summed_and_not_pruned(spark):
    hubs = [("hubs", f"Q{i}") for i in range(3)]
    weak_neighbour = ("weak", "Q")
    neighbours = {
        hub: [(f"near {hub[1]}", f"Q{i:02}") for i in range(60)] for hub in hubs
    }
    missed = {"all hubs": hubs, "well read": hubs[:1]}
    for hub in hubs:
        missed |= {
            f"{hub[1]} S{i}": [hub, *neighbours[hub][i % 3 :: 3]] for i in range(6)
        }
        missed[f"{hub[1]} weak"] = [hub, weak_neighbour]
    assert_suggestions_match_brute_force(
        spark, missed, {"well read": neighbours[hubs[0]]}
    )


def test_recommendations_are_exact_with_skewed_students_and_tests(spark):
    rng = random.Random(9)
    question_bank = [(f"T{test:02}", f"Q{i}") for test in range(40) for i in range(6)]
    placement = [("placement", f"Q{i}") for i in range(4)]
    missed = {
        f"S{n}": rng.sample(placement, 2)
        + rng.sample(question_bank[: 20 + 2 * n], n % 7)
        for n in range(100)
    }
    missed |= {
        "guest": rng.sample(question_bank, 150) + placement[:1],
        "kiosk": rng.sample(question_bank, 120),
    }
    assert_suggestions_match_brute_force(
        spark, missed, {f"S{n}": question_bank[: 3 * n] for n in range(0, 100, 9)}
    )


def test_shared_account_does_not_cause_quadratic_shuffle(spark):
    size = 1500
    ids = spark.range(2 * size).selectExpr(
        f"if(id < {size}, 'guest', string(id)) AS student_id",
        f"string(id % {size}) AS test_id",
        "'Q' AS question_id",
    )
    wrong_answers = ids.selectExpr(
        "*",
        "'answer_submit' AS event_type",
        "false AS is_correct_answer",
        "now() AS event_time",
    )
    events = make_events_df(spark, []).unionByName(
        wrong_answers, allowMissingColumns=True
    )
    questions = make_df(
        spark,
        schemas.QUESTIONS,
        [{"test_id": str(test), "question_id": "Q"} for test in range(size)],
    )
    with measured(spark) as stages:
        recommended = practice.recommend_practice_questions(
            events, questions, make_df(spark, schemas.TESTS, [])
        )
        assert recommended.where("evidence > 0").count() == 5 * size
    assert sum(stage.shuffleWriteRecords() for stage in stages) < size * size / 4


def test_recommendations_exclude_any_number_of_seen_questions(spark):
    rng = random.Random(6)
    question_bank = [f"Q{i:02}" for i in range(40)]
    # Everyone misses "opener" and is in the same peer group. The questions missed by "scout" students tie, so they rank by ID.
    viewed = {
        "none": [],
        "top": question_bank[:30],
        "all": question_bank,
        **{f"S{n}": rng.sample(question_bank, 5 * n) for n in range(1, 8)},
    }
    rows = [make_answer(student, "opener", False) for student in viewed]
    rows += [
        make_answer(f"scout {question}", question, False) for question in question_bank
    ]
    rows += [
        event("page_view", None, student_id=student, question_id=question)
        for student in viewed
        for question in viewed[student]
    ]
    questions = make_df(
        spark,
        schemas.QUESTIONS,
        [{"test_id": "T1", "question_id": name} for name in [*question_bank, "opener"]],
    )
    tests = make_df(spark, schemas.TESTS, [])
    result = practice.recommend_practice_questions(
        make_events_df(spark, rows), questions, tests, count=3
    )
    recommended = defaultdict(list)
    for student, _, question in sorted_rows(
        result, "student_id", "place", "question_id"
    ):
        recommended[student].append(question)
    for student, seen in viewed.items():
        assert (
            recommended[student]
            == [question for question in question_bank if question not in seen][:3]
        )


def test_bots_and_broken_clients_rank_in_top_percentile_of_anomaly_scores(spark, large):
    def make_session(session_id, event_types, next_gap_seconds):
        answer_rng = random.Random(session_id)
        fields = {"session_id": session_id, "is_correct_answer": True}
        offsets = np.cumsum([next_gap_seconds() for _ in event_types])
        return [
            event(
                event_type,
                at(seconds=offset),
                answer=answer_rng.choice("ABCD"),
                **fields,
            )
            for event_type, offset in zip(event_types, offsets)
        ]

    rng = random.Random(7)
    anomalous_rows = make_session(
        "script",
        ["session_start", *["page_view", "answer_submit"] * 10, "test_submit"],
        lambda: 0.05,
    )
    anomalous_rows += make_session(
        "broken",
        ["session_end", "answer_submit", "session_start"] * 8,
        lambda: rng.uniform(3, 60),
    )
    scores = (
        anomalies.session_anomaly_scores(
            large.events.union(make_events_df(spark, anomalous_rows))
        )
        .toArrow()
        .to_pandas()
    )
    event_counts = Counter(
        row[0]
        for row in sorted_rows(large.events.where("session_id <> ''"), "session_id")
    )
    assert dict(zip(scores.session_id, scores.event_count)) == {
        **event_counts,
        "script": 22,
        "broken": 24,
    }
    assert scores.notna().all(axis=None)
    top_anomalies = scores.nlargest(len(scores) // 100, "anomaly_score").set_index(
        "session_id"
    )
    assert top_anomalies.main_reason[["script", "broken"]].tolist() == ["pace", "order"]
