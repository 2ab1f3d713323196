"""Exact top-k evidence scores per student, without aggregating every co-occurrence of every mistake.

The evidence score is a weighted sum over lists of questions. Each missed question has a co-occurrence list. A very
long history, such as a shared account's, is treated as an additional list and is never expanded into pairs.

The lists are ranked and scanned from the top in three phases, following Cao and Wang, "Efficient Top-K Query
Calculation in Distributed Networks" (2004). First, partial scores from the top entries give a threshold (``floor``)
that at least k unseen questions are guaranteed to reach. Next, the scan continues until the unread entries cannot sum
to that threshold. Finally, exact scores are computed for the few candidates that can still reach it. The tuning
constants affect only the execution plan, never the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from examlake.models.responses import RESPONSE_KEY
from examlake.operators.joins import lookup_join
from examlake.runtime import limit_task_size, write_through
from examlake.schemas import QUESTION_KEY

# Target block size when splitting a student's mistakes for the self-join.
MISTAKES_PER_BLOCK = 64
# A multi-block history is long if its pair count exceeds the total mistakes on its questions by this factor.
LONG_HISTORY_FACTOR = 8
PAIRS_PER_TASK = 250_000
# Number of entries on a list's first page. Each subsequent page doubles the cumulative entry count.
FIRST_PAGE_SIZE = 8
# Lists with more pages than this are too expensive to scan in full when no threshold is found.
SHORT_LIST_PAGES = 7
# If the bound on unread entries is at least this fraction of the threshold, scanning one more page is cheaper
# than scoring the remaining candidates.
UNREAD_SHARE = 0.6

_PAIR_KEY = ("student", "question")


def compute_top_k_evidence(
    wrong_answers: DataFrame, bank: DataFrame, seen: DataFrame, k: int, prior_count: int
) -> DataFrame:
    """Return exact ``evidence`` scores for a superset of each student's top ``k`` unseen questions, including ties.

    Each of the student's ``wrong_answers`` in another test contributes the fraction of students who missed it
    that also missed the candidate question, multiplied by the candidate's ``difficulty`` in ``bank``.
    ``prior_count`` is added to the denominator for smoothing.
    """
    questions, students, mistakes = _index_mistakes(wrong_answers, bank, prior_count)
    num_pairs = (
        students.filter("NOT is_long")
        .agg(F.sum(col("mistakes") * col("mistakes")))
        .first()[0]
        or 0
    )
    num_tasks = 1 + num_pairs // PAIRS_PER_TASK
    with limit_task_size(wrong_answers.sparkSession, num_tasks):
        seen = lookup_join(
            lookup_join(seen, questions, QUESTION_KEY, "inner"),
            students,
            ["student_id"],
            "inner",
        )
        seen = write_through(seen.select(*_PAIR_KEY))
        entries = write_through(_build_ranked_lists(mistakes, num_tasks))
        sources = write_through(_select_source_lists(mistakes, entries, seen))
        thresholds = _compute_score_thresholds(
            _compute_partial_scores(sources, entries, seen, k), students, k
        )
        scan_depths = write_through(_compute_scan_depths(sources, thresholds, k))
        candidates = write_through(
            lookup_join(
                _select_candidates(sources, entries, scan_depths),
                seen,
                _PAIR_KEY,
                "left_anti",
            )
        )
        is_below_threshold = col("at_most") < col("floor")
        final_candidates = lookup_join(
            candidates,
            _compute_score_thresholds(candidates, students, k),
            ["student"],
            "left_anti",
            is_below_threshold,
        )
        question_keys = questions.select("question", *QUESTION_KEY)
        scores = _compute_exact_scores(
            final_candidates.select(*_PAIR_KEY),
            lookup_join(question_keys, bank, QUESTION_KEY, "inner"),
            mistakes,
            entries,
        )
        scores_with_keys = lookup_join(
            lookup_join(scores, question_keys, ["question"]), students, ["student"]
        )
        return write_through(scores_with_keys.select(*RESPONSE_KEY, "evidence"))


def _index_mistakes(
    wrong_answers: DataFrame, bank: DataFrame, prior_count: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return missed questions and students with surrogate keys, and the mistakes that reference those keys."""
    surrogate_key = monotonically_increasing_id()
    miss_counts = wrong_answers.groupBy(*QUESTION_KEY).agg(count("*").alias("missers"))
    difficulties = bank.groupBy(*QUESTION_KEY).agg(
        F.sum("difficulty").alias("difficulty")
    )
    questions = write_through(
        lookup_join(miss_counts, difficulties, QUESTION_KEY).withColumn(
            "question", surrogate_key
        )
    )
    enriched = lookup_join(wrong_answers, questions, QUESTION_KEY).withColumn(
        "base", col("missers") + prior_count
    )
    is_long = count("*") > greatest(
        lit(MISTAKES_PER_BLOCK), LONG_HISTORY_FACTOR * avg("missers")
    )
    history_stats = enriched.groupBy("student_id").agg(
        count("*").alias("mistakes"), is_long.alias("is_long")
    )
    students = write_through(history_stats.withColumn("student", surrogate_key))
    mistakes = lookup_join(enriched, students, ["student_id"]).drop(
        "student_id", "missers"
    )
    return questions, students, write_through(mistakes)


def _count_cooccurrences(mistakes: DataFrame, num_partitions: int) -> DataFrame:
    """Count the students who missed both questions in each (``list``, ``question``) pair from different tests.

    The self-join is salted by block to spread a student's history across tasks. The partition count is fixed
    because Spark would otherwise coalesce partitions based on the join's input size rather than its output size.
    """
    num_blocks = ceil(col("mistakes") / MISTAKES_PER_BLOCK)
    join_keys = ["student", "block"]
    salted = mistakes.withColumn("block", pmod(xxhash64("question"), num_blocks))
    salted = salted.selectExpr(
        *join_keys, "question AS list", "test_id AS missed_test_id"
    )
    replicated = mistakes.filter("difficulty IS NOT NULL").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    pairs = salted.repartition(num_partitions, *join_keys).join(
        replicated.repartition(num_partitions, *join_keys), join_keys
    )
    grouped_pairs = pairs.filter("test_id <> missed_test_id").groupBy(
        "list", "question"
    )
    return grouped_pairs.agg(
        count("*").alias("count"), F.max("difficulty").alias("difficulty")
    )


def _rank_to_page(rank: Column) -> Column:
    return greatest(ceil(log2(rank / FIRST_PAGE_SIZE)), lit(0)).cast("int")


def _build_ranked_lists(mistakes: DataFrame, num_partitions: int) -> DataFrame:
    """Build the entries of all lists, each with its ``value`` and ``page``. Long histories use negative list ids."""
    cooccurrences = _count_cooccurrences(mistakes.filter("NOT is_long"), num_partitions)
    cooccurrences = cooccurrences.selectExpr(
        "list", "question", "count * difficulty AS value", "count"
    )
    long_histories = mistakes.filter("is_long AND difficulty IS NOT NULL")
    long_histories = long_histories.selectExpr(
        "~student AS list", "question", "difficulty AS value", *QUESTION_KEY
    )
    rank = row_number().over(
        Window.partitionBy("list").orderBy(desc("value"), *QUESTION_KEY, "question")
    )
    return (
        cooccurrences.unionByName(long_histories, allowMissingColumns=True)
        .withColumn("page", _rank_to_page(rank))
        .drop("question_id")
    )


def _select_source_lists(
    mistakes: DataFrame, entries: DataFrame, seen: DataFrame
) -> DataFrame:
    """Select each student's source lists, with their ``weight``, page maxima (``tops``) and the ``seen`` count.

    A long history is weighted by the mistakes it shares with the student. ``by_test`` maps each test to the weight
    to subtract for that test's own questions, and ``reduced`` is the number of entries affected.
    """
    weighted_mistakes = mistakes.selectExpr(*_PAIR_KEY, "test_id", "1 / base AS weight")
    mistakes_per_test = "count(*) OVER (PARTITION BY student, test_id) AS in_test"
    long_histories = mistakes.filter("is_long").selectExpr(
        "question", "~student AS list", mistakes_per_test
    )
    shared_mistakes = lookup_join(
        weighted_mistakes,
        long_histories,
        ["question"],
        "inner",
        expr("list <> ~student"),
    )
    test_weights = shared_mistakes.groupBy("student", "list", "test_id", "in_test").agg(
        F.sum("weight").alias("part")
    )
    history_sources = test_weights.groupBy("student", "list").agg(
        F.sum("part").alias("weight"),
        map_from_entries(collect_list(struct("test_id", "part"))).alias("by_test"),
        F.sum("in_test").alias("reduced"),
    )
    sources = weighted_mistakes.selectExpr(
        "student", "question AS list", "weight"
    ).unionByName(history_sources, allowMissingColumns=True)
    page_maxima = entries.groupBy("list", "page").agg(F.max("value").alias("top"))
    maxima_by_list = page_maxima.groupBy("list").agg(
        sort_array(collect_list("top"), asc=False).alias("tops")
    )
    sources_with_counts = lookup_join(
        sources, seen.groupBy("student").agg(count("*").alias("seen")), ["student"]
    )
    return lookup_join(sources_with_counts, maxima_by_list, ["list"], "inner")


def _read_page_terms(sources: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries on the first ``pages`` pages of each source, with their score contribution (``term``)."""
    last_page = least("pages", size("tops")) - 1
    pages_to_scan = sources.withColumn("page", explode(sequence(lit(0), last_page)))
    term = expr("(weight - coalesce(try_element_at(by_test, test_id), 0)) * value")
    return lookup_join(pages_to_scan, entries, ["list", "page"], "inner").withColumn(
        "term", term
    )


def _compute_partial_scores(
    sources: DataFrame, entries: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Score unseen questions from each list's top entries, scanning long lists far enough to guarantee ``k`` unseen."""
    num_pages = when(
        size("tops") > SHORT_LIST_PAGES, _rank_to_page(col("seen") + k) + 1
    ).otherwise(1)
    partial_scores = (
        _read_page_terms(sources.withColumn("pages", num_pages), entries)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("term").alias("at_least"))
    )
    return lookup_join(partial_scores, seen, _PAIR_KEY, "left_anti")


def _compute_score_thresholds(
    partial_scores: DataFrame, students: DataFrame, k: int
) -> DataFrame:
    """Compute the pruning threshold (``floor``) for students with at least ``k`` partial scores.

    The threshold includes a margin so that rounding cannot move a question below it into the top ``k``.
    """
    rank = row_number().over(Window.partitionBy("student").orderBy(desc("at_least")))
    kth_scores = partial_scores.select(
        "student", "at_least", rank.alias("place")
    ).filter(col("place") == k)
    threshold = col("at_least") * (1 - 1e-9) - 2e-9 - 2e-12 * col("mistakes")
    return (
        lookup_join(kth_scores, students, ["student"])
        .select("student", threshold.alias("floor"))
        .filter("floor > 0")
    )


def _compute_scan_depths(
    sources: DataFrame, thresholds: DataFrame, k: int
) -> DataFrame:
    """Compute each student's ``pages`` to scan, the bound on unread entries (``rest``) and its ``gap`` to the threshold.

    A threshold cannot separate tied questions. Once only one long history remains, its sort order breaks the ties,
    so the scan stops after ``k`` unseen entries of full weight. In that case ``gap`` may be null.
    """
    page_maxima = sources.select(
        "student", "weight", posexplode("tops").alias("page", "top")
    )
    upper_bounds = page_maxima.groupBy("student", "page").agg(
        F.sum(col("weight") * col("top")).alias("bound")
    )
    required_pages, useful_pages = (
        count_if(expr(f"bound >= coalesce(floor, 0) * {fraction}"))
        for fraction in (1, UNREAD_SHARE)
    )
    scan_plan = (
        lookup_join(upper_bounds, thresholds, ["student"])
        .groupBy("student", "floor")
        .agg(
            least(useful_pages, required_pages + 1).cast("int").alias("pages"),
            sort_array(collect_list("bound"), asc=False).alias("bounds"),
        )
    )
    max_pages = when(isnull("reduced"), size("tops")).otherwise(
        _rank_to_page(col("seen") + col("reduced") + k) + 1
    )
    page_limits = sources.groupBy("student").agg(
        when(count("reduced") == 1, F.max(max_pages)).alias("enough")
    )
    scan_plan = lookup_join(scan_plan, page_limits, ["student"]).withColumn(
        "pages", least("pages", "enough")
    )
    unread_bound = coalesce(get("bounds", "pages"), lit(0.0))
    gap = when(col("floor") > unread_bound, col("floor") - unread_bound)
    return scan_plan.select(
        "student", "pages", unread_bound.alias("rest"), gap.alias("gap")
    )


def _select_candidates(
    sources: DataFrame, entries: DataFrame, scan_depths: DataFrame
) -> DataFrame:
    """Select the questions that can reach the threshold, with score bounds ``at_least`` and ``at_most``.

    Each scanned term replaces its list's contribution to the unread bound, closing a fraction of the gap.
    """
    scan_plan = lookup_join(sources, scan_depths, ["student"]).selectExpr(
        "*", "weight * coalesce(get(tops, pages), 0) AS unread"
    )
    gap_fraction = expr("sum((term - unread) / gap) AS closed")
    partial_scores = (
        _read_page_terms(scan_plan, entries)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("term").alias("at_least"), gap_fraction)
    )
    candidates = lookup_join(
        partial_scores.filter("closed IS NULL OR closed >= 1"), scan_depths, ["student"]
    )
    return candidates.selectExpr(
        *_PAIR_KEY, "at_least", "rest + coalesce(closed * gap, at_least) AS at_most"
    )


def _compute_exact_scores(
    candidates: DataFrame, bank: DataFrame, mistakes: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute each candidate's exact ``evidence`` from all co-occurrences with the student's mistakes."""
    histories_by_question = (
        mistakes.filter("is_long")
        .groupBy("question")
        .agg(collect_list("student").alias("histories"))
    )
    source_mistakes = lookup_join(
        mistakes, histories_by_question, ["question"]
    ).selectExpr(
        "student",
        "question AS list",
        "base",
        "test_id AS missed_test_id",
        "histories AS missed_histories",
    )
    enriched_candidates = lookup_join(
        candidates,
        lookup_join(bank, histories_by_question, ["question"]),
        ["question"],
        "inner",
    )
    pairs = lookup_join(
        enriched_candidates,
        source_mistakes,
        ["student"],
        "inner",
        expr("test_id <> missed_test_id"),
    ).selectExpr(
        *_PAIR_KEY,
        "list",
        "base",
        "difficulty",
        "array_size(array_intersect(histories, missed_histories)) AS in_histories",
    )
    pair_counts = lookup_join(
        pairs, entries.select("list", "question", "count"), ["list", "question"]
    )
    cooccurrences = pair_counts.withColumn(
        "together", expr("coalesce(count, 0) + coalesce(in_histories, 0)")
    )
    evidence = expr(
        "round(sum(round(together / base * difficulty, 12)), 9) AS evidence"
    )
    return cooccurrences.filter("together > 0").groupBy(*_PAIR_KEY).agg(evidence)
