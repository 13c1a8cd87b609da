"""Train and evaluate matchers on manually labeled pairs from the review queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.functions.similarity import FUZZY_SCORERS
from samefirm.operators import evaluation, sampling, scoring
from samefirm.operators.decisions import reaches_cutoff
from samefirm.operators.logistic import LogisticMatcher
from samefirm.operators.training import count_examples
from samefirm.operators.tree import TreeMatcher
from samefirm.plans import pair_scores
from samefirm.plans.companies import COMPANY_MATCH, DEFAULT_CUTOFF
from samefirm.sources import tables

_FEATURES = COMPANY_MATCH.score_columns


def _filter_labeled_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("is_match IN (0, 1)").withColumnRenamed("is_match", "label")


def _read_labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_scores.with_features(
        _filter_labeled_pairs(pair_scores.read_pairs(spark, data_dir))
    )


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Split the labeled pairs into train and test sets, stratified by label."""
    labeled_pairs = _filter_labeled_pairs(
        tables.REVIEW_PAIRS.read(spark, data_dir)
    ).select("pair_id", "label")
    return sampling.stratified_split(
        labeled_pairs, ["pair_id"], "label", test_share, seed
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cutoff on the mean score that maximizes F1 on the labeled pairs."""
    scored = _read_labeled_features(spark, data_dir)
    best_threshold = evaluation.threshold_sweep(
        scored, "score_normalized", "label"
    ).filter("is_best")
    return best_threshold.select(
        "cutoff", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


def classification_report(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Evaluate a fixed cutoff on the score sum against the review labels."""
    scored = _read_labeled_features(spark, data_dir)
    predictions = scored.withColumn("accepted", reaches_cutoff("scores_sum", cutoff))
    return evaluation.classification_report(predictions, "label", "accepted")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the mean score for pairs labeled as non-matches."""
    non_matches = _read_labeled_features(spark, data_dir).filter("label = 0")
    return evaluation.score_histogram(non_matches, "score_normalized")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression to the labels to estimate how reviewers weight each field."""
    examples = count_examples(_read_labeled_features(spark, data_dir), _FEATURES)
    return LogisticMatcher.fit(examples, _FEATURES).to_table(spark)


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-3 decision tree to the labels to express reviewer decisions as rules."""
    examples = count_examples(_read_labeled_features(spark, data_dir), _FEATURES)
    return TreeMatcher.fit(examples, _FEATURES).to_table(spark)


def classify_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabeled review pairs with a model trained on the labeled ones.

    Returns no rows unless the labels include both classes, since the model cannot be fitted.
    """
    scored = pair_scores.with_features(pair_scores.read_pairs(spark, data_dir))
    matcher = LogisticMatcher.fit(
        count_examples(_filter_labeled_pairs(scored), _FEATURES), _FEATURES
    )
    return scored.filter(F.isnull("is_match") & F.lit(matcher.is_fitted)).select(
        "pair_id",
        matcher.probability().alias("probability"),
        matcher.prediction().alias("prediction"),
    )


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each fuzzy scorer separates matches from non-matches, on name and street."""
    field_scorers = [
        (field, scorer) for field in ("name", "street") for scorer in FUZZY_SCORERS
    ]
    comparisons = {
        f"{field}_{scorer}": (
            f"{field}_1_clean",
            f"{field}_2_clean",
            FUZZY_SCORERS[scorer],
        )
        for field, scorer in field_scorers
    }
    cleaned = pair_scores.with_clean_pair_fields(
        _filter_labeled_pairs(pair_scores.read_pairs(spark, data_dir))
    )
    scored = scoring.add_scores(cleaned, comparisons)
    # Add a null-label row so that every field and scorer is reported, even with no labeled pairs.
    padded = scored.unionByName(
        spark.sql("SELECT int(NULL) AS label"), allowMissingColumns=True
    )
    stack_args = ", ".join(
        f"'{field}', '{scorer}', {field}_{scorer}_score"
        for field, scorer in field_scorers
    )
    scores = padded.selectExpr(
        "label", f"stack({len(field_scorers)}, {stack_args}) AS (field, scorer, score)"
    )
    return evaluation.score_separation(scores, "score", "label", ["field", "scorer"])
