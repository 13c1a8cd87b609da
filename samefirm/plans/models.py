"""Train a matcher on the known links and apply it to all candidate pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators.logistic import LogisticMatcher
from samefirm.operators.training import count_examples
from samefirm.operators.tree import TreeMatcher
from samefirm.plans import companies, labeled
from samefirm.plans.candidates import build_scored_candidates
from samefirm.plans.companies import COMPANY_MATCH, PAIR_KEY
from samefirm.sources.outputs import SnapshotTable
from samefirm.sources.workspace import run_concurrently, output_folder

_FEATURES = COMPANY_MATCH.score_columns

Matcher = LogisticMatcher | TreeMatcher


def _train_matcher(
    matcher_cls: type[Matcher], accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    examples = count_examples(
        labeled.count_pairs_by_score(accounts, clients), _FEATURES, "n_pairs"
    )
    return matcher_cls.fit(examples, _FEATURES).to_table(accounts.sparkSession)


def _train_save_and_load(
    spark: SparkSession, data_dir: str, matcher_cls: type[Matcher], model_path: str
) -> tuple[Matcher, DataFrame]:
    """Train and save a matcher, then return the reloaded matcher and the pairs to classify."""
    inputs = companies.stage_valid_records(spark, data_dir)
    model_table = SnapshotTable(spark, model_path)
    _, candidates = run_concurrently(
        spark,
        lambda: model_table.replace(_train_matcher(matcher_cls, *inputs)),
        lambda: build_scored_candidates(*inputs),
    )
    matcher = matcher_cls.from_table(model_table.read())
    return matcher, candidates.filter(F.lit(matcher.is_fitted))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the five scores of all labeled pairs and return its weights."""
    return _train_matcher(
        LogisticMatcher, *companies.stage_valid_records(spark, data_dir)
    )


def logistic_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the logistic model, then predict each candidate pair's probability."""
    model_path = f"{output_folder(spark, output_dir, 'logistic_predict')}/coefficients"
    matcher, candidates = _train_save_and_load(
        spark, data_dir, LogisticMatcher, model_path
    )
    return candidates.select(
        *PAIR_KEY,
        matcher.probability().alias("probability"),
        matcher.prediction().alias("prediction"),
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-3 decision tree on the five scores of all labeled pairs and return its nodes."""
    return _train_matcher(TreeMatcher, *companies.stage_valid_records(spark, data_dir))


def tree_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the tree, then return each candidate pair's prediction and leaf ID."""
    model_path = f"{output_folder(spark, output_dir, 'tree_predict')}/tree_rules"
    matcher, candidates = _train_save_and_load(spark, data_dir, TreeMatcher, model_path)
    return candidates.select(
        *PAIR_KEY,
        *_FEATURES,
        matcher.leaf().alias("node_id"),
        matcher.prediction().alias("prediction"),
    )
