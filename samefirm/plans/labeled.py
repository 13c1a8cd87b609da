"""Labeled pairs, and the jobs that use them to tune and evaluate matchers.

Accounts and clients that appear in a known link are paired within each state. A pair is a true
match (``label`` 1) if its two business IDs are equal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.functions.hashing import fingerprint
from samefirm.functions.similarity import token_sort_ratio
from samefirm.operators import evaluation, scoring
from samefirm.operators.block_scores import count_scores, score_blocks
from samefirm.operators.blocking import block_join
from samefirm.operators.cleaning import CLEAN_COLUMNS
from samefirm.operators.sampling import sample_rows, stratified_split
from samefirm.operators.search import (
    best_pairs,
    get_best_points,
    keep_top_k,
    find_pairs_by_threshold,
)
from samefirm.operators.skew import skewed_join, with_group_totals
from samefirm.operators.spec import MatchSpec, points_needed, scores_sum
from samefirm.plans import companies
from samefirm.plans.companies import COMPANY_MATCH, DEFAULT_CUTOFF, PAIR_KEY
from samefirm.sources.outputs import SnapshotTable
from samefirm.sources.workspace import Lookup, output_folder, stage_all, stage_compact

# Number of labeled pairs represented by one pair of rows from ``_get_weighted_linked_records``.
_PAIR_WEIGHT = "n_accounts * n_clients"

_SCORES = [*COMPANY_MATCH.score_columns, "scores_sum"]


def stage_linked_records(accounts: DataFrame, clients: DataFrame) -> list[DataFrame]:
    """Return the accounts and clients with at least one known link, one row per record.

    The results are staged because pair generation reads them several times.
    """
    records = accounts.withColumns(
        {"_id": F.col("client_ref"), "_side": F.lit(0)}
    ).unionByName(
        clients.withColumns({"_id": F.col("client_id"), "_side": F.lit(1)}),
        allowMissingColumns=True,
    )
    with_ids = records.drop("client_ref", "client_id").dropna(subset="_id")
    grouped = with_group_totals(
        with_ids, "_id", _first=F.min("_side"), _last=F.max("_side")
    )
    linked = stage_compact(grouped.filter("_first < _last").drop("_first", "_last"))
    return [
        linked.filter("_side = 0")
        .withColumnRenamed("_id", "client_ref")
        .select(accounts.columns),
        linked.filter("_side = 1")
        .withColumnRenamed("_id", "client_id")
        .select(clients.columns),
    ]


def with_label(pairs: DataFrame) -> DataFrame:
    """Add a ``label`` column by comparing the account and client business IDs."""
    return scoring.add_label(pairs, "client_ref", "client_id")


def score_labeled_pairs(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return all labeled pairs of valid records with their IDs, points and label."""
    return with_label(
        score_blocks(*stage_linked_records(accounts, clients), COMPANY_MATCH)
    )


def build_labeled_pair_keys(
    accounts: DataFrame, clients: DataFrame, spec: MatchSpec = COMPANY_MATCH
) -> DataFrame:
    """Build pair keys and labels from the output of ``stage_linked_records``, without scoring."""
    accounts = accounts.select("account_id", "client_ref", *spec.block)
    clients = clients.select("client_key", "client_id", *spec.block)
    return with_label(block_join(accounts, clients, spec.block)).select(
        *PAIR_KEY, "label"
    )


def score_pairs_with_group_max(
    accounts: DataFrame, clients: DataFrame, spec: MatchSpec = COMPANY_MATCH
) -> DataFrame:
    """Score all pairs from ``stage_linked_records`` and add ``best_points`` per business ID.

    The maximums are computed first and joined to the accounts to avoid shuffling the pairs.
    """
    best_points = Lookup(get_best_points(accounts, clients, spec, "client_ref"))
    accounts_with_max = stage_compact(
        skewed_join(accounts, best_points, ["client_ref"])
    )
    return with_label(score_blocks(accounts_with_max, clients, spec))


def _get_weighted_linked_records(
    accounts: DataFrame, clients: DataFrame
) -> list[DataFrame]:
    """Deduplicate linked records and add row counts as weights, for jobs that only count pairs."""
    accounts, clients = stage_linked_records(accounts, clients)
    return stage_all(
        accounts.groupBy("client_ref", *CLEAN_COLUMNS).agg(
            F.count("*").alias("n_accounts")
        ),
        clients.groupBy("client_id", *CLEAN_COLUMNS).agg(
            F.count("*").alias("n_clients")
        ),
    )


def count_pairs_by_score(
    accounts: DataFrame, clients: DataFrame, spec: MatchSpec = COMPANY_MATCH
) -> DataFrame:
    """Return the scores and labels of the labeled pairs, with each row weighted by ``n_pairs``."""
    counts = count_scores(
        *_get_weighted_linked_records(accounts, clients),
        spec,
        labeled_by=("client_ref", "client_id"),
        weighted_by=("n_accounts", "n_clients"),
    )
    return spec.with_scores(counts)


def find_best_cutoff(
    accounts: DataFrame, clients: DataFrame, spec: MatchSpec = COMPANY_MATCH
) -> float:
    """Return the mean score cutoff that maximizes F1 on the labeled pairs."""
    pairs = count_pairs_by_score(accounts, clients, spec)
    return evaluation.best_cutoff(pairs, "score_normalized", "label", "n_pairs")


def get_accepted_pairs(
    accounts: DataFrame,
    clients: DataFrame,
    cutoff: float,
    spec: MatchSpec = COMPANY_MATCH,
) -> DataFrame:
    """Return scored candidate pairs, linked or not, with a mean score of at least ``cutoff``."""
    inputs = accounts.drop("client_ref"), clients.drop("client_id")
    return spec.with_scores(
        find_pairs_by_threshold(*inputs, spec, points_needed(cutoff * len(spec.fields)))
    )


def project_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account and client records in the known links, used to train matchers."""
    accounts, clients = stage_linked_records(
        *companies.stage_valid_records(spark, data_dir)
    )
    business_id = F.coalesce("client_ref", "client_id").alias("business_id")
    records = companies.union_records(accounts, clients)
    return records.select("record_type", "record_id", business_id, *CLEAN_COLUMNS)


def build_labeled_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and label all pairs of linked records within each state and write them to a table."""
    pairs = COMPANY_MATCH.with_scores(
        score_labeled_pairs(*companies.stage_valid_records(spark, data_dir))
    )
    folder = output_folder(spark, output_dir, "build_labeled_pairs")
    return SnapshotTable(spark, f"{folder}/labeled_pairs").replace(
        pairs.select(*PAIR_KEY, "client_ref", "client_id", *_SCORES, "label")
    )


def group_max_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled pair's total score and the maximum total score for its business ID."""
    pairs = score_pairs_with_group_max(
        *stage_linked_records(*companies.stage_valid_records(spark, data_dir))
    )
    max_scores_sum = scores_sum("best_points", "max_scores_sum")
    return pairs.select(*PAIR_KEY, "client_ref", scores_sum(), max_scores_sum)


def sample_pairs(
    spark: SparkSession, data_dir: str, fraction: float = 0.001, seed: int = 1234
) -> DataFrame:
    """Return a reproducible random sample of the labeled pairs. Only sampled pairs are scored."""
    accounts, clients = stage_linked_records(
        *companies.stage_valid_records(spark, data_dir)
    )
    comparison_columns = list(COMPANY_MATCH.fields.values())
    pairs = block_join(
        companies.with_prefixed_fields(accounts, "account").drop(*comparison_columns),
        companies.with_prefixed_fields(clients, "client").drop(*comparison_columns),
        COMPANY_MATCH.block,
    )
    column_pairs = {
        name: (f"account_{c}", f"client_{c}")
        for name, c in COMPANY_MATCH.fields.items()
    }
    fuzzy = {
        name: (*column_pairs[name], token_sort_ratio) for name in COMPANY_MATCH.fuzzy
    }
    exact = {name: column_pairs[name] for name in COMPANY_MATCH.exact}
    return (
        sample_rows(pairs, PAIR_KEY, fraction, seed)
        .transform(scoring.add_scores, fuzzy, exact)
        .transform(scoring.add_score_sum, fuzzy, exact)
        .transform(scoring.rescale_scores, fuzzy, exact)
        .transform(with_label)
        .select(*PAIR_KEY, *_SCORES, "label")
    )


def split_pairs(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Create a reproducible train/test split of the labeled pairs, stratified by label."""
    accounts, clients = companies.read_valid_records(spark, data_dir)
    keys = stage_all(
        accounts.select("account_id", "client_ref", *COMPANY_MATCH.block),
        clients.select("client_key", "client_id", *COMPANY_MATCH.block),
    )
    # Recomputing unscored pairs on each scan is cheaper than materializing them.
    return stratified_split(
        build_labeled_pair_keys(*stage_linked_records(*keys)),
        PAIR_KEY,
        "label",
        test_share,
        seed,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and F1 for each mean score cutoff and flag the best one."""
    pairs = count_pairs_by_score(*companies.stage_valid_records(spark, data_dir))
    sweep = evaluation.threshold_sweep(
        pairs, "score_normalized", "label", "n_pairs", steps=100
    )
    return sweep.withColumnRenamed("step", "cutoff_percent").drop("cutoff")


def match_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the cutoff on the labeled pairs, then accept all candidate pairs at or above it."""
    accounts, clients = companies.stage_valid_records(spark, data_dir)
    cutoff = find_best_cutoff(accounts, clients)
    accepted = get_accepted_pairs(accounts, clients, cutoff)
    return accepted.select(*PAIR_KEY, "score_normalized", F.lit(cutoff).alias("cutoff"))


def nonmatch_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of mean scores for non-matches, to help choose a safe cutoff."""
    pairs = count_pairs_by_score(*companies.stage_valid_records(spark, data_dir))
    return evaluation.score_histogram(
        pairs.filter("label = 0"), "score_normalized", "n_pairs"
    )


def _count_links_per_state(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Count accounts and clients per state and business ID. Their product is the link count."""
    accounts = accounts.selectExpr(
        "state_clean", "client_ref AS business_id", "n_accounts"
    )
    clients = clients.selectExpr("state_clean", "client_id AS business_id", "n_clients")
    return (
        accounts.unionByName(clients, allowMissingColumns=True)
        .fillna(0)
        .groupBy("state_clean", "business_id")
        .agg(
            F.sum("n_accounts").alias("n_accounts"),
            F.sum("n_clients").alias("n_clients"),
        )
    )


def best_candidate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule that predicts the highest-scoring pairs of each business ID as matches.

    Only the top pairs are searched for. Counts for the other pairs are derived from block sizes.
    """
    accounts, clients = _get_weighted_linked_records(
        *companies.stage_valid_records(spark, data_dir)
    )
    accounts = accounts.withColumn("profile", fingerprint("client_ref", *CLEAN_COLUMNS))
    counts_by_score = (
        with_label(best_pairs(accounts, clients, COMPANY_MATCH, "profile"))
        .groupBy("client_ref", "points", "label")
        .agg(F.expr(f"sum({_PAIR_WEIGHT}) AS n_pairs"))
    )
    predicted_matches = keep_top_k(counts_by_score, "client_ref").selectExpr(
        "label * n_pairs AS tp", "(1 - label) * n_pairs AS fp"
    )
    totals = (
        _count_links_per_state(accounts, clients)
        .groupBy("state_clean")
        .agg(
            F.expr(f"sum({_PAIR_WEIGHT}) AS n_matches"),
            F.expr("sum(n_accounts) * sum(n_clients) AS n_pairs"),
        )
    )
    sums = [
        F.expr(f"coalesce(sum({c}), 0) AS {c}")
        for c in ("tp", "fp", "n_matches", "n_pairs")
    ]
    counts = predicted_matches.unionByName(totals, allowMissingColumns=True).agg(*sums)
    return evaluation.report_from_counts(
        counts.selectExpr(
            "tp", "fp", "n_matches - tp AS fn", "n_pairs - n_matches - fp AS tn"
        )
    )


def match_quality_by_state(
    spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute precision and recall on the known links at a fixed cutoff, per account state.

    ``blocked_out`` counts links whose client is in a different state. Blocking excludes them
    from the candidate pairs, and they count against recall.
    """
    accounts, clients = _get_weighted_linked_records(
        *companies.stage_valid_records(spark, data_dir)
    )
    with_state = accounts.withColumn("state", F.col("state_clean"))
    accepted = (
        with_label(
            find_pairs_by_threshold(
                with_state, clients, COMPANY_MATCH, points_needed(cutoff)
            )
        )
        .groupBy(F.col("state").alias("state_clean"))
        .agg(
            F.expr(f"sum(label * {_PAIR_WEIGHT}) AS tp"),
            F.expr(f"sum((1 - label) * {_PAIR_WEIGHT}) AS fp"),
        )
    )
    client_totals = Lookup(
        clients.groupBy("client_id").agg(F.sum("n_clients").alias("n_anywhere"))
    )
    links = (
        client_totals.join_to(
            _count_links_per_state(accounts, clients), F.expr("business_id = client_id")
        )
        .filter("n_accounts > 0")
        .groupBy("state_clean")
        .agg(
            F.expr(f"sum({_PAIR_WEIGHT}) AS n_offered"),
            F.expr("sum(n_accounts * (n_anywhere - n_clients)) AS blocked_out"),
        )
    )
    precision, recall, _ = evaluation.match_metrics(misses="fn + blocked_out")
    return (
        links.join(accepted, "state_clean", "left")
        .fillna(0)
        .selectExpr("state_clean", "tp", "fp", "n_offered - tp AS fn", "blocked_out")
        .select("*", precision, recall)
    )
