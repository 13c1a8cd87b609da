"""Jobs that return all candidate pairs: each valid account with each client in the same state."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from samefirm.operators.block_scores import score_blocks
from samefirm.operators.blocking import block_join
from samefirm.operators.cleaning import FIELDS
from samefirm.operators.groups import GroupRoutine, apply_to_candidates
from samefirm.operators.scoring import POINTS_PER_FIELD
from samefirm.plans import companies
from samefirm.plans.companies import COMPANY_MATCH, PAIR_KEY
from samefirm.sources.workspace import stage_all


def block_candidates(
    spark: SparkSession, data_dir: str, block_on: Sequence[str] = COMPANY_MATCH.block
) -> DataFrame:
    """Generate candidate pairs by joining accounts and clients on the blocking columns."""
    accounts, clients = companies.read_valid_records(spark, data_dir)
    sides = stage_all(
        accounts.select("account_id", *block_on),
        clients.select("client_key", *block_on),
    )
    return block_join(*sides, block_on).select(*PAIR_KEY, *block_on)


def build_scored_candidates(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Score all same-state pairs of valid records, ignoring business IDs."""
    pairs = score_blocks(
        accounts.drop("client_ref"), clients.drop("client_id"), COMPANY_MATCH
    )
    scored = COMPANY_MATCH.with_scores(pairs)
    return scored.select(*PAIR_KEY, *COMPANY_MATCH.score_columns, "scores_sum")


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every same-state pair on name, street, city, phone and postal code, each 0 to 1."""
    return build_scored_candidates(*companies.stage_valid_records(spark, data_dir))


def compare_with_best(candidates: pd.DataFrame) -> dict:
    """Return each candidate's score sum, along with the group's maximum score sum and size."""
    sums = candidates["points"].to_numpy() / POINTS_PER_FIELD
    return {"scores_sum": sums, "max_scores_sum": sums.max(), "n_candidates": len(sums)}


def score_candidate_groups(
    spark: SparkSession,
    data_dir: str,
    group_func: GroupRoutine = compare_with_best,
    added_schema: str = "scores_sum double, max_scores_sum double, n_candidates bigint",
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``group_func`` to each account's group of candidates and keep the columns it returns.

    The function receives both keys and the standard scores, as ``<name>_points`` and ``points``.
    It also receives ``account_<field>_clean`` and ``client_<field>_clean`` for all six fields.
    Pass ``fields`` to include only those it needs, which reduces the data in each group.
    """
    if fields is None:
        fields = () if group_func in (compare_with_best, compare_with_mean) else FIELDS
    accounts, clients = companies.stage_valid_records(spark, data_dir)
    clean_columns = [f"{field}_clean" for field in fields]
    return apply_to_candidates(
        companies.with_prefixed_fields(
            accounts.drop("client_ref"), "account", clean_columns
        ),
        companies.with_prefixed_fields(
            clients.drop("client_id"), "client", clean_columns
        ),
        COMPANY_MATCH,
        *PAIR_KEY,
        group_func,
        added_schema,
    )


def compare_with_mean(candidates: pd.DataFrame) -> dict:
    """Return each candidate's score sum and its difference from the group mean."""
    sums = candidates["points"].to_numpy() / POINTS_PER_FIELD
    return {"scores_sum": sums, "lead_over_mean": sums - sums.mean()}


def score_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's score sum with the mean across its account's candidates."""
    added_schema = "scores_sum double, lead_over_mean double"
    return score_candidate_groups(spark, data_dir, compare_with_mean, added_schema)
