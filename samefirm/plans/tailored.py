"""Record linkage with custom cleaning rules or automatically selected scorers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators.blocking import block_join
from samefirm.operators.search import best_pairs
from samefirm.operators.spec import points_needed
from samefirm.plans import companies, labeled, verdicts
from samefirm.plans.companies import COMPANY_MATCH, PAIR_KEY
from samefirm.sources import tables
from samefirm.sources.outputs import SnapshotTable
from samefirm.sources.workspace import run_concurrently, output_folder, stage_all

# Tie-break order: when scorers perform equally well, the earlier one is chosen.
SCORER_PREFERENCE = ("token_sort", "token_set", "ratio", "partial_ratio")


def _store(
    links: DataFrame, settings: dict[str, str | float], folder: str
) -> DataFrame:
    spark = links.sparkSession
    settings_df = spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in settings.items())
    )
    SnapshotTable(spark, f"{folder}/settings").replace(settings_df)
    return SnapshotTable(spark, f"{folder}/links").replace(links)


def link_with_rules(
    accounts: DataFrame, clients: DataFrame, rules: DataFrame, output_dir: str
) -> DataFrame:
    """Apply extra cleaning rules and write each raw account's best client matches, including ties.

    Cleaning affects the scores, so the cutoff is retuned on the known links; ``accepted`` indicates
    whether a pair meets it. Writes the ``links`` and ``settings`` tables to ``output_dir``.
    """
    accounts, clients = companies.clean_and_stage_records(accounts, clients, rules)
    sides = accounts.drop("client_ref"), clients.drop("client_id")
    cutoff, best_matches = run_concurrently(
        accounts.sparkSession,
        lambda: labeled.find_best_cutoff(accounts, clients),
        lambda: best_pairs(*sides, COMPANY_MATCH, "account_id"),
    )
    is_accepted = F.col("points") >= points_needed(cutoff * len(COMPANY_MATCH.fields))
    links = COMPANY_MATCH.with_scores(best_matches).select(
        *PAIR_KEY,
        *COMPANY_MATCH.score_columns,
        "scores_sum",
        F.lit(cutoff).alias("cutoff"),
        is_accepted.alias("accepted"),
    )
    return _store(links, {"cutoff": cutoff}, output_dir)


def link_with_custom_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each account's best client matches using custom replacement, removal and deny lists."""
    rules = tables.CLEANING_RULES.read(spark, data_dir)
    folder = output_folder(spark, output_dir, "link_with_custom_rules")
    return link_with_rules(*companies.read_sources(spark, data_dir), rules, folder)


def choose_scorers(scorer_metrics: DataFrame) -> dict[str, str]:
    """Return the scorer with the highest ``auc`` per field, given ``compare_scorers`` output."""
    auc = {(row.field, row.scorer): row.auc or 0 for row in scorer_metrics.collect()}
    return {
        field: max(SCORER_PREFERENCE, key=lambda scorer: auc[field, scorer])
        for field in COMPANY_MATCH.fuzzy
    }


def link_with_chosen_scorers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link records using the name and street scorers that perform best on labeled review pairs.

    The cutoff is tuned for those scorers on the known links, and every pair that meets it is
    written to ``links``. ``settings`` holds the two scorers and the cutoff.
    """
    scorers, (accounts, clients) = run_concurrently(
        spark,
        lambda: choose_scorers(verdicts.compare_scorers(spark, data_dir)),
        lambda: companies.stage_valid_records(spark, data_dir),
    )
    spec = COMPANY_MATCH.scored_by(**scorers)
    cutoff = labeled.find_best_cutoff(accounts, clients, spec)
    scorer_settings = {f"{field}_scorer": scorer for field, scorer in scorers.items()}
    links = labeled.get_accepted_pairs(accounts, clients, cutoff, spec).select(
        *PAIR_KEY,
        *(F.lit(scorer).alias(name) for name, scorer in scorer_settings.items()),
        *(f"{field}_score" for field in scorers),
        "scores_sum",
        F.lit(cutoff).alias("cutoff"),
    )
    folder = output_folder(spark, output_dir, "link_with_chosen_scorers")
    return _store(links, scorer_settings | {"cutoff": cutoff}, folder)


def suggest_replacement_rules(
    spark: SparkSession, data_dir: str, min_firms: int = 2
) -> DataFrame:
    """Suggest replacement rules from spelling variants found in known links.

    A link yields a variant pair if its names, or its streets, share a token and differ by exactly
    one token on each side. ``term`` is the longer variant. Pairs seen in fewer than ``min_firms``
    firms are excluded.
    """

    def count_token_sets(records: DataFrame, id_column: str, side: str) -> DataFrame:
        unpivot_expr = (
            "stack(2, 'name', name_clean, 'street', street_clean) AS (field, value)"
        )
        tokens = F.array_distinct(F.array_remove(F.split("value", " "), "")).alias(side)
        field_values = records.selectExpr(f"{id_column} AS firm", unpivot_expr).dropna(
            subset="firm"
        )
        return field_values.groupBy("firm", "field", tokens).agg(
            F.count("*").alias(f"n_{side}")
        )

    accounts, clients = companies.read_valid_records(spark, data_dir)
    sides = count_token_sets(accounts, "client_ref", "ours"), count_token_sets(
        clients, "client_id", "theirs"
    )
    differing_tokens = "array_except(ours, theirs) || array_except(theirs, ours)"
    tokens_by_length = f"sort_array(transform({differing_tokens}, word -> struct(length(word), word AS word)))"
    return (
        block_join(*stage_all(*sides), ["firm", "field"])
        .filter("size(ours) = size(theirs) AND size(ours) > 1")
        .filter("size(array_except(ours, theirs)) = 1")
        .withColumn("swap", F.expr(tokens_by_length))
        .groupBy(
            "field",
            F.expr("swap[1].word AS term"),
            F.expr("swap[0].word AS replacement"),
        )
        .agg(
            F.expr("sum(n_ours * n_theirs) AS n_links"),
            F.count_distinct("firm").alias("n_firms"),
        )
        .filter(F.col("n_firms") >= min_firms)
    )
