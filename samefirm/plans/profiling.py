"""Source data profiling, for choosing blocking keys and improving the cleaning rules.

These jobs only aggregate records and never generate pairs.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samefirm.operators.blocking import block_sizes
from samefirm.operators.cleaning import FIELDS, CompanyColumns, with_clean_fields
from samefirm.plans import companies
from samefirm.sources import rules, tables
from samefirm.sources.workspace import stage

BLOCKING_KEYS = {
    "state": ("state_clean",),
    "state_city": ("state_clean", "city_clean"),
    "postal": ("postal_clean",),
    "phone": ("phone_clean",),
    "name": ("name_clean",),
}

# HyperLogLog sketches with 2^16 buckets have a standard error of 0.4%.
_SKETCH_BITS = 16


def _read_combined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies.union_records(*companies.read_valid_records(spark, data_dir))


def _create_placeholder_rows(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create rows to union into an aggregation's input so that empty groups still appear."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def block_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and candidate pairs per state to estimate a linkage run's cost and skew."""
    sizes = stage(
        block_sizes(*companies.read_valid_records(spark, data_dir), ["state_clean"])
    )
    total_pairs = sizes.agg(F.expr("sum(double(n_pairs))")).scalar()
    return sizes.withColumnsRenamed(
        {"n_left": "n_accounts", "n_right": "n_clients"}
    ).withColumn(
        "pair_share", F.coalesce(F.try_divide("n_pairs", total_pairs), F.lit(0.0))
    )


def compare_blocking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blocking keys by candidate pair count and recall of known links."""
    # A constant key puts all records in one block, giving the total link count needed for recall.
    keys = {**BLOCKING_KEYS, "none": ("''",)}
    # Cleaned values contain no punctuation, so a pipe is a safe delimiter for composite keys.
    stack_args = ", ".join(
        f"'{name}', concat_ws('|', {', '.join(key)})" for name, key in keys.items()
    )
    blocks = (
        _read_combined_records(spark, data_dir)
        .selectExpr(
            "record_type",
            "coalesce(client_ref, client_id) AS business_id",
            f"stack({len(keys)}, {stack_args}) AS (blocking_key, block)",
        )
        .groupBy("blocking_key", "block", "business_id")
        .agg(*companies.count_by_type())
        .groupBy("blocking_key", "block")
        .agg(
            F.expr(
                "IF(blocking_key = 'none', 0, sum(n_accounts) * sum(n_clients)) AS pairs"
            ),
            F.expr("sum(IF(business_id IS NULL, 0, n_accounts * n_clients)) AS links"),
        )
    )
    return (
        blocks.unionByName(
            _create_placeholder_rows(spark, "blocking_key", keys),
            allowMissingColumns=True,
        )
        .fillna(0)
        .groupBy("blocking_key")
        .agg(
            F.sum("pairs").alias("n_pairs"),
            F.max("pairs").alias("largest_block_pairs"),
            F.sum("links").alias("links_kept"),
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(links_kept, max(links_kept) OVER ()), 0) link_recall",
        )
        .filter("blocking_key != 'none'")
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are null, nulled by cleaning, empty or usable, per source and field."""

    def profile_source(
        records: DataFrame, record_type: str, columns: CompanyColumns
    ) -> DataFrame:
        def build_counts_sql(field: str) -> str:
            raw_col = getattr(columns, field)
            clean_col = f"{field}_clean"
            return f"""struct(
                '{field}' AS field,
                count(*) AS n_records,
                count(*) - count({raw_col}) AS n_raw_null,
                count({raw_col}) - count({clean_col}) AS n_nulled,
                count_if({clean_col} = '') AS n_empty,
                count_if({clean_col} != '') AS n_usable
            )"""

        counts_expr = F.expr(
            f"array({', '.join(map(build_counts_sql, FIELDS))}) AS tallies"
        )
        field_counts = with_clean_fields(records, columns).agg(counts_expr)
        return field_counts.selectExpr(
            f"'{record_type}' AS record_type", "inline(tallies)"
        )

    accounts, clients = companies.read_sources(spark, data_dir)
    accounts = companies.deduplicate_accounts(accounts)
    return profile_source(accounts, "account", companies.ACCOUNT_COLUMNS).union(
        profile_source(clients, "client", companies.CLIENT_COLUMNS)
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cleaned field's cardinality, to assess how well it distinguishes companies.

    A single scan builds a HyperLogLog sketch per source and field. The overall estimate merges
    the sketches from both sources.
    """
    stack_args = ", ".join(f"'{field}', {field}_clean" for field in FIELDS)
    sketches = (
        _read_combined_records(spark, data_dir)
        .selectExpr(
            "record_type", f"stack({len(FIELDS)}, {stack_args}) AS (field, value)"
        )
        .filter("value != ''")
        .groupBy("field", "record_type")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("value", _SKETCH_BITS).alias("sketch"),
        )
    )
    scopes = {
        "accounts": "record_type = 'account'",
        "clients": "record_type = 'client'",
        "overall": "true",
    }
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(IF({scope}, sketch, NULL))) AS distinct_{name}"
        )
        for name, scope in scopes.items()
    ]
    return (
        sketches.unionByName(
            _create_placeholder_rows(spark, "field", FIELDS), allowMissingColumns=True
        )
        .groupBy("field")
        .agg(F.sum("n").alias("n_values"), *estimates)
        .fillna(0)
    )


def frequent_name_tokens(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Rank the most frequent tokens in cleaned names, as stop word candidates."""
    tokens = F.array_distinct(F.array_remove(F.split("name_clean", " "), ""))
    sort_order = [F.expr("n_accounts + n_clients").desc(), "token"]
    return (
        _read_combined_records(spark, data_dir)
        .select("record_type", F.explode(tokens).alias("token"))
        .groupBy("token")
        .agg(*companies.count_by_type())
        .orderBy(*sort_order)
        .limit(count)
        .withColumn("token_rank", F.row_number().over(Window.orderBy(*sort_order)))
    )


def shared_phones(spark: SparkSession, data_dir: str, min_names: int = 5) -> DataFrame:
    """Find phone numbers shared by many differently named records, as deny-list candidates."""
    phone_counts = (
        _read_combined_records(spark, data_dir)
        .groupBy("phone_clean")
        .agg(
            F.count_distinct("name_clean").alias("n_names"),
            F.count_distinct("state_clean").alias("n_states"),
            *companies.count_by_type(),
        )
        .filter(f"phone_clean != '' AND n_names >= {min_names}")
    )
    cleaning_rules = tables.CLEANING_RULES.read(spark, data_dir)
    return rules.flag_denied(
        phone_counts, "phone_clean", cleaning_rules, "phone", "already_denied"
    )
