"""DuckDB reference query for batched linkage, computed without batching."""

from samefirm.plans.companies_sql import WITH_CANDIDATES, select_best_pairs

RESUME_LINKAGE = f"""
{WITH_CANDIDATES}
SELECT account_id, client_key, state_clean, scores_sum FROM {select_best_pairs("candidates")}
"""
