"""DuckDB CTEs for the cleaned input tables, and SQL helpers shared by the other ``*_sql`` modules."""

from collections.abc import Iterable

from sundown.sources.schemas import (
    CIRCUIT_MASTER,
    FEEDBACK_ROWS,
    LOGGED_MODELS,
    ORDER_SNAPSHOTS,
    PREDICTION_LOG,
    Table,
)

TRAINING_FILTER = "prod_yr_mth BETWEEN 202301 AND 202412"
SCORING_FILTER = "prod_yr_mth IN (202501, 202502)"
VALID_DURATION_FILTER = "disco_duration BETWEEN 1 AND 365"
COMPLETED_ORDER_FILTER = f"{VALID_DURATION_FILTER} AND disco_date_ordering_strt IS NOT NULL AND disco_date_bcom IS NOT NULL"


def each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def union(template: str, names: Iterable[object]) -> str:
    return each(template, names, " UNION ALL ")


def sorted_values(column: str) -> str:
    return f"list({column}::DOUBLE ORDER BY {column}) FILTER ({column} IS NOT NULL)"


def percentile(values: str, percent: int | str) -> str:
    """Build SQL for a linearly interpolated percentile of a sorted list, using integer arithmetic for the index."""
    scaled_index = f"({percent} * (len({values}) - 1))"
    lower = f"{values}[{scaled_index} // 100 + 1]"
    upper = f"{values}[({scaled_index} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({scaled_index} % 100) / 100)"


def percentiles(values: str, percents: Iterable[int]) -> str:
    return f"[{', '.join(percentile(values, percent) for percent in percents)}]"


def count_edges_below(edges: str, value: str) -> str:
    return f"len([edge FOR edge IN {edges} IF edge < {value}])"


def correlation(left: str, right: str) -> str:
    return f"CASE WHEN min({left}) < max({left}) AND min({right}) < max({right}) THEN corr({left}, {right}) END"


def _clean_values_sql(table: Table) -> str:
    string_exprs = [
        f"rtrim({name}, ' ') AS {name}"
        for name in table.columns_of("string")
        if name != "cir_id"
    ]
    double_exprs = [
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in table.columns_of("double")
    ]
    return (
        f"SELECT * REPLACE ({', '.join(string_exprs + double_exprs)}) FROM {table.name}"
    )


CIRCUITS_CTE = f"""circuits AS (
    SELECT DISTINCT *, total_rev - (total_cost + occ_cost_nonaflt_m6364) AS margin FROM ({_clean_values_sql(CIRCUIT_MASTER)})
)"""
SNAPSHOTS_CTE = f"snapshots AS ({_clean_values_sql(ORDER_SNAPSHOTS)})"
FEEDBACK_CTE = f"feedback AS ({_clean_values_sql(FEEDBACK_ROWS)})"
PREDICTION_LOG_CTE = f"logged AS ({_clean_values_sql(PREDICTION_LOG)})"
_MODEL_PREDICTIONS_TEMPLATE = "SELECT row_id, run_ts, cir_id, actual, '@' AS model, prediction_@ AS prediction FROM logged"
PREDICTIONS_CTE = f"{PREDICTION_LOG_CTE}, predictions AS ({union(_MODEL_PREDICTIONS_TEMPLATE, LOGGED_MODELS)})"
