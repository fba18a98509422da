"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

ERROR_METRICS = """
    avg(abs(actual - forecast)) AS mae,
    sqrt(avg(pow(actual - forecast, 2))) AS rmse,
    100 * avg(abs((actual - forecast) / nullif(actual, 0))) AS mape"""


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def finite_columns(columns: Iterable[str]) -> str:
    """Build a select list that replaces non-finite values in ``columns`` with null."""
    return ", ".join(f"{finite_or_null(name)} AS {name}" for name in columns)


def growth(value: str, base: str) -> str:
    """Build an expression for the percent change from ``base`` to ``value``."""
    return f"100 * ({value} / nullif({base}, 0) - 1)"


def month_of(time_expr: str) -> str:
    """Build an expression that truncates ``time_expr`` to the first day of its month."""
    return f"CAST(date_trunc('month', {time_expr}) AS DATE)"


def months_after(month: str, n_months: str) -> str:
    """Build an expression that adds ``n_months`` months to ``month``."""
    return f"CAST({month} + to_months(CAST({n_months} AS INTEGER)) AS DATE)"


def month_grid(table: str, key: str, time_col: str) -> str:
    """Build a date spine query with every ``month_start`` from each key's first to last month."""
    months = f"generate_series({month_of(f'min({time_col})')}, max({time_col}), INTERVAL 1 MONTH)"
    month_start = f"CAST(unnest({months}) AS DATE) AS month_start"
    return f"SELECT {key}, {month_start} FROM {table} GROUP BY {key}"
