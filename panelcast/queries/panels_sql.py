"""DuckDB reference SQL for the queries on orders, shipments and events."""

from panelcast.queries.common_sql import finite_or_null, growth, month_grid, month_of
from panelcast.queries.features_sql import complete_rows, with_default_flags
from panelcast.queries.levels_sql import process_levels


def _forward_fill_prices(key: str) -> str:
    return f"""
    WITH prices AS (
        SELECT {key}, {month_of("o_orderdate")} AS observed, count(*) AS n,
               avg(o_totalprice) AS mean_price
        FROM orders WHERE {key} IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice)
        GROUP BY ALL
    ), grid AS ({month_grid("prices", key, "observed")})
    SELECT grid.*, n, mean_price, date_diff('month', observed, month_start) AS carried
    FROM grid ASOF JOIN prices ON grid.{key} = prices.{key} AND month_start >= observed"""


PRICE_GROWTH_BY_PRIORITY = f"""
SELECT o_orderpriority, month_start, if(carried = 0, n, 0) AS n_orders, mean_price,
       {growth("mean_price", "lag(mean_price, 12) OVER months")} AS yoy_growth
FROM ({_forward_fill_prices("o_orderpriority")})
WINDOW months AS (PARTITION BY o_orderpriority ORDER BY month_start)"""

MONTHLY_CUSTOMER_PRICES = f"""
SELECT o_custkey, month_start, mean_price, CAST(carried AS INTEGER) AS months_carried,
       {growth("mean_price", "lag(mean_price) OVER months")} AS mom_growth
FROM ({_forward_fill_prices("o_custkey")})
WINDOW months AS (PARTITION BY o_custkey ORDER BY month_start)
QUALIFY count(*) FILTER (carried = 0) OVER (PARTITION BY o_custkey) > 10"""

_SUPPLIER_LEVELS = f"""
SELECT l_suppkey AS area_id, {month_of("l_shipdate")} AS obs_date,
       sum(l_extendedprice) / nullif(sum(l_quantity), 0) AS cpi,
       100 * avg(l_discount) AS policy_rate, avg(l_quantity) AS oil_price, 1 + avg(l_tax) AS fx_rate
FROM lineitem
WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity)
  AND isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_tax)
GROUP BY ALL"""

_SUPPLIER_RATES = f"""
SELECT area_id, month_start, yoy_growth AS inflation, policy_rate, oil_growth AS oil_change,
       fx_growth AS fx_change
FROM ({process_levels(_SUPPLIER_LEVELS)})"""

SUPPLIER_FEATURES = f"""
SELECT area_id AS l_suppkey, * EXCLUDE (area_id)
FROM ({complete_rows(with_default_flags(_SUPPLIER_RATES))})"""

HOURLY_FEATURES = f"""
WITH readings AS (
    SELECT event_type, ts, max({finite_or_null("value")}) AS level_value
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT event_type,
           unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR))
               AS hour_start
    FROM readings GROUP BY event_type
), hourly AS (
    SELECT grid.*, level_value FROM grid
    ASOF LEFT JOIN readings ON grid.event_type = readings.event_type AND hour_start >= ts
)
SELECT *, lag(level_value) OVER in_order AS lag_1, lag(level_value, 24) OVER in_order AS lag_24,
       {growth("level_value", "lag(level_value, 24) OVER in_order")} AS growth_24,
       if(count(level_value) OVER past = 24, avg(level_value) OVER past, NULL) AS mean_24,
       if(count(level_value) OVER past = 24, stddev_samp(level_value) OVER past, NULL) AS std_24,
       sin(2 * pi() * hour(hour_start) / 24) AS hour_sin,
       cos(2 * pi() * hour(hour_start) / 24) AS hour_cos
FROM hourly
WINDOW in_order AS (PARTITION BY event_type ORDER BY hour_start),
       past AS (
           PARTITION BY event_type ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)"""
