"""DuckDB reference SQL for the stationarity queries that do not require lag selection."""

from panelcast.queries.levels_sql import PROCESSED_LEVELS

# DuckDB has no normal CDF, so integrate the density from 0 to z using Simpson's rule.
_NORMAL_CDF = """
0.5 + z / 12000 / sqrt(2 * pi()) * list_sum([
    exp(-pow(z * i / 4000, 2) / 2) * if(i % 4000 = 0, 1, 2 + 2 * (i % 2)) FOR i IN range(4001)])"""

UNIT_ROOT_TESTS = f"""
WITH pairs AS (
    SELECT area_id, transform_name, y,
           lag(y) OVER (PARTITION BY area_id, transform_name ORDER BY month_start) AS previous
    FROM ({PROCESSED_LEVELS}) UNPIVOT (y FOR transform_name IN (cpi, mom_growth, yoy_growth))
), fits AS (
    SELECT area_id, transform_name, count(*) AS n_values, corr(y - previous, previous) AS r,
           if(min(previous) < max(previous), regr_slope(y - previous, previous), NULL) AS slope
    FROM pairs GROUP BY ALL HAVING count(*) > 10
), ratios AS (
    SELECT *, if(slope IS NULL, NULL, r * sqrt((n_values - 3) / (1 - r * r))) AS tau,
           if(tau <= -1.61, 2.1659 + 1.4412 * tau + 0.038269 * tau ^ 2,
              1.7339 + 0.93202 * tau - 0.12745 * tau ^ 2 - 0.010368 * tau ^ 3) AS z
    FROM fits
)
SELECT area_id, transform_name, n_values, slope, tau AS statistic,
       CASE WHEN tau < -18.83 THEN 0 WHEN tau > 2.74 THEN 1 ELSE {_NORMAL_CDF} END AS p_value,
       p_value <= 0.05 AS is_stationary
FROM ratios"""

DIFFERENCING_ORDERS = """
WITH known AS (
    SELECT area_id, month_start, inflation FROM area_rates WHERE isfinite(inflation)
    QUALIFY count(*) OVER (PARTITION BY area_id) >= 24
), seasonal AS (
    SELECT area_id, row_number() OVER months AS t, inflation - lag(inflation, 12) OVER months AS z
    FROM known WINDOW months AS (PARTITION BY area_id ORDER BY month_start)
), once AS (
    SELECT area_id, t, z - lag(z) OVER (PARTITION BY area_id ORDER BY t) AS z FROM seasonal
), twice AS (
    SELECT area_id, t, z - lag(z) OVER (PARTITION BY area_id ORDER BY t) AS z FROM once
), errors AS (
    SELECT area_id, d, t, z - avg(z) OVER sample AS e, count(*) OVER sample AS n,
           floor(4 * pow(count(*) OVER sample / 100, 0.25)) AS max_lag
    FROM (SELECT *, 0 AS d FROM seasonal UNION ALL SELECT *, 1 FROM once
          UNION ALL SELECT *, 2 FROM twice)
    WHERE z IS NOT NULL WINDOW sample AS (PARTITION BY area_id, d)
), variances AS (
    SELECT area_id, d, later.n,
           sum(if(later.t = earlier.t, 1, 2 * (1 - (later.t - earlier.t) / (later.max_lag + 1)))
               * later.e * earlier.e) / later.n AS long_run
    FROM errors AS later JOIN errors AS earlier USING (area_id, d)
    WHERE later.t - earlier.t BETWEEN 0 AND later.max_lag GROUP BY area_id, d, later.n
), tests AS (
    SELECT area_id, d, n,
           CASE WHEN long_run >= 1e-18 THEN sum(running * running) / (n * n * long_run) END
               AS statistic
    FROM (SELECT area_id, d, sum(e) OVER (PARTITION BY area_id, d ORDER BY t) AS running
          FROM errors)
    JOIN variances USING (area_id, d) GROUP BY area_id, d, n, long_run
)
SELECT area_id, tests.d AS diff_order, opening.statistic AS first_statistic,
       tests.statistic AS last_statistic, tests.n AS n_obs
FROM tests JOIN (FROM tests WHERE d = 0) AS opening USING (area_id)
WHERE tests.d = 2 OR coalesce(tests.statistic, 0) <= 0.463
QUALIFY tests.d = min(tests.d) OVER (PARTITION BY area_id)"""
