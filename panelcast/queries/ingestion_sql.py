"""DuckDB reference SQL for the ingestion queries."""

from panelcast.queries.common_sql import finite_or_null, growth, month_grid, month_of


def _parse_records(table: str) -> str:
    """Build SQL that splits each CSV line into a list of cells; the header has ``record_no`` 0."""
    return rf"""
    WITH texts AS (
        SELECT file_id,
               string_split_regex(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM {table}
    ), lines AS (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
    )
    SELECT file_id,
           CAST(row_number() OVER (PARTITION BY file_id ORDER BY place) - 1 AS INT) AS record_no,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lines WHERE line <> ''"""


def _parse_date(cell: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN try_cast({cell} AS DATE) END"


def _parse_number(cell: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = finite_or_null(f"try_cast(trim({cell}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN {value} END"


def current_values(table: str = "api_observations") -> str:
    """Build SQL that selects the most recently fetched observation for each series and date."""
    return f"""
    SELECT series_id, obs_date, obs_value
    FROM (SELECT * REPLACE ({finite_or_null("obs_value")} AS obs_value) FROM {table})
    QUALIFY row_number() OVER (
        PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, obs_value DESC NULLS LAST) = 1"""


def _pivot_indicators(label_col: str, value_col: str) -> str:
    return f"""
    max({value_col}) FILTER ({label_col} = 'CPI') AS cpi,
    max({value_col}) FILTER ({label_col} = 'Policy_Rate') AS policy_rate,
    max({value_col}) FILTER ({label_col} = 'Oil_Price') AS oil_price,
    max({value_col}) FILTER ({label_col} = 'FX_Rate') AS fx_rate"""


_SERIES_LINES = f"""
SELECT file_id, record_no, len(cells) AS width,
       {_parse_date("cells[1]")} AS obs_date, {_parse_number("cells[2]")} AS obs_value
FROM ({_parse_records("series_files")})"""

SERIES_FILE_RECORDS = f"""
SELECT file_id, series_id, record_no, obs_date, obs_value
FROM ({_SERIES_LINES}) JOIN series_files USING (file_id)
QUALIFY record_no > 0
    AND bool_and(width = 2 AND (record_no = 0 OR obs_date IS NOT NULL))
        OVER (PARTITION BY file_id)"""

SERIES_FILE_VALIDATION = f"""
WITH lines AS ({_SERIES_LINES}), figures AS (
    SELECT file_id, count(*) AS n, count(obs_date) AS n_dated, count(obs_value) AS n_values,
           count(DISTINCT obs_date) AS n_dates, min(obs_date) AS earliest, max(obs_date) AS latest
    FROM lines WHERE record_no > 0 GROUP BY file_id
), widths AS (
    SELECT file_id, bool_or(width <> 2) AS is_ragged FROM lines GROUP BY file_id
)
SELECT file_id, series_id,
       CASE WHEN n IS NULL THEN 'empty'
            WHEN is_ragged THEN 'bad_columns'
            WHEN n_dated < n THEN 'bad_date' ELSE 'ok' END AS file_status,
       coalesce(n, 0) AS n_records,
       CASE WHEN file_status = 'ok' THEN n - n_values END AS n_null_values,
       CASE WHEN file_status = 'ok' THEN n - n_dates END AS n_repeated_dates,
       CASE WHEN file_status = 'ok' THEN earliest END AS first_date,
       CASE WHEN file_status = 'ok' THEN latest END AS last_date
FROM series_files LEFT JOIN figures USING (file_id) LEFT JOIN widths USING (file_id)"""

BEST_FILE_SERIES = f"""
WITH records AS ({SERIES_FILE_RECORDS}), best AS (
    SELECT file_id FROM series_files WHERE file_id IN (SELECT file_id FROM records)
    QUALIFY row_number() OVER (
        PARTITION BY series_id
        ORDER BY fetched_from = 'url' DESC, landed_at DESC, file_id DESC) = 1
)
SELECT series_id, obs_date, obs_value, file_id FROM records JOIN best USING (file_id)
QUALIFY row_number() OVER (PARTITION BY file_id, obs_date ORDER BY record_no DESC) = 1"""

FIRST_AVAILABLE_SERIES = f"""
SELECT *, 'api' AS source_name FROM ({current_values()})
UNION ALL
SELECT series_id, obs_date, obs_value, fetched_from
FROM ({BEST_FILE_SERIES}) JOIN series_files USING (file_id, series_id)
WHERE series_id NOT IN (SELECT series_id FROM api_observations)"""

LABELLED_SERIES = f"""
SELECT area_id, series_label, obs_date, obs_value, source_name
FROM series_catalog JOIN ({FIRST_AVAILABLE_SERIES}) USING (series_id)"""

LOAD_REPORT = f"""
WITH figures AS (
    SELECT series_id, source_name AS source, count(*) AS dates, count(obs_value) AS known,
           min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM ({FIRST_AVAILABLE_SERIES}) GROUP BY ALL
)
SELECT area_id, series_label, series_id, coalesce(source, 'missing') AS source_name,
       coalesce(dates, 0) AS n_dates, coalesce(known, 0) AS n_values, first_date, last_date,
       CASE WHEN count(source) OVER area = 0 THEN 'failed'
            WHEN count(source) FILTER (series_label = 'CPI') OVER area = 0 THEN 'no_target'
            ELSE 'ok' END AS area_status
FROM series_catalog LEFT JOIN figures USING (series_id)
WINDOW area AS (PARTITION BY area_id)"""

_SUPPLEMENT_LINES = f"""
WITH lines AS ({_parse_records("supplement_files")})
SELECT file_id, lines.record_no, lines.cells, headers.cells AS header,
       nullif(list_position(headers.cells, 'Date'), 0) AS date_no,
       {_parse_date("lines.cells[date_no]")} AS obs_date
FROM lines JOIN (FROM lines WHERE record_no = 0) AS headers USING (file_id)"""

SUPPLEMENT_VALIDATION = f"""
WITH figures AS (
    SELECT file_id, count(*) - 1 AS n, max(len(header)) AS width, max(len(cells)) AS widest,
           max(date_no) AS date_no, count(obs_date) AS n_dated
    FROM ({_SUPPLEMENT_LINES}) GROUP BY file_id
)
SELECT file_id, area_id, file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
            WHEN n IS NULL THEN 'empty'
            WHEN widest > width THEN 'too_wide'
            WHEN date_no IS NULL THEN 'no_date'
            WHEN n_dated < n THEN 'bad_date' ELSE 'accepted' END AS file_status,
       CASE WHEN file_status = 'accepted' THEN n END AS n_records,
       CAST(CASE WHEN file_status = 'accepted' THEN width - 1 END AS INTEGER) AS n_columns
FROM supplement_files LEFT JOIN figures USING (file_id)"""

_VALID_LINES = f"""
SELECT lines.*, area_id, file_name
FROM ({_SUPPLEMENT_LINES}) AS lines JOIN ({SUPPLEMENT_VALIDATION}) USING (file_id)
WHERE file_status = 'accepted'"""

_SUPPLEMENT_TABLES = f"""
accepted_lines AS MATERIALIZED ({_VALID_LINES}),
file_columns AS (
    SELECT file_id, CAST(place AS INTEGER) AS column_no,
           concat_ws('.', name, nullif(row_number() OVER same_name - 1, 0)) AS column_name
    FROM (SELECT file_id, date_no, unnest(header) AS name, generate_subscripts(header, 1) AS place
          FROM accepted_lines WHERE record_no = 0)
    WINDOW same_name AS (PARTITION BY file_id, name ORDER BY place)
    QUALIFY place <> date_no
), file_cells AS (
    SELECT file_id, area_id, record_no, column_no, column_name, obs_date,
           nullif(cells[column_no], '') AS cell_text, {_parse_number("cells[column_no]")} AS cell_value
    FROM accepted_lines JOIN file_columns USING (file_id) WHERE record_no > 0
)"""

SUPPLEMENT_CELLS = f"WITH {_SUPPLEMENT_TABLES} FROM file_cells"


def _merge_supplements(series_sql: str, areas_table: str) -> str:
    """Build SQL that sequentially merges each area's supplement files into the labelled series."""
    return f"""
    WITH RECURSIVE {_SUPPLEMENT_TABLES}, series AS MATERIALIZED ({series_sql}),
    incoming AS (
        SELECT area_id, file_id,
               row_number() OVER (PARTITION BY area_id ORDER BY file_name, file_id) AS turn,
               coalesce((SELECT list({{'file_id': file_id,
                                       'own': column_name, 'name': column_name}})
                         FROM file_columns WHERE file_columns.file_id = files.file_id), []) AS added
        FROM accepted_lines AS files WHERE record_no = 0
    ), steps AS (
        SELECT area_id, CAST(0 AS BIGINT) AS turn, CAST([] AS BIGINT[]) AS files,
               coalesce((SELECT list(DISTINCT {{'file_id': CAST(NULL AS BIGINT),
                                                'own': series_label, 'name': series_label}})
                         FROM series WHERE series.area_id = areas.area_id), []) AS held
        FROM (SELECT DISTINCT area_id FROM {areas_table}) AS areas
        UNION ALL
        SELECT area_id, turn, if(is_unique, list_append(files, file_id), files),
               if(is_unique, merged, held)
        FROM (
            SELECT *, list_unique([c.name FOR c IN merged]) = len(merged) AS is_unique
            FROM (
                SELECT *,
                       [struct_update(c, name := c.name || if(c.name IN shared, '_x', ''))
                        FOR c IN held] ||
                       [struct_update(c, name := c.name || if(c.name IN shared, '_y', ''))
                        FOR c IN added] AS merged
                FROM (
                    SELECT incoming.*, files, held,
                           list_intersect([c.name FOR c IN held], [c.name FOR c IN added]) AS shared
                    FROM steps JOIN incoming
                      ON incoming.area_id = steps.area_id AND incoming.turn = steps.turn + 1)))
    ), outcome AS (
        FROM steps QUALIFY turn = max(turn) OVER (PARTITION BY area_id)
    ), dates AS (
        SELECT area_id, obs_date FROM series
        UNION
        SELECT area_id, obs_date FROM accepted_lines
        WHERE record_no > 0 AND file_id IN (SELECT unnest(files) FROM outcome)
    ), known AS (
        SELECT area_id, CAST(NULL AS BIGINT) AS file_id, series_label AS own, obs_date,
               obs_value AS cell_value
        FROM series
        UNION ALL
        SELECT area_id, file_id, column_name, obs_date, cell_value FROM file_cells
        QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id, obs_date)
    )
    SELECT dates.area_id, dates.obs_date, held.name AS column_name, held.file_id, cell_value
    FROM (SELECT area_id, unnest(held, recursive := true) FROM outcome) AS held
    JOIN dates ON dates.area_id = held.area_id
    LEFT JOIN known ON known.area_id = held.area_id AND known.own = held.own
     AND known.file_id IS NOT DISTINCT FROM held.file_id AND known.obs_date = dates.obs_date"""


MERGED_SUPPLEMENTS = _merge_supplements(
    f"{LABELLED_SERIES} WHERE false", "supplement_files"
)

MERGED_SOURCE_CELLS = _merge_supplements(LABELLED_SERIES, "series")

MERGED_SOURCES_WITH_LAYOUT = f"""
SELECT area_id, obs_date, {_pivot_indicators("column_name", "cell_value")},
       CAST(count(*) AS INTEGER) AS n_columns,
       CAST(count(*) - count(cell_value) AS INTEGER) AS n_missing,
       bool_or(column_name = 'Policy_Rate') AS has_policy_rate,
       bool_or(column_name = 'Oil_Price') AS has_oil_change,
       bool_or(column_name = 'FX_Rate') AS has_fx_change
FROM ({MERGED_SOURCE_CELLS}) GROUP BY area_id, obs_date"""

MERGED_SOURCES = f"""
SELECT * EXCLUDE (has_policy_rate, has_oil_change, has_fx_change)
FROM ({MERGED_SOURCES_WITH_LAYOUT})"""

PROCESSED_CELLS = f"""
WITH cells AS MATERIALIZED ({MERGED_SOURCE_CELLS}), copied AS (
    SELECT grid.*, obs_date
    FROM ({month_grid("cells", "area_id", "obs_date")}) AS grid
    ASOF LEFT JOIN (SELECT DISTINCT area_id, obs_date FROM cells) AS dated
      ON grid.area_id = dated.area_id AND month_start >= obs_date
), levels AS MATERIALIZED (
    SELECT area_id, month_start, column_name, cell_value,
           last_value(cell_value IGNORE NULLS) OVER months AS padded
    FROM copied JOIN (SELECT DISTINCT area_id, column_name FROM cells) USING (area_id)
    LEFT JOIN cells USING (area_id, obs_date, column_name)
    WHERE area_id IN (SELECT area_id FROM cells WHERE column_name = 'CPI')
    WINDOW months AS (PARTITION BY area_id, column_name ORDER BY month_start)
), rates (rate_name, column_name, span) AS (
    VALUES ('mom_growth', 'CPI', 1), ('yoy_growth', 'CPI', 12),
           ('oil_growth', 'Oil_Price', 12), ('fx_growth', 'FX_Rate', 12)
)
SELECT area_id, month_start, 'level' AS column_kind, column_name, cell_value FROM levels
UNION ALL
SELECT area_id, month_start, 'growth', rate_name,
       {growth("padded", "lag(padded, span) OVER rate_months")}
FROM levels JOIN rates USING (column_name)
WINDOW rate_months AS (PARTITION BY area_id, rate_name ORDER BY month_start)"""

ALIGNED_INDICATORS = f"""
SELECT area_id, obs_date, {_pivot_indicators("series_label", "obs_value")}
FROM series_catalog JOIN ({current_values()}) USING (series_id)
WHERE series_label IN ('CPI', 'Policy_Rate', 'Oil_Price', 'FX_Rate')
GROUP BY area_id, obs_date"""

MONTHLY_MEANS = f"""
SELECT series_id, {month_of("obs_date")} AS month_start, count(*) AS n_dates,
       count(obs_value) AS n_values, avg(obs_value) AS mean_value,
       arg_max(obs_value, obs_date) FILTER (obs_value IS NOT NULL) AS last_value
FROM ({current_values()}) GROUP BY ALL"""

SERIES_TOTALS = f"""
SELECT area_id, series_label, lower(series_label) AS folder_name, count(*) AS n_dates,
       count(obs_value) AS n_values, min(obs_date) AS first_date, max(obs_date) AS last_date,
       sum(obs_value) AS value_sum
FROM series_catalog JOIN ({current_values()}) USING (series_id) GROUP BY ALL"""
