"""Seeded generators for small input tables that cover many edge cases.

All data, including the malformed CSV content, is synthetic.
"""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.operators.forecasts import wide_columns
from panelcast.spec import INDICATORS, INFLATION, LEVELS
from tests.builders import month

_ID = pa.int64()
_INT = pa.int32()
_NUMBER = pa.float64()
_TEXT = pa.string()
_DATE = pa.date32()
_TIME = pa.timestamp("us")
_TERMS = pa.list_(pa.float64())

_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0)
_EDGE_CASE_CELLS = (
    "",
    ".",
    "NaN",
    "inf",
    '"1,5"',
    "2.5f",
    " 7 ",
    "+.5",
    "1E2",
    "1e999",
    '"3"',
    "٣",
)
_EDGE_CASE_LINES = (
    "2021-02-30,1",
    "2021-1-1,1",
    " 2021-01-01,1",
    "total,9",
    "2021-01-01",
    " ",
    "a,b,c",
)
_LABELS = (*INDICATORS, "cpi", "Import/Export", " Énergie 100% ", "007", "A", "A_x")
_HEADERS = (
    "A",
    "A",
    "A",
    "a",
    "A_x",
    "A_y",
    "A.1",
    "CPI",
    "FX_Rate",
    '"B, ""b"""',
    "Date",
    "",
)
_HISTORY_LENGTHS = (
    1,
    10,
    11,
    13,
    14,
    23,
    24,
    25,
    30,
    47,
    48,
    49,
    60,
    75,
    90,
    110,
    130,
    150,
)

Table = tuple[dict[str, pa.DataType], list[tuple]]


def write_edge_case_tables(folder: Path, seed: int = 0, *, empty: bool = False) -> None:
    """Write all input tables with rows in random order, or with no rows if ``empty`` is set."""
    for generator in _TABLE_GENERATORS:
        rng = random.Random(f"{seed}{generator.__name__}")
        fields, rows = generator(rng)
        rng.shuffle(rows)
        records = [] if empty else [dict(zip(fields, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(fields))
        pq.write_table(table, folder / f"{generator.__name__}.parquet")


def _random_number(
    rng: random.Random, mean: float, edge_case_rate: float
) -> float | None:
    return (
        rng.choice(_EDGE_CASE_NUMBERS)
        if rng.random() < edge_case_rate
        else round(rng.gauss(mean, 2), 3)
    )


def _random_timestamp(rng: random.Random) -> dt.datetime:
    date_parts = rng.choice(
        [(2023, 12, 31), (2024, 1, 1), (2024, 3, 10), (2025, 5, 31), (2025, 6, 1)]
    )
    return dt.datetime(*date_parts, rng.choice([0, 2, 13, 23]))


def _random_file_text(rng: random.Random, lines: list[str]) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, "", "\n\n", lines[0]])
    if rng.random() < 0.15:
        lines.insert(rng.randrange(len(lines) + 1), rng.choice(_EDGE_CASE_LINES))
    lines.insert(rng.randrange(len(lines) + 1), "")
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(["\n", "\r\n"]).join(
        lines
    )


def _random_cell(rng: random.Random) -> str:
    return (
        rng.choice(_EDGE_CASE_CELLS)
        if rng.random() < 0.05
        else f"{rng.gauss(100, 2):.2f}"
    )


def series_catalog(rng: random.Random) -> Table:
    rows = [(area_id, "CPI", rng.randrange(20)) for area_id in range(20, 26)]
    for area_id in range(12):
        labels = rng.sample(_LABELS, rng.randrange(1, 9))
        rows += [(area_id, label, rng.randrange(26)) for label in labels]
    return {"area_id": _ID, "series_label": _TEXT, "series_id": _ID}, [
        *rows,
        (12, "CPI", -1),
    ]


def api_observations(rng: random.Random) -> Table:
    rows = []
    for series_id in range(12):
        for _ in range(rng.choice([1, 60, 200, 400])):
            date = month(rng.randrange(70)).replace(day=rng.choice([1] * 8 + [15, 28]))
            rows += [
                (
                    series_id,
                    date,
                    _random_number(rng, 100, 0.05),
                    _random_timestamp(rng),
                )
            ] * rng.choice([1, 1, 2])
    return {
        "series_id": _ID,
        "obs_date": _DATE,
        "obs_value": _NUMBER,
        "fetched_at": _TIME,
    }, rows


def series_files(rng: random.Random) -> Table:
    rows = []
    for file_id in range(-3, 50):
        lines = [
            f"{month(rng.randrange(70))},{_random_cell(rng)}"
            for _ in range(rng.choice([2, 120]))
        ]
        csv_text = _random_file_text(
            rng, [rng.choice(["DATE,VALUE", '"Date","Level, monthly"']), *lines]
        )
        source = rng.choice(["url", "local", "URL"])
        rows.append(
            (file_id, rng.randrange(9, 22), source, _random_timestamp(rng), csv_text)
        )
    id_fields = {"file_id": _ID, "series_id": _ID}
    return {
        **id_fields,
        "fetched_from": _TEXT,
        "landed_at": _TIME,
        "csv_text": _TEXT,
    }, rows


def supplement_files(rng: random.Random) -> Table:
    rows = []
    for file_id in range(90):
        header = rng.choices(_HEADERS, k=rng.randrange(4))
        header.insert(
            rng.randrange(len(header) + 1), rng.choice(["Date"] * 9 + ["date"])
        )
        lines = [",".join(header)]
        for _ in range(rng.choice([3, 3, 250])):
            date = str(month(rng.randrange(70)))
            cells = [
                date if column == "Date" else _random_cell(rng) for column in header
            ]
            is_truncated = header[-1] != "Date" and rng.random() < 0.03
            lines.append(",".join(cells[:-1] if is_truncated else cells))
        file_name = rng.choice(["a", "B", "é", "a 2"]) + rng.choice(
            [".csv"] * 12 + [".CSV", ".txt"]
        )
        rows.append(
            (
                file_id,
                rng.choice([0, 0, 1, 2, 3, 4, 12, 20, 99]),
                file_name,
                _random_file_text(rng, lines),
            )
        )
    return {"file_id": _ID, "area_id": _ID, "file_name": _TEXT, "csv_text": _TEXT}, rows


def area_levels(rng: random.Random) -> Table:
    rows = [(-1, None, 1.0, 1.0, 1.0, 1.0)]
    # These two rows are equal after non-finite values are set to null, so they do not conflict.
    rows += [
        (-2, month(0), 1.0, math.nan, 0.0, None),
        (-2, month(0), 1.0, None, -0.0, math.inf),
    ]
    for area_id, length in enumerate(_HISTORY_LENGTHS):
        days = rng.choice([[1], [1], [1, 1, 2, 28], [15]])
        dates = {
            month(rng.randrange(length)).replace(day=rng.choice(days))
            for _ in range(length)
        }
        for date in sorted(dates):
            levels = [
                None if area_id % 7 == i else _random_number(rng, 100, 0.05)
                for i in range(4)
            ]
            rows += [(area_id, date, *levels)] * rng.choice([1, 1, 1, 2])
        rows.append(
            (area_id, min(dates) if area_id % 5 == 4 else None, 9.0, None, 9.0, 9.0)
        )
    return {"area_id": _ID, "obs_date": _DATE, **dict.fromkeys(LEVELS, _NUMBER)}, rows


def area_rates(rng: random.Random) -> Table:
    rows = [(-1, month(i), None, 1.0, 1.0, 1.0) for i in range(30)]
    rows += [
        (-2, month(i), 2.1, _random_number(rng, 5, 0), 3.0, None) for i in range(60)
    ]
    for area_id, length in enumerate(_HISTORY_LENGTHS * 2):
        start, edge_case_rate = rng.randrange(30), rng.choice([0, 0, 0.01])
        for i in range(length):
            regressors = [
                None if area_id % 9 == k else _random_number(rng, 3, edge_case_rate)
                for k in range(3)
            ]
            rows.append(
                (
                    area_id,
                    month(start + i),
                    _random_number(rng, 3 + i / 20, edge_case_rate),
                    *regressors,
                )
            )
    measure_fields = dict.fromkeys(INFLATION.measures, _NUMBER)
    return {"area_id": _ID, "month_start": _DATE, **measure_fields}, rows


def issued_forecasts(rng: random.Random) -> Table:
    rows = []
    for area_id in [-1, *range(4, 18), 99]:
        for issued_at in sorted(
            {_random_timestamp(rng) for _ in range(rng.randrange(1, 8))}
        ):
            origin = rng.randrange(-5, 90)
            for months_ahead in rng.sample(range(1, 13), rng.choice([1, 7, 12])):
                sarima_values = [_random_number(rng, mean, 0.15) for mean in (4, 2, 6)]
                tree_values = (
                    sarima_values
                    if area_id == 15
                    else [_random_number(rng, 4, 0.15) for _ in range(3)]
                )
                row = (
                    area_id,
                    issued_at,
                    month(origin + months_ahead),
                    months_ahead,
                    *sarima_values,
                    *tree_values,
                )
                rows += [row] * rng.choice([1, 2])
    key_fields = {
        "area_id": _ID,
        "issued_at": _TIME,
        "month_start": _DATE,
        "months_ahead": _INT,
    }
    return {**key_fields, **dict.fromkeys(wide_columns(), _NUMBER)}, rows


def sarima_models(rng: random.Random) -> Table:
    def random_coef() -> float | None:
        return (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.02
            else round(rng.gauss(0, 0.3), 3)
        )

    rows = []
    for area_id in [*range(-2, 2 * len(_HISTORY_LENGTHS) - 1), 99]:
        coefs = [
            [random_coef() for _ in range(rng.randrange(limit))]
            for limit in (4, 4, 3, 3)
        ]
        weights = {
            name: rng.choice([None, random_coef()]) for name in INFLATION.regressors
        }
        sigma2 = rng.choice([0.5] * 9 + [0.0, -1.0, math.nan])
        rows.append(
            (
                area_id,
                rng.choice([0, 0, 0, 1, 1, 1, 2, -1]),
                *coefs,
                random_coef(),
                weights,
                sigma2,
            )
        )
    fields = {
        "area_id": _ID,
        "diff_order": _INT,
        **dict.fromkeys(["ar", "ma", "seasonal_ar", "seasonal_ma"], _TERMS),
        "intercept": _NUMBER,
        "weights": pa.struct(dict.fromkeys(INFLATION.regressors, _NUMBER)),
        "sigma2": _NUMBER,
    }
    return fields, rows


def tree_nodes(rng: random.Random) -> Table:
    def build_subtree(node_no: int) -> list[tuple]:
        if rng.random() < 0.04:
            return []
        if node_no >= 32 or rng.random() < 0.3:
            return [(node_no, None, None, _random_number(rng, 0, 0.05))]
        feature = rng.choice([*INFLATION.inputs, "LAG_1", "inflation"])
        split_node = (
            node_no,
            feature,
            rng.choice([rng.gauss(2, 2)] * 20 + [None, math.inf]),
            50.0,
        )
        return [
            split_node,
            *build_subtree(2 * node_no),
            *build_subtree(2 * node_no + 1),
        ]

    area_ids = [*range(-2, 2 * len(_HISTORY_LENGTHS) - 2), 99]
    rows = [
        (area_id, tree_no, *node)
        for area_id in area_ids
        for tree_no in range(4)
        for node in build_subtree(1)
    ]
    key_fields = {"area_id": _ID, "tree_no": _INT, "node_no": _INT}
    return {
        **key_fields,
        "feature": _TEXT,
        "threshold": _NUMBER,
        "leaf_value": _NUMBER,
    }, rows


def _random_time_near_dst(
    rng: random.Random, max_minutes: int, step_minutes: int
) -> dt.datetime | None:
    """Return a random timestamp on or after the day before New York's 2024 DST start, or None."""
    offset = dt.timedelta(minutes=rng.randrange(0, max_minutes, step_minutes))
    return None if rng.random() < 0.03 else dt.datetime(2024, 3, 9) + offset


def orders(rng: random.Random) -> Table:
    rows = []
    for _ in range(250):
        keys = rng.choice([*range(18), None]), rng.choice(
            ["high", "High", "high ", None]
        )
        rows.append(
            (
                *keys,
                _random_time_near_dst(rng, 2_000_000, 60),
                _random_number(rng, 500, 0.2),
            )
        )
    keys = {"o_custkey": _ID, "o_orderpriority": _TEXT}
    return {**keys, "o_orderdate": _TIME, "o_totalprice": _NUMBER}, rows


def lineitem(rng: random.Random) -> Table:
    amount_columns = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    rows = []
    for _ in range(400):
        amounts = [_random_number(rng, 20, 0.08) for _ in amount_columns]
        rows.append(
            (
                rng.choice([1, 2, 3, None]),
                _random_time_near_dst(rng, 2_500_000, 60),
                *amounts,
            )
        )
    return {
        "l_suppkey": _ID,
        "l_shipdate": _TIME,
        **dict.fromkeys(amount_columns, _NUMBER),
    }, rows


def events(rng: random.Random) -> Table:
    event_types = rng.choices(["view", "View", "rare", None], [20, 5, 0.2, 1], k=900)
    rows = [
        (event_type, _random_time_near_dst(rng, 6000, 20), _random_number(rng, 9, 0.03))
        for event_type in event_types
    ]
    return {"event_type": _TEXT, "ts": _TIME, "value": _NUMBER}, rows


_TABLE_GENERATORS = (
    series_catalog,
    api_observations,
    series_files,
    supplement_files,
    area_levels,
    area_rates,
    issued_forecasts,
    sarima_models,
    tree_nodes,
    orders,
    lineitem,
    events,
)
