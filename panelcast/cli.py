"""Command-line interface: ``python -m panelcast <job> --input <folder> --output <folder>``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import metrics, views
from panelcast.plans import dashboard, evaluate, forecast, prepare, vintages
from panelcast.plans.ingest import Sources, ingest
from panelcast.plans.run import Output, Run
from panelcast.session import get_session
from panelcast.sources.formats import CSV
from panelcast.sources.model_store import load_models
from panelcast.sources.results import load_run_results
from panelcast.sources.tables import read_with_file_schema, read_table
from panelcast.spec import ALPHA, HORIZON, INFLATION, MODEL_NAMES, TRAIN_FRACTION

logger = logging.getLogger(__name__)


def _run(run: Run, data_dir: str, *, horizon: int, share: float, alpha: float) -> None:
    """Run the full pipeline, from raw sources to saved forecasts, metrics and models."""
    forecast.full_run(run, Sources.read(run.spark, data_dir), horizon, share, alpha)


def _run_csv(
    run: Run, data_dir: str, *, horizon: int, share: float, alpha: float
) -> None:
    """Run the full pipeline from a folder of CSV files per area instead of from tables."""
    forecast.full_run(
        run, Sources.from_csv_files(run.spark, data_dir), horizon, share, alpha
    )


def _run_levels(
    run: Run, data_dir: str, *, horizon: int, share: float, alpha: float
) -> None:
    """Run the full pipeline from area_levels instead of from raw sources."""
    levels_df = read_table(run.spark, data_dir, "area_levels")
    forecast.run_from_levels(run, levels_df, horizon, share, level=1 - alpha)


def _replay(run: Run, data_dir: str, *, horizon: int) -> None:
    """Forecast from point-in-time snapshots of the raw sources at the start of each past year."""
    table_names = ("series_catalog", "api_observations", "series_files")
    catalog_df, api_df, files_df = (
        read_table(run.spark, data_dir, name) for name in table_names
    )
    vintages.replay_forecasts(run, catalog_df, api_df, files_df, horizon)


def _ingest(run: Run, data_dir: str) -> None:
    """Load and merge raw sources."""
    ingest(run, Sources.read(run.spark, data_dir))


def _process(run: Run, data_dir: str) -> None:
    """Resample all columns of the raw sources to monthly frequency and add growth rates."""
    prepare.process_sources(run, Sources.read(run.spark, data_dir))


def _prepare(run: Run, data_dir: str) -> None:
    """Build features from raw sources."""
    prepare.features_from_sources(run, Sources.read(run.spark, data_dir))


def _preprocess(run: Run, data_dir: str) -> None:
    """Resample area_levels to monthly frequency, add growth rates and test stationarity."""
    prepare.preprocess(run, read_table(run.spark, data_dir, "area_levels"))


def _prepare_levels(run: Run, data_dir: str) -> None:
    """Build features from area_levels."""
    prepare.features_from_levels(run, read_table(run.spark, data_dir, "area_levels"))


def _features(run: Run, data_dir: str) -> None:
    """Build features from area_rates."""
    prepare.features_from_rates(run, _read_area_rates(run, data_dir))


def _holdout(run: Run, data_dir: str, *, share: float) -> None:
    """Evaluate both models on a holdout set of the last months of area_rates."""
    forecast.score_holdout(run, _read_area_rates(run, data_dir), share=share)


def _coverage(run: Run, data_dir: str, *, share: float, alpha: float) -> None:
    """Evaluate both models' prediction interval coverage on the last months of area_rates."""
    features_df = prepare.features_from_rates(run, _read_area_rates(run, data_dir))
    run.table(
        "band_coverage",
        evaluate.bands_on_holdout(features_df, share=share, alpha=alpha),
        CSV,
    )


def _backtest(run: Run, data_dir: str, *, horizon: int, share: float) -> None:
    """Run a rolling-origin backtest of both models on area_rates."""
    features_df = prepare.features_from_rates(run, _read_area_rates(run, data_dir))
    run.table(
        "backtest", evaluate.backtest(features_df, share=share, horizon=horizon), CSV
    )


def _forecast(run: Run, data_dir: str, *, horizon: int, alpha: float) -> None:
    """Fit and save both models on area_rates, and forecast the next months."""
    forecast.forecast_ahead(
        run, _read_area_rates(run, data_dir), horizon=horizon, alpha=alpha
    )


def _reforecast(run: Run, data_dir: str, *, horizon: int, alpha: float) -> None:
    """Forecast area_rates with the models saved in the output folder, without refitting."""
    models = load_models(run.spark, run.path("models"))
    features_df = prepare.features_from_rates(run, _read_area_rates(run, data_dir))
    forecast.publish_forecasts(run, features_df, models, horizon=horizon, alpha=alpha)


def _charts(
    run: Run, data_dir: str, *, models: Sequence[str], indicators: Sequence[str]
) -> None:
    """Write chart data from the output of the run job."""
    results = load_run_results(run.spark, data_dir)
    selected_models = [name for name in MODEL_NAMES if name in models]
    charts = {name: views.CHARTS[name] for name in indicators}
    run.stage(
        history_chart=Output(views.unpivot_indicators(results.history, charts), CSV),
        forecast_chart=Output(
            views.forecast_chart(results.history, results.forecasts, selected_models),
            CSV,
        ),
        band_outlines=Output(
            views.build_band_polygons(results.forecasts, selected_models), CSV
        ),
        best_models=Output(metrics.flag_best_models(results.metrics, ["area_id"]), CSV),
    )


def _page(run: Run, data_dir: str, *, indicator: str, model: str) -> None:
    """Write the four panels of a dashboard page from the output of the run job."""
    results = load_run_results(run.spark, data_dir)
    run.table("page", dashboard.build_page(run, results, indicator, model), CSV)


def _read_area_rates(run: Run, data_dir: str) -> DataFrame:
    return read_with_file_schema(run.spark, data_dir, "area_rates")


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a whole number from 1 up")
    return int(text)


def _fraction(text: str) -> float:
    if not 0 < float(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} does not lie between 0 and 1")
    return float(text)


def _multi_choice_option(choices: Sequence[str], help_text: str) -> dict:
    return {"nargs": "+", "choices": choices, "default": choices, "help": help_text}


def _single_choice_option(choices: Sequence[str], default: str, help_text: str) -> dict:
    return {"choices": choices, "default": default, "help": help_text}


# Each job exposes the options that match its keyword-only parameters.
_OPTIONS = {
    "horizon": {
        "type": _count,
        "default": HORIZON,
        "help": "the number of months to forecast",
    },
    "share": {
        "type": _fraction,
        "default": TRAIN_FRACTION,
        "help": "the share of months to train on",
    },
    "alpha": {
        "type": _fraction,
        "default": ALPHA,
        "help": "1 - the level of ARIMA intervals",
    },
    "models": _multi_choice_option(MODEL_NAMES, "the models to draw"),
    "indicators": _multi_choice_option(list(views.CHARTS), "the indicators to draw"),
    "model": _single_choice_option(
        MODEL_NAMES, dashboard.DEFAULT_MODEL, "the model to draw"
    ),
    "indicator": _single_choice_option(
        INFLATION.regressors, dashboard.DEFAULT_INDICATOR, "the indicator to draw"
    ),
}

_JOBS: dict[str, Callable[..., None]] = {
    "run": _run,
    "run-csv": _run_csv,
    "run-levels": _run_levels,
    "replay": _replay,
    "ingest": _ingest,
    "process": _process,
    "prepare": _prepare,
    "preprocess": _preprocess,
    "prepare-levels": _prepare_levels,
    "features": _features,
    "holdout": _holdout,
    "coverage": _coverage,
    "backtest": _backtest,
    "forecast": _forecast,
    "reforecast": _reforecast,
    "charts": _charts,
    "page": _page,
}


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        query = pkgutil.resolve_name(f"panelcast.queries.{name}")
    except (ImportError, AttributeError, ValueError):
        query = None
    if not callable(query):
        raise argparse.ArgumentTypeError(f"there is no query {name}")
    return query


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="the folder of input tables"
    )
    common_parser.add_argument(
        "--output", required=True, help="the folder to write tables to"
    )
    common_parser.add_argument(
        "--run-id", help="give the id of a stopped run to resume it"
    )

    parser = argparse.ArgumentParser(
        "panelcast", description="Forecast many series with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=job.__doc__, description=job.__doc__
        )
        for option in inspect.getfullargspec(job).kwonlyargs:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="Save a ready-made query's result."
    )
    query_parser.add_argument(
        "query", type=_find_query, help="its module and name: levels.ragged_edges"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    run = Run(get_session(), args.output, args.run_id)
    logger.info("Starting job %s as run %s", args.job, run.run_id)
    if args.job == "query":
        run.table(args.query.__name__, args.query(run.spark, args.input))
    else:
        job = _JOBS[args.job]
        options = inspect.getfullargspec(job).kwonlyargs
        job(run, args.input, **{name: getattr(args, name) for name in options})
