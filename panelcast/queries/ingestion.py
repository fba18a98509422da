"""Ingestion queries for series files, supplement files, the API feed and the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline

from panelcast.operators import catalog, observations, views
from panelcast.plans import ingest, prepare
from panelcast.plans.ingest import Sources
from panelcast.plans.run import Run
from panelcast.sources import folders, series_files, storage, supplement_files
from panelcast.sources.formats import CSV, LabelPartitionedFormat
from panelcast.sources.tables import read_table
from panelcast.spec import LEVELS


def _parse_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_files.parse(read_table(spark, data_dir, "series_files"))


def _read_available_series(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_df = read_table(spark, data_dir, "api_observations")
    return catalog.first_available(feed_df, _parse_series_files(spark, data_dir))


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all series and supplement files into one wide table keyed by area and date."""
    merged_df = ingest.ingest(
        Run.in_new_folder(spark, "ingest"), Sources.read(spark, data_dir)
    )
    return merged_df.select("area_id", "obs_date", *LEVELS, "n_columns", "n_missing")


def process_with_supplements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed monthly catalog series, supplements and growth rates in long format."""
    run = Run.in_new_folder(spark, "process")
    sources = Sources.read(spark, data_dir)
    return views.unpivot_processed(prepare.process_sources(run, sources))


def scan_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series files to a landing directory and read them back as typed observations."""
    landing_dir = storage.make_temp_folder(spark, "landed")
    folders.land_series_files(read_table(spark, data_dir, "series_files"), landing_dir)
    return series_files.records(
        series_files.parse(folders.read_landed_files(spark, landing_dir))
    )


def series_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series file's validation status and quarantine invalid files with the reason."""
    run = Run.in_new_folder(spark, "series-files")
    validation_df = run.table(
        "verdicts", series_files.summarize(_parse_series_files(spark, data_dir))
    )
    invalid_df = series_files.unusable(validation_df)
    run.table(
        "quarantine",
        invalid_df.select("file_id", "series_id", "file_status", "csv_text"),
    )
    return validation_df.drop("csv_text")


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each series from the first available source: the API, a download or a local copy."""
    series_df = _read_available_series(spark, data_dir)
    return series_df.select("series_id", inline("observations"), "source_name")


def catalog_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load status and source per catalog series, and which areas cannot be processed."""
    summary_df = catalog.describe_series(_read_available_series(spark, data_dir))
    catalog_df = read_table(spark, data_dir, "series_catalog")
    return catalog.load_report(catalog.label_series(catalog_df, summary_df, "left"))


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations of each available catalog series, with its area and label."""
    catalog_df = read_table(spark, data_dir, "series_catalog")
    labelled_df = catalog.label_series(
        catalog_df, _read_available_series(spark, data_dir)
    )
    return labelled_df.select(
        "area_id", "series_label", inline("observations"), "source_name"
    )


def scan_supplements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all valid supplement files, parsing each file with its own header."""
    files_df = read_table(spark, data_dir, "supplement_files")
    return supplement_files.cells(supplement_files.parse(files_df))


def supplement_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplement file's validation status, with the reason if it is skipped."""
    files_df = read_table(spark, data_dir, "supplement_files")
    return supplement_files.summarize(supplement_files.parse(files_df))


def merge_supplements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join each area's supplement files on date, disambiguating duplicate column names."""
    files_df = read_table(spark, data_dir, "supplement_files")
    return ingest.merge_supplements(Run.in_new_folder(spark, "supplements"), files_df)


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each area's four API indicators into columns, keeping their original dates."""
    series_df = catalog.service_series(read_table(spark, data_dir, "api_observations"))
    return catalog.align_indicators(
        read_table(spark, data_dir, "series_catalog"), series_df
    )


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to monthly means so daily series can be joined to monthly ones."""
    feed_df = read_table(spark, data_dir, "api_observations")
    return observations.summarize_by_month(observations.get_current_values(feed_df))


def sink_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each area's series as CSV partitioned by label, and summarize the rows read back."""
    series_df = catalog.service_series(read_table(spark, data_dir, "api_observations"))
    labelled_df = catalog.label_series(
        read_table(spark, data_dir, "series_catalog"), series_df
    )
    obs_df = labelled_df.select("area_id", "series_label", inline("observations"))
    written_df = Run.in_new_folder(spark, "series").table(
        "series", obs_df, LabelPartitionedFormat(CSV)
    )
    return written_df.groupBy("area_id", "series_label", "folder_name").agg(
        count("*").alias("n_dates"),
        count("obs_value").alias("n_values"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.sum("obs_value").alias("value_sum"),
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and observations per year in the raw feed."""
    return observations.estimate_yearly_coverage(
        read_table(spark, data_dir, "api_observations")
    )
