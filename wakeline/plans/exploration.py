"""Exploration job that compares aggregation grains to find which retain enough detail for anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.geo import validate_grid_size
from wakeline.operators.grains import compare_grains, preview_grains
from wakeline.operators.sampling import exact_sample
from wakeline.plans.etl import load_reports
from wakeline.sources.publishing import CSV_OPTIONS, replacing, write_csv_file
from wakeline.sources.scratch import materialise
from wakeline.sources.storage import join_path

# Preview file name for each grain.
PREVIEW_FILES = {
    "vessel": "sample_vessel_agg.csv",
    "vessel_date": "sample_time_agg.csv",
    "vessel_cell": "sample_spatial_agg.csv",
}


def run_grain_comparison(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    grid_size: float = 1.0,
    sample_size: int | None = None,
) -> DataFrame:
    """Write a preview of each grain and return the comparison, using all reports unless ``sample_size`` is set."""
    validate_grid_size(grid_size)
    reports = load_reports(spark, input_path)
    if sample_size is not None:
        reports = materialise(exact_sample(reports, sample_size))
    write_previews(reports, output_folder, grid_size)
    return compare_grains(reports, grid_size)


def write_previews(
    reports: DataFrame, folder: str, grid_size: float = 1.0
) -> dict[str, DataFrame]:
    """Write the first rows of each grain to CSV and return DataFrames that read those files, keyed by grain."""
    spark, previews = reports.sparkSession, {}
    for grain, preview in preview_grains(reports, grid_size).items():
        path = join_path(folder, PREVIEW_FILES[grain])
        with replacing(spark, path) as staging_path:
            write_csv_file(preview, staging_path)
        previews[grain] = (
            spark.read.schema(preview.schema).options(**CSV_OPTIONS).csv(path)
        )
    return previews
