"""Every job whose result SQL can state, compared with its reference SQL (DuckDB) on real tables."""

import pytest

from tests.compare import assert_same_rows
from tidewater.operators import correlations, exploration, quality, slash_dates, spatial, statistics, unread_files
from tidewater.plans import jobs
from tidewater.sources import records
from tidewater.streaming import latest_results

CASES = {
    **{n: jobs for n in (
        "year_file_selection", "read_order_provenance", "drop_dummy_coordinates", "water_type_filter",
        "non_quantitative_filter", "electrochemistry_panel_filter", "parse_results", "parse_sample_dates",
        "standardise_units", "flag_outliers", "test_frequencies", "rare_test_summary", "frequent_test_rows",
        "clean_full", "clean_electrochemistry", "distinct_coordinates", "grid_to_wgs84", "stream_test_counts")},
    **{n: statistics for n in (
        "test_statistics", "type_test_stats", "seasonal_stats", "monthly_test_series", "rows_per_year",
        "outlier_summary", "multi_unit_tests", "type_mix_per_year")},
    **{n: quality for n in (
        "top_types", "top_tests", "top_units", "coverage", "qa_overview", "qa_checks", "unit_consistency",
        "file_retention", "filter_funnel", "run_audit", "run_result_summary", "raw_unit_spellings")},
    **{n: exploration for n in (
        "cross_file_measurements", "late_filed_rows", "site_coordinate_changes", "label_variants_per_site",
        "grid_square_summary")},
    "sites_within_radius": spatial,
    "site_against_neighbours": spatial,
    "test_correlations": correlations,
    "slash_date_recovery": slash_dates,
    "year_file_differences": unread_files,
    "stream_latest_results": latest_results,
    "encoding_audit": records,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(CASES[name], name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, data_dir), sql, data_dir)
