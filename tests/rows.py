"""Hand-made measurement rows for operator tests (all values are made up for the tests)."""

from __future__ import annotations

BASE = {
    "measurement_uri": "m-1",
    "sampling_point_uri": "sp-1",
    "sampling_point_notation": "S-1",
    "sampling_point_label": "SITE 1",
    "sample_date_time": "2020-01-05T10:00:00",
    "determinand_label": "Cu Filtered",
    "determinand_definition": "Copper, Dissolved",
    "determinand_notation": "0001",
    "result_qualifier": None,
    "result": "12.5",
    "result_interpretation": None,
    "determinand_unit": "ug/l",
    "material_type": "GROUNDWATER",
    "is_compliance_sample": "false",
    "sample_purpose": "MONITORING",
    "easting": "651409.903",
    "northing": "313177.270",
    "sampling_point_region": None,
    "source_file": "2020.csv",
    "line_no": 2,
}


def archive(spark, names: list[str]):
    """An archive listing with the given file names."""
    import datetime as dt

    return spark.createDataFrame(
        [(n, 100, dt.datetime(2024, 1, 1), None) for n in names],
        "file_name string, size_bytes long, modified_at timestamp_ntz, header array<string>",
    )
