"""Reading a folder of yearly CSV files: header alignment, charsets, null text, order, build."""

import csv
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidewater.plans.build import BuildOptions, CleanBuild
from tidewater.sources.csv_archive import read_csv_archive


def _write_files_from_records(data_dir: str, folder: str) -> list[str]:
    """Write the raw record bytes of the record table back into CSV files (LF line endings)."""
    t = pq.read_table(f"{data_dir}/file_records.parquet").to_pandas().sort_values(["file_name", "record_no"])
    names = []
    for name, group in t.groupby("file_name"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"\n".join(group["content"].tolist()) + b"\n")
        names.append(name)
    return names


def test_headers_align_by_name_and_latin1_is_decoded(spark, scratch):
    # Made-up archive: two periods with different column orders and result spellings, a Latin-1
    # file with a micro sign near its end, a header-only file and files that are not chosen.
    with open(os.path.join(scratch, "2010.csv"), "wb") as fh:
        fh.write(b"sample.samplingPoint.label,sample.sampleDateTime,sample.sampledMaterialType.label,"
                 b"determinand.definition,determinand.unit.label,Result,sample.samplingPoint.easting,"
                 b"sample.samplingPoint.northing\n"
                 b'"SITE, ONE",2010-03-01T10:00:00,GROUNDWATER,"Copper, Dissolved",ug/l,5,400000,300000\n'
                 b'SITE 2,2010-03-02T10:00:00,GROUNDWATER,"He said ""no""",\xb5g/l,7,,\n')
    with open(os.path.join(scratch, "2016.csv"), "wb") as fh:
        fh.write("﻿sample.samplingPoint.region,result,determinand.unit.label,determinand.definition,"
                 "sample.sampledMaterialType.label,sample.sampleDateTime,sample.samplingPoint.label,"
                 "sample.samplingPoint.easting,sample.samplingPoint.northing\n"
                 "NORTH,2.5,µg/l,\"Copper, Dissolved\",GROUNDWATER,2016-05-01T09:00:00,SITE 3,400100,300100\n"
                 "NORTH,NA,mg/l,Zinc,GROUNDWATER,2016-05-02T09:00:00,SITE 3,400100,300100\n".encode())
    with open(os.path.join(scratch, "2011.csv"), "wb") as fh:
        fh.write(b"sample.samplingPoint.label,result\n")
    for other in ("2016_b.csv", "notes.txt", "2020.CSV"):
        with open(os.path.join(scratch, other), "wb") as fh:
            fh.write(b"x\n1\n")
    m, listing = read_csv_archive(spark, scratch)
    rows = {(r["source_file"], r["sampling_point_label"]): r for r in m.collect()}
    assert set(r["source_file"] for r in m.collect()) == {"2010.csv", "2016.csv"}
    assert rows[("2010.csv", "SITE, ONE")]["result"] == "5"
    assert rows[("2010.csv", "SITE 2")]["determinand_unit"] == "µg/l"
    assert rows[("2010.csv", "SITE 2")]["determinand_definition"] == 'He said "no"'
    assert rows[("2010.csv", "SITE 2")]["easting"] is None
    assert rows[("2016.csv", "SITE 3")]["sampling_point_region"] == "NORTH"
    assert {r["result"] for r in m.where(F.col("source_file") == "2016.csv").collect()} == {"2.5", None}
    build = CleanBuild(m, listing, BuildOptions(min_test_count=0))
    clean = {r["Sampling Point"]: r for r in build.clean.collect()}
    assert clean["SITE 2"]["Unit"] == "mg/l" and clean["SITE 2"]["result"] == 0.007
    assert clean["SITE 3"]["result"] == 0.0025
