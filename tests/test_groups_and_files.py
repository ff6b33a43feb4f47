"""Group rules (first row wins, frequency threshold), file choice, and build guards."""

import pytest

from tests.rows import archive
from tidewater.sources.archive import chosen_files


@pytest.mark.parametrize(
    "names,expected",
    [(["2020.csv", "2020_a.csv"], [(2020, "2020.csv")]),
     (["2021_b.csv", "2021_a.csv"], [(2021, "2021_a.csv")]),
     (["2023.CSV", "2015.csv.bak", "2016.xlsx", "2016_x.csv"], [(2016, "2016_x.csv")]),
     (["2011.csv", "2011_full.csv"], [(2011, "2011.csv")])],
)
def test_file_choice(spark, names, expected):
    assert chosen_files(archive(spark, names)) == expected


def test_no_files_fail(spark):
    with pytest.raises(FileNotFoundError):
        chosen_files(archive(spark, ["README.txt"]))
