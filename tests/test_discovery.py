import os
from datetime import date, datetime

import pytest

from tallyhouse.quality.deliveries import late_files, missing_dates
from tallyhouse.settings import Period
from tallyhouse.sources.discovery import discover_files, list_folder
from tests.builders import march_date, write_files


def write_and_discover_files(spark, folder, paths):
    return discover_files(spark, write_files(folder, dict.fromkeys(paths, "")))


def test_discovers_sales_files_recursively_even_if_empty(spark, tmp_path):
    dates_by_path = {
        "sales_2025-03-07.csv": march_date(7),
        "eu/web shop/50%+é/sales_2025-03-07.csv": march_date(7),
        "_old/.hidden/sales_2024-02-29.csv": date(2024, 2, 29),
        "sales_2025-03-08.csv/sales_2025-03-09.csv": march_date(9),
    }
    files = write_and_discover_files(
        spark, tmp_path / "drop folder", dates_by_path
    ).collect()
    assert {file.file_path: file.business_date for file in files} == dates_by_path
    assert {file.file_name for file in files} == {
        path.split("/")[-1] for path in dates_by_path
    }


def test_skips_non_matching_names_and_invalid_dates(spark, tmp_path):
    invalid_names = [
        "notes.csv",
        "sales_2025-03-07.txt",
        "sales_2025-03-07.csv.bak",
        "sales_2025-3-7.csv",
    ]
    invalid_names += [
        "SALES_2025-03-07.CSV",
        "old_sales_2025-03-07.csv",
        "sales_2025-02-29.csv",
    ]
    assert write_and_discover_files(spark, tmp_path, invalid_names).count() == 0


def test_late_arrival_folder_requires_full_name_match(spark, tmp_path):
    late_folders = {"late_arrivals", "x/LATE-ARRIVAL", "Late Arrivals/x"}
    other_folders = {"x", "very_late_arrivals", "late_arrivals2"}
    paths = [
        f"{folder}/sales_2025-03-07.csv" for folder in late_folders | other_folders
    ]
    # Only the path relative to the drop folder determines whether a file is late.
    files_df = late_files(
        write_and_discover_files(spark, tmp_path / "late_arrivals", paths)
    )
    assert {
        file.file_path.rpartition("/")[0] for file in files_df.collect()
    } == late_folders


def test_missing_folder_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="drop folder .*nowhere does not exist"):
        discover_files(spark, str(tmp_path / "nowhere"))


def test_modification_times_are_utc(spark, tmp_path):
    folder = write_files(tmp_path, {"a": ""})
    os.utime(tmp_path / "a", (0, 86_400.25))
    assert list_folder(spark, folder).first().modified_at == datetime(
        1970, 1, 2, 0, 0, 0, 250_000
    )


def test_missing_dates_returns_period_dates_without_files(spark, tmp_path):
    files_df = write_and_discover_files(
        spark, tmp_path, [f"sales_{march_date(day)}.csv" for day in (0, 5, 6)]
    )
    missing = [day for (day,) in missing_dates(files_df).collect()]
    assert missing == [march_date(day) for day in range(1, 32) if day not in (5, 6)]
    assert missing_dates(files_df, Period(march_date(5), march_date(6))).count() == 0
