"""A refresh that follows changed files equals a whole one, and reads nothing else."""

import os
import shutil

import pytest

from builders import EPI_COLS, reporting_tables, text_schema
from martkit.plans import incremental, reporting
from martkit.sources.storage import job_folder


@pytest.fixture()
def feed(spark, tmp_path):
    """The example's daily rows in four files of a few rows each."""
    tables = reporting_tables(spark, str(tmp_path / "tables"))
    rows = sorted(spark.read.parquet(f"{tables}/epidemiology.parquet").collect())
    files = [str(tmp_path / f"day + {k}.parquet") for k in range(4)]
    for k, path in enumerate(files):
        write(spark, path, rows[k::4])
    return tables, files, rows


def write(spark, path, rows):
    folder = f"{path}.folder"
    spark.createDataFrame(rows, text_schema(EPI_COLS)).coalesce(1).write.mode("overwrite").parquet(folder)
    part = next(f for f in os.listdir(folder) if f.startswith("part-"))
    shutil.copy(f"{folder}/{part}", path)


def whole(spark, tables, files, tmp_path, name):
    folder = str(tmp_path / name)
    shutil.copytree(tables, folder, ignore=shutil.ignore_patterns("epidemiology.parquet"))
    spark.read.parquet(*files).write.parquet(f"{folder}/epidemiology.parquet")
    return sorted(map(repr, reporting.reporting_refresh(spark, folder).collect()))


def test_changed_files_correct_the_reports(spark, feed, tmp_path):
    tables, files, rows = feed
    series = f"refresh-{os.path.basename(tmp_path)}"

    def refreshed(now):
        return sorted(map(repr, incremental.refresh(spark, now, tables, series).collect()))

    assert refreshed(files[:3]) == whole(spark, tables, files[:3], tmp_path, "first")
    # An unchanged file is not read again: its bytes are replaced, its size and time are not.
    size, time = os.path.getsize(files[0]), os.stat(files[0]).st_mtime_ns
    kept = str(tmp_path / "kept.parquet")
    shutil.copy(files[0], kept)
    with open(files[0], "wb") as damaged:  # deliberately damaged for this test
        damaged.write(b"x" * size)
    os.utime(files[0], ns=(time, time))
    write(spark, files[1], rows[:5] * 2)
    now = [files[0], files[1], files[3]]  # one changed, one added, one removed
    assert refreshed(now) == whole(spark, tables, [kept, *now[1:]], tmp_path, "second")
    assert incremental.latest_run(spark, series) == 2
    assert refreshed(now) == refreshed(now[::-1]) and incremental.latest_run(spark, series) == 2


def test_a_stopped_refresh_counts_no_file_twice(spark, feed, tmp_path, monkeypatch):
    tables, files, _ = feed
    series = f"stopped-{os.path.basename(tmp_path)}"
    incremental.refresh(spark, files[:2], tables, series)
    with monkeypatch.context() as broken:
        broken.setattr(incremental.R, "report", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.refresh(spark, files, tables, series)
    assert os.path.isdir(f"{job_folder(spark, series, '2')}/file_totals") and incremental.latest_run(spark, series) == 1
    found = incremental.refresh(spark, files, tables, series)
    assert sorted(map(repr, found.collect())) == whole(spark, tables, files, tmp_path, "all")
