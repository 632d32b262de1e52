"""Rating files cut into many splits, written for the test."""

import os
import random
import tempfile

import pytest

from shelfwise.sources import rating_files


@pytest.fixture
def small_splits(spark):
    """Splits of 2,000 bytes, one per task, so that small files stand in for huge ones."""
    old = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def _write(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_folder_without_rating_files(spark):
    folder = tempfile.mkdtemp(prefix="shelfwise-io-")
    _write(folder, {"notes.txt": "1,2,3\n"})
    loaded = rating_files.load_rating_files(spark, folder, f"{folder}/../{os.path.basename(folder)}-out")
    assert loaded.ratings.count() == loaded.rejects.count() == 0
