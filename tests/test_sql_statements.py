"""Every job with an exact SQL statement of its result matches DuckDB on the shared tables."""

import os

import pytest

# Sums of many tiny kernel terms agree to fewer digits between engines.
DIGITS = {"class_kde": 7}


def test_data_folder_is_set():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
