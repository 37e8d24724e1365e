"""Rows that the tests of this folder share."""

import pytest


@pytest.fixture(scope="session")
def frame(spark):
    def make(rows, schema):
        return spark.createDataFrame(rows, schema)
    return make
