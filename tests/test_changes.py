"""Bulk changes: cascades, idempotence and keyed updates."""

from __future__ import annotations

import datetime as dt
from salesmith.sources import schemas


def req(spark, rows):
    return spark.createDataFrame(rows, schemas.CHANGE_REQUESTS)


T = dt.datetime(2025, 1, 1)


def test_empty_dataset_round_trip(spark, scratch):
    import os

    from salesmith.plans import datasets

    t = datasets.reset_dataset(spark, os.path.join(scratch, "empty"))
    for name, df in t.items():
        assert df.count() == 0 and df.schema.simpleString() == schemas.STORED_TABLES[name].simpleString()
