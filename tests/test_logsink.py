"""Files and messages in one log table: stops, replays, reloads and merges change no count."""

from __future__ import annotations

import glob
import os

from logtide.plans import batch


def _counts(df):
    return sorted(map(str, df.collect()))


def test_counts_use_a_load_that_is_there(spark, sf0001):
    methods = sorted(map(tuple, batch.method_counts_load(spark, sf0001, table="loaded_once").collect()))
    before = spark.table("loaded_once").inputFiles()
    batch.status_counts_load(spark, sf0001, table="loaded_once")
    assert sorted(map(tuple, batch.method_counts_load(spark, sf0001, table="loaded_once").collect())) == methods
    assert spark.table("loaded_once").inputFiles() == before and before
