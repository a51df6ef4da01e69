"""Text log files with every line end, read in small splits, and stored as they stand."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from logtide.functions import logline
from logtide.plans import batch
from logtide.sources.logtext import read_numbered_lines


def _write_files(folder: str) -> dict[str, list[str]]:
    """Made-up log files that mix line ends; returns the lines of each."""
    os.makedirs(folder)
    deal, lines = random.Random(2), {}
    line = '192.0.2.%d - "bob [30/May/2013:23:59:58 +0800] "GET /ä?%s HTTP/1.1" 200 -'
    for name in ("a.log", "b.log"):
        text = "".join(
            deal.choice([line % (i % 9, "x" * deal.randrange(200)), "", "   ", "short one ", line % (7, "y")]) + deal.choice(["\n", "\r", "\r\n"])
            for i in range(400)
        ) + "no end"
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
            out.write(text)
        lines[name] = re.split("\r\n|\r|\n", text)
    return lines


def test_numbers_do_not_depend_on_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    want = {(name, i, line) for name, lines in _write_files(folder).items() for i, line in enumerate(lines)}
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in ("700", "30000", before):
            spark.conf.set(key, size)
            rows = read_numbered_lines(spark, folder).collect()
            assert len(rows) == len(want)
            assert {(os.path.basename(r.source), r.line_number, r.line) for r in rows} == want
    finally:
        spark.conf.set(key, before)


def test_tokens_give_back_their_line(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    lines = [line for each in _write_files(folder).values() for line in each]
    rows = batch.text_log_load(spark, folder)
    whole = rows.where("n_fields = 10").select(F.concat_ws(" ", *logline.VERBATIM_COLUMNS)).collect()
    assert sorted(r[0] for r in whole) == sorted(line.rstrip(" ") for line in lines if line.rstrip(" ").count(" ") == 9)
    keys = [r.row_key for r in rows.collect()]
    assert len(set(keys)) == len(keys) == len(lines)
    assert sorted(r.row_key for r in batch.text_log_load(spark, folder).collect()) == sorted(keys)


def test_loading_again_replaces_only_its_load(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    _write_files(folder)
    for load_id in ("a", "b", "a"):
        n = batch.text_log_load(spark, folder, load_id=load_id, table="verbatim_twice").count()
    assert spark.table("verbatim_twice").count() == 2 * n
