"""Shuffle files of finished steps don't pile up while an operator goes on."""

import re
import time

import pytest

from pregao.llm import lines, repeats


def _shuffles(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return set(re.findall(r"shuffle_\d+", files.mkString(" ")))


@pytest.mark.parametrize("operator", [lines.first_lines, repeats.remove_repeats])
def test_finished_steps_leave_no_shuffle_files(spark, operator):
    # Made-up lines, some of them near copies.
    text = "\n".join(f"the {k % 7} quick brown foxes jump over {k // 7} lazy dogs near the river bank" for k in range(50))
    docs = spark.createDataFrame([(k, f"{text}\n{k}") for k in range(8)], "doc_id long, text string")
    before = _shuffles(spark)
    operator(docs)
    until = time.monotonic() + 10
    while _shuffles(spark) - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not _shuffles(spark) - before
