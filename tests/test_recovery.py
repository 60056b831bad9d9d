"""Jobs that meet changed clusters, changed files and earlier failures."""

from __future__ import annotations

import gzip

import pytest
from tunestar.functions.text import normalize_name
from tunestar.plans.etl import input_stamp
from tunestar.specs import STAGING_SONGS


def test_stamp_follows_the_content(spark, tmp_path):
    log = tmp_path / "logs" / "a.json"
    log.parent.mkdir()
    log.write_text("{}\n")
    first = input_stamp(spark, str(log.parent))
    assert first == input_stamp(spark, str(log.parent))
    log.write_text("{}\n{}\n")
    assert first != input_stamp(spark, str(log.parent))


def test_case_of_a_greek_name_never_matters(spark):
    names = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), ("οδος ",)], "name string")
    assert names.select(normalize_name("name")).distinct().count() == 1
