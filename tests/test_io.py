"""Sources and sinks: write and read back, and the session-window bounce stream."""

from __future__ import annotations

import json

import pytest
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.tables import read_if_written


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "absent")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not parquet, made up for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_written(spark, str(tmp_path / "broken"))
