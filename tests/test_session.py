"""Session helpers: memory settings and the per-task budget."""

import pytest

from pointscore.session import _size_mb, task_memory_budget_mb, wide_rows


def test_size_mb_units():
    assert _size_mb("16g") == 16384.0
    assert _size_mb("512m") == 512.0
    assert _size_mb("2048k") == 2.0
    assert _size_mb("1t") == 1024.0 * 1024.0
    assert _size_mb("4gb") == 4096.0
    assert _size_mb(str(3 * 1024 * 1024)) == 3.0


def test_task_memory_budget_is_clamped(spark):
    budget = task_memory_budget_mb(spark)
    assert 256 <= budget <= 2048
    assert task_memory_budget_mb(spark, share=1000.0) == 2048
    assert task_memory_budget_mb(spark, share=0.0) == 256


def test_wide_rows_get_methods_that_the_jvm_compiles(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    with pytest.raises(ValueError), wide_rows(spark):
        assert int(spark.conf.get(limit)) <= 8000
        raise ValueError
    assert spark.conf.get(limit) == before
