"""Check that the library leaves the caller's SparkSession unchanged."""

import pytest

from spinledger.session import fallback_settings, run_concurrently


def test_fallback_settings_preserve_existing_values_and_reset_on_exit(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    partitions = spark.conf.get(set_key)
    with pytest.raises(InterruptedError), fallback_settings(
        spark, {set_key: "1", unset_key: "1k"}
    ):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == (
            partitions,
            "1k",
        )
        raise InterruptedError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == (
        partitions,
        None,
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
