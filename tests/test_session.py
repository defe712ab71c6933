"""Test Spark session configuration and concurrent job execution."""

from __future__ import annotations

import time

import pytest

from starloom.session import map_concurrently, configure, run_concurrently


def test_configure_preserves_user_settings(spark):
    user_key = "spark.sql.adaptive.skewJoin.enabled"
    unset_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = spark.newSession()
    session.conf.set(user_key, "false")
    session.conf.unset(unset_key)
    configure(session)
    assert (session.conf.get(user_key), session.conf.get(unset_key)) == (
        "false",
        "true",
    )


def test_run_concurrently_raises_only_after_all_steps_finish(spark):
    completed = []

    def run_slow_step() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed == ["slow"]


def test_concurrent_jobs_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    sc.setLocalProperty(pool_property, "nightly")
    try:
        assert (
            map_concurrently(
                spark, lambda _: sc.getLocalProperty(pool_property), range(2)
            )
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty(pool_property, None)
