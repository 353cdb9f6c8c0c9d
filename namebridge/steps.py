"""Helpers for running independent job steps concurrently and logging job metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")
JobMetrics = dict[str, float | None]

_log = logging.getLogger("namebridge")


def run_concurrently(
    spark: SparkSession, **steps: Callable[[], Result]
) -> dict[str, Result]:
    """Run steps concurrently so straggler tasks do not leave the cluster idle. Return results keyed by step name."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def log_metrics(job_name: str, metrics: JobMetrics) -> JobMetrics:
    """Log a job's metrics and return them unchanged."""
    _log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return metrics
