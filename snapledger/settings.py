"""Library configuration and SparkSession setup."""

from __future__ import annotations

import logging
import os
import secrets
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
OUTPUT_DIR = "spark.snapledger.outputDir"
HOT_KEY_THRESHOLD = "spark.snapledger.hotKeyRows"
MASKING_SECRET = "spark.snapledger.masking.secret"
MASKING_SECRET_ENV_VAR = "SNAPLEDGER_MASKING_SECRET"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which wide tables or long specs generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming jobs reuse more generated classes than Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

log = logging.getLogger(__name__)


def build_session(app_name: str = "snapledger") -> SparkSession:
    """Get or create a session on the cluster configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of the ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapledger-"))
    return sc.getCheckpointDir()


def get_output_dir(spark: SparkSession) -> str:
    """Return the root output directory, under which each job run gets its own subdirectory."""
    return spark.conf.get(OUTPUT_DIR, None) or get_shared_dir(spark)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is never treated as skewed."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD, "20000"))


def get_masking_secret(spark: SparkSession, *, lasting: bool = False) -> str:
    """Return the configured masking secret, falling back to a random per-process secret.

    The fallback is enough for a one-off export. Set ``lasting`` to require a configured secret for
    tables that later runs append to; otherwise the same value would be masked differently across runs.
    """
    secret = spark.conf.get(MASKING_SECRET, None) or os.environ.get(
        MASKING_SECRET_ENV_VAR
    )
    if lasting and not secret:
        raise ValueError(
            f"masking needs a secret: set {MASKING_SECRET} or {MASKING_SECRET_ENV_VAR}"
        )
    return secret or _get_ephemeral_secret()


@cache
def _get_ephemeral_secret() -> str:
    log.warning(
        "%s is not set; masked values will differ in the next process", MASKING_SECRET
    )
    return secrets.token_hex(32)
