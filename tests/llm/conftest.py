import os
from pathlib import Path

import pytest

from tests.support.checks import session_settings


@pytest.fixture(autouse=True, scope="package")
def several_small_partitions(spark):
    """Keep small inputs spread across multiple shuffle partitions to exercise cross-partition logic."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
