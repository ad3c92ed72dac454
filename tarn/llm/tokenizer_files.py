"""Locate tokenizer files and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the contents of a vocabulary file. The file has a fixed size and only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())
