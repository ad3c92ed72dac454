"""File listing and small JSON file I/O using the session's Hadoop file systems."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import SparkSession


def listing_options(since: datetime | None = None) -> dict[str, str]:
    """Return reader options for a recursive file lookup, optionally limited to files modified after `since`."""
    return {
        "recursiveFileLookup": "true",
        **({"modifiedAfter": since.isoformat()} if since else {}),
    }


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path` so Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parse_partition_values(partition_dir: str) -> dict[str, str | None]:
    """Parse partition column values from a path such as `year=2020/month=7`."""
    pairs = (part.split("=", 1) for part in partition_dir.split("/") if "=" in part)
    return {
        unquote(name): None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
        for name, value in pairs
    }


class Files:
    """File system operations on any path Spark can read. Not used for table data."""

    def __init__(self, spark: SparkSession):
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, including scheme and authority."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def existing(self, *paths: str) -> list[str]:
        return list(filter(self.exists, paths))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory under `parent` that is deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return temp_dir

    @contextmanager
    def short_lived_folder(self, path_prefix: str) -> Iterator[str]:
        """Create a temporary directory whose path starts with `path_prefix`, and delete it on context exit."""
        temp_dir = f"{path_prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    def glob(self, base_dir: str, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to `base_dir`."""
        fs, hadoop_path = self._locate(f"{base_dir}/{pattern}")
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_json(self, path: str) -> dict:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, path: str, document: dict) -> None:
        """Write a new JSON file via a temporary file and rename, so readers never see a partial write."""
        fs, temp_path = self._locate(
            f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
        )
        with closing(fs.create(temp_path)) as stream:
            stream.write(json.dumps(document).encode())
        if not fs.rename(temp_path, self._path(path)) and not self.exists(path):
            raise OSError(f"Couldn't write {path}.")
