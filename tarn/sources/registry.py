"""Registry of dataset schemas and access tags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tarn.functions.sql_text import literal, quoted
