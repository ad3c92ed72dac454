"""Column expressions for parsing URLs and matching them against allow and block rules."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


class Rule(NamedTuple):
    """An 'allow' or 'block' rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`. Empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?` or `#`. Empty if there is no host."""
    return _extract_url_part(url, 2)


def extract_query_and_fragment(url: Column) -> Column:
    """Extract the query string and fragment."""
    return _extract_url_part(url, 3)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Ties go to the first rule listed."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)
