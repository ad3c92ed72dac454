"""Split CSV files into records.

Spark's CSV reader supports only one line separator per scan and silently repairs malformed quoting. This module
accepts mixed LF and CRLF, preserves line breaks inside quoted fields, and emits any line that isn't part of a
well-formed record on its own.

Spark's text scan splits a file across tasks. If no line has an unclosed quote, each line is a record. Other files
are read in chunks aligned to record boundaries: the interior of each split is processed in place, and only the few
lines around a record that spans two splits are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.csv_text import FIELD, RECORD, is_csv_record
from tarn.operators.columns import rebind_to_session, union_by_name
from tarn.operators.lookup import join_lookup
from tarn.operators.sizes import fits_broadcast
from tarn.session import clone_session
from tarn.storage.files import listing_options
from tarn.storage.work import materialize_with_metrics

FILES_PER_TASK = 8

# Parsed rows use several times the memory of the raw text, and a partitioned write sorts all rows in a task.
MAX_SPLIT_BYTES = 32 << 20

# Estimated file open cost. Spark's 4 MiB default would create a task, and downstream files, for every few small files.
OPENING_BYTES = 32 << 10

SPLIT_KEY = ("file_path", "file_block_start")
_PIECE_KEY = ("file_path", "modified_at", "piece")

# Quoted line breaks can only be identified by reading from the start of the file. An open cost larger than any
# file prevents Spark from splitting files.
_OPEN_COST_BYTES = 1 << 37
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ROW_INDEX_MASK = (1 << 33) - 1

# These windows contain one row per file split.
_FILE_WINDOW = "PARTITION BY file_path"
_ORDERED_FILE_WINDOW = f"{_FILE_WINDOW} ORDER BY file_block_start"

# Arrow's regex engine runs in linear time without possessive quantifiers.
_RECORD = RECORD.replace("*+", "*")
_ONE_LINE_RECORD = _RECORD.replace(r"\z", r"\r?\z")
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_LEAVES_QUOTE_OPEN = re.compile(rf'(?:{FIELD},)*+"{_QUOTED_TEXT}')
_CLOSES_QUOTE = re.compile(rf'{_QUOTED_TEXT}"(?:,{FIELD})*+\r?')


class TextFile(NamedTuple):
    """A file or file chunk, with a single-pass iterator over batches of its lines (line feeds removed)."""

    path: str
    modified_at: pa.Scalar
    lines: Iterator[pa.Array]


class CsvScan(NamedTuple):
    """Scanned CSV files, grouped by whether their lines can be parsed independently.

    `splits` lists the splits of files with one record per line. Joining `lines` to it on `SPLIT_KEY` gives those
    files' records, each with its `text` and row index (`place`). Each split has its file's decoded `path`,
    `modified_at` and `first_text` (the first non-empty line), `first_text_place` if it contains that line, and
    `shift`, the offset from row index to record number.

    `pieces` holds the lines of all other files, for use with `iter_files`, or None if there are no such files.
    """

    lines: DataFrame
    splits: DataFrame
    pieces: DataFrame | None


def scan_csv(
    spark: SparkSession,
    paths: Sequence[str],
    since: datetime | None = None,
    glob_filter: str = "*",
    headed: bool = False,
) -> CsvScan:
    """Scan the files in or under `paths` that match `glob_filter`, counting lines and detecting unclosed quotes.

    If `headed` is true, each chunk starts with the header so it can be parsed as a standalone file. A file
    without a well-formed header line is read as a single chunk.
    """
    lines = _scan_text(
        _create_scan_session(spark), paths, since, glob_filter
    ).selectExpr(
        *(f"_metadata.{name}" for name in SPLIT_KEY),
        "_metadata.file_modification_time AS modified_at",
        f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS place",
        "spark_partition_id() AS task",
        "make_valid_utf8(value) AS line",
    )
    text_expr = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS text"
    lines = rebind_to_session(spark, lines).selectExpr("*", text_expr)
    metrics = [
        F.count_if(name).alias(name) for name in ("has_breaks", "is_whole", "ends_open")
    ]
    metrics.append(F.expr("max(task) + 1 AS tasks"))
    splits, counts = materialize_with_metrics(
        _summarize_splits(lines, headed), "csv-splits", *metrics
    )
    lines = lines.drop("modified_at", "task")
    chunks = []
    if counts["has_breaks"] > counts["is_whole"]:
        interior_df, boundary_df = _split_at_record_boundaries(
            lines, splits.filter("has_breaks AND NOT is_whole"), counts["tasks"]
        )
        chunks += [interior_df, boundary_df] if counts["ends_open"] else [interior_df]
    if counts["is_whole"]:
        # Filtering on the path prunes the other files without opening them.
        unsplittable_paths = [
            row[0]
            for row in splits.filter("is_whole")
            .select("file_path")
            .distinct()
            .collect()
        ]
        chunks.append(
            read_lines(spark, paths, since, glob_filter, files_per_task=1).filter(
                F.col("file_path").isin(unsplittable_paths)
            )
        )
    lines = lines if counts["has_breaks"] < counts["rows"] else lines.limit(0)
    return CsvScan(
        lines.drop("line"),
        splits.filter("NOT has_breaks"),
        union_by_name(chunks) if chunks else None,
    )


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    since: datetime | None = None,
    glob_filter: str = "*",
    files_per_task: int = FILES_PER_TASK,
) -> DataFrame:
    """Read lines from matching files in or under `paths`, for `iter_files`. Each file is read in order by one task."""
    session = clone_session(
        spark,
        {
            _OPEN_COST_CONF: _OPEN_COST_BYTES,
            _MAX_PARTITION_BYTES_CONF: files_per_task * _OPEN_COST_BYTES,
        },
    )
    lines = _scan_text(session, paths, since, glob_filter).selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS modified_at",
        "0L AS piece",
        "make_valid_utf8(value) AS line",
    )
    return rebind_to_session(spark, lines)


def iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[TextFile]:
    """Yield a `TextFile` for each file or chunk in one partition of `read_lines` or `CsvScan.pieces`."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = np.union1d(
                *(
                    pc.run_end_encode(batch[name]).run_ends
                    for name in ("file_path", "piece")
                )
            ).tolist()
            yield from (
                batch[start:end] for start, end in zip([0, *run_ends], run_ends)
            )

    for (path, modified_at, _), group in groupby(
        iter_slices(), lambda part: [part[name][0] for name in _PIECE_KEY]
    ):
        yield TextFile(
            unquote(path.as_py()), modified_at, (part["line"] for part in group)
        )


def split_records(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Assemble lines into records, joining multiline fields. Only an incomplete record is buffered across batches."""
    pending_lines: list[str] = []
    for lines in batches:
        is_record = pc.match_substring_regex(lines, _ONE_LINE_RECORD).to_numpy(
            zero_copy_only=False
        )
        parts, index = [], 0
        for unmatched_index in [*np.flatnonzero(~is_record).tolist(), len(lines)]:
            records = []
            while index < len(lines) and index <= unmatched_index:
                if not pending_lines and index < unmatched_index:
                    parts += [
                        pa.array(records, lines.type),
                        lines[index:unmatched_index],
                    ]
                    records, index = [], unmatched_index
                else:
                    records += _consume_line(pending_lines, lines[index].as_py())
                    index += 1
            parts.append(pa.array(records, lines.type))
        yield _strip_carriage_return(pa.concat_arrays(parts))
    if pending_lines:
        yield _strip_carriage_return(pa.array(pending_lines))


def is_well_formed(records: pa.Array) -> pa.Array:
    """Return a boolean mask of records with no stray or unclosed quotes and no unquoted line breaks."""
    return pc.match_substring_regex(records, _RECORD)


def _create_scan_session(spark: SparkSession) -> SparkSession:
    """Create a session that produces the same splits on every scan, even if executors are added or removed."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    cores = spark.sparkContext.defaultParallelism
    settings = {
        _MIN_PARTITIONS_CONF: spark.conf.get(_MIN_PARTITIONS_CONF, str(cores)),
        _MAX_PARTITION_BYTES_CONF: min(
            sql_conf.filesMaxPartitionBytes(), MAX_SPLIT_BYTES
        ),
        _OPEN_COST_CONF: min(sql_conf.filesOpenCostInBytes(), OPENING_BYTES),
        # By default, Spark launches one listing task per directory.
        _LISTING_PARALLELISM_CONF: spark.conf.get(
            _LISTING_PARALLELISM_CONF, str(cores)
        ),
    }
    return clone_session(spark, settings)


def _scan_text(
    spark: SparkSession, paths: Sequence[str], since: datetime | None, glob_filter: str
) -> DataFrame:
    return spark.read.options(**listing_options(since)).text(
        list(paths), lineSep="\n", pathGlobFilter=glob_filter
    )


def _summarize_splits(lines: DataFrame, headed: bool) -> DataFrame:
    """Return one summary row per file split, as described in `CsvScan`.

    `has_breaks` flags the splits of files in which a line has an unclosed quote. `is_whole` flags those whose file
    also spans multiple splits but can't be chunked.
    """
    odd_quotes = (
        """(octet_length(line) - octet_length(replace(line, '"', ''))) % 2 = 1"""
    )
    opens_quote = rf"odd_quotes AND line RLIKE r'\A{_LEAVES_QUOTE_OPEN.pattern}\z'"
    closes_quote = rf"odd_quotes AND line RLIKE r'\A{_CLOSES_QUOTE.pattern}\z'"
    continues_quote = rf"""NOT contains(line, '"') OR ('"' || line) RLIKE r'\A{_LEAVES_QUOTE_OPEN.pattern}\z'"""
    # `cut` is a safe record boundary: a row index where a record starts regardless of the preceding lines.
    boundary_expr = f"CASE WHEN {continues_quote} THEN NULL WHEN NOT ({closes_quote}) THEN place WHEN NOT opens THEN place + 1 END"
    flagged_df = lines.selectExpr(
        "*",
        f"{odd_quotes} AS odd_quotes",
        f"{opens_quote} AS opens",
        f"{boundary_expr} AS cut",
    )
    splits = flagged_df.groupBy(*SPLIT_KEY, "modified_at").agg(
        F.expr("count(*) AS size"),
        F.expr("min(place) AS start"),
        F.expr("min(IF(text != '', place, NULL)) AS text_place"),
        F.expr("min_by(text, IF(text != '', place, NULL)) AS text"),
        F.expr("min(task) AS task"),
        F.expr("min(cut) AS first_cut"),
        F.expr("max(cut) AS last_cut"),
        # Including collect_list makes Spark use hash aggregation instead of sorting the lines.
        F.expr("collect_list(IF(opens, place, NULL)) AS openings"),
    )
    nonempty_split_start = "IF(text_place IS NULL, NULL, file_block_start)"
    is_splittable = is_csv_record("first_text") if headed else "FALSE"
    splits = splits.selectExpr(
        "* EXCEPT (openings)",
        "size(openings) > 0 AS has_openings",
        "size(filter(openings, place -> place >= coalesce(last_cut, start))) AS turns",
    ).selectExpr(
        "* EXCEPT (text)",
        "url_decode(replace(file_path, '+', '%2B')) AS path",
        f"sum(size) OVER ({_ORDERED_FILE_WINDOW}) - size - start + 1 AS shift",
        f"min_by(text, {nonempty_split_start}) OVER ({_FILE_WINDOW}) AS first_text",
        f"min({nonempty_split_start}) OVER ({_FILE_WINDOW}) AS first_text_split",
        f"max(has_openings) OVER ({_FILE_WINDOW}) AS has_breaks",
        f"max(file_block_start) OVER ({_FILE_WINDOW}) AS last_split",
    )
    return _with_record_boundaries(splits).selectExpr(
        "*",
        "IF(file_block_start = first_text_split, text_place, NULL) AS first_text_place",
        f"has_breaks AND last_split > 0 AND NOT {is_splittable} AS is_whole",
    )


def _with_record_boundaries(splits: DataFrame) -> DataFrame:
    """Add `inside_from` and `inside_to`, the row index range in which a split contains only complete records.

    Lines after that range start a boundary chunk, identified by the split's offset. Lines before it belong to the
    previous boundary chunk, `seam_before`.
    """
    # After the last safe boundary, each line that could open a quote toggles the quote state.
    since_boundary_window = f"OVER ({_FILE_WINDOW}, cuts ORDER BY file_block_start)"
    boundary_chunk_id = "IF(starts_open AND last_cut IS NULL, NULL, file_block_start)"
    return (
        splits.selectExpr("*", f"count(last_cut) OVER ({_ORDERED_FILE_WINDOW}) AS cuts")
        .selectExpr(
            "*",
            f"sum(turns) {since_boundary_window} % 2 = 1 AND file_block_start < last_split AS ends_open",
        )
        .selectExpr(
            "*",
            f"lag(ends_open, 1, FALSE) OVER ({_ORDERED_FILE_WINDOW}) AS starts_open",
        )
        .selectExpr(
            "*",
            f"lag({boundary_chunk_id}) IGNORE NULLS OVER ({_ORDERED_FILE_WINDOW}) AS seam_before",
        )
        .selectExpr(
            "*",
            "IF(starts_open, coalesce(first_cut, start + size), start) AS inside_from",
        )
        .selectExpr(
            "*",
            "IF(ends_open, coalesce(last_cut, inside_from), start + size) AS inside_to",
        )
    )


def _split_at_record_boundaries(
    lines: DataFrame, splits: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of `splits` as interior chunks (within a split) and boundary chunks (spanning splits)."""
    bounds_df = splits.withColumn(
        "first_text", F.expr("IF(last_split > 0, first_text, NULL)")
    )
    joined_df = join_lookup(lines, bounds_df, SPLIT_KEY, "inner").selectExpr(
        "*",
        "place >= inside_from AND place < inside_to AS is_inside",
        "IF(place < inside_from, seam_before, file_block_start) AS piece",
    )
    after_header = "file_block_start > first_text_split OR place > first_text_place"
    needs_header = f"place IN (inside_from, inside_to) AND ({after_header})"
    columns = (
        *_PIECE_KEY,
        f"explode(IF({needs_header}, array(first_text, line), array(line))) AS line",
    )
    boundary_df = (
        joined_df.filter("NOT is_inside")
        .repartition(*_PIECE_KEY)
        .sortWithinPartitions(*SPLIT_KEY, "place")
    )
    interior_df = joined_df.filter("is_inside")
    if not fits_broadcast(bounds_df):
        # Only a broadcast join preserves the partitioning and order of the lines.
        interior_df = interior_df.repartitionById(
            num_partitions, "task"
        ).sortWithinPartitions("place")
    return interior_df.selectExpr(*columns), boundary_df.selectExpr(*columns)


def _consume_line(pending_lines: list[str], line: str) -> list[str]:
    """Return the records `line` completes. If it can't continue the pending record, emit those lines separately."""
    if pending_lines and _LEAVES_QUOTE_OPEN.fullmatch(f'"{line}'):
        pending_lines.append(line)
        return []
    flushed_lines = pending_lines.copy()
    pending_lines.clear()
    if flushed_lines and _CLOSES_QUOTE.fullmatch(line):
        return ["\n".join([*flushed_lines, line])]
    (pending_lines if _LEAVES_QUOTE_OPEN.fullmatch(line) else flushed_lines).append(
        line
    )
    return flushed_lines


def _strip_carriage_return(records: pa.Array) -> pa.Array:
    ends_with_cr = pc.ends_with(records, "\r")
    return (
        pc.if_else(ends_with_cr, pc.utf8_slice_codeunits(records, 0, -1), records)
        if ends_with_cr.true_count
        else records
    )
