"""Synthetic edge-case inputs for testing the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    " it's three words,\n\nthen some more... And ÉTÉ, Größe; µ! ",
    "tied text of five words",
    "tied text of five words",
    "12 345 !?",
    "no\u00a0break\u2003em\x1cfs\x85nel \x00 nul",
    "e\u0301 \u0301x ﬁ İ ΟΔΟΣ 漢字かな \U0001f33f\U0001f33f",
    "<s> </s> <unk> <|endoftext|> x<|startoftext|>y ▁mark▁▁ <0x0A>",
    "\n lead" + " " * 40 + "gap \n",
    "x" * 30_000,
    " ".join(f"w{number % 997}" for number in range(70_000)),
]

# Column names that could collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "block copies cutoff document draw fingerprint host id label length offset order piece place query_id rank row "
    "rule score sequence_id shard size stays vector weight a.b"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source[, lang]]) tuples and add the conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        make_df(
            spark, "doc_id long, text string, source string, lang string", padded_rows
        )
    )


def make_embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )
