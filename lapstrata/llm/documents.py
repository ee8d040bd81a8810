"""Helpers for the operators' input schema: an integer ``doc_id`` and a ``text`` column.

Both may contain nulls and duplicates. Results are joined back on the id and a hash of the text, so
different texts that share an id get separate results and duplicate rows get the same result.
Operators select their own working columns, so extra input columns never cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_id(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("bigint").alias("doc_id")


def document_key(docs: DataFrame) -> Column:
    """Build a join key that is non-null even when the id or text is null."""
    return struct(document_id(docs), xxhash64(docs["text"]).alias("text_hash")).alias(
        "doc"
    )


def sanitized_text(docs: DataFrame) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(docs["text"], lit(""))).alias("text")


def text_bytes(docs: DataFrame) -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return coalesce(docs["text"], lit("")).cast("binary").alias("text")


def drop_flagged_documents(docs: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Drop rows whose key is in the ``doc`` column of ``flagged_df``, preserving all columns."""
    return docs.join(flagged_df, document_key(docs) == flagged_df["doc"], "left_anti")
