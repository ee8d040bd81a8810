"""Line-level deduplication: keep boilerplate lines shared by many documents in only one of them.

Uses only built-in Spark SQL functions. Lines are shuffled as hashes, and the full texts are
shuffled only once, to join them with the line positions to drop.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from lapstrata.llm.documents import document_id, document_key
from lapstrata.llm.hashing import WHITE_SPACE
from lapstrata.llm.tasks import workspace
from lapstrata.operators.joins import lookup_join


def find_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``dropped`` positions and remaining ``text`` for each row.

    Texts are split on line feeds. Each line is normalized by trimming ASCII whitespace and
    lowercasing A-Z. A normalized line of at least ``min_chars`` code points that occurs in at least
    ``min_documents`` documents is dropped from all of them but the one with the largest ``doc_id``.

    A null or empty text counts as one empty line and is left unchanged. Rows that share an id count
    as one document but are each reported, and a null id sorts lowest. Runtime is linear in the
    text length. Other columns are ignored.
    """
    cleaned = _strip_repeated_lines(
        docs.select(document_id(docs), "text"), min_documents, min_chars
    )
    return cleaned.select("row.doc_id", "n_lines", "dropped", "text")


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_chars: int = 20,
    keep_blank: bool = True,
) -> DataFrame:
    """Remove the lines identified by ``find_repeated_lines``, preserving all other columns.

    If ``keep_blank`` is false, also drop rows whose resulting text is null or only whitespace.
    """
    cleaned = _strip_repeated_lines(docs, min_documents, min_chars)
    if not keep_blank:
        cleaned = cleaned.filter(btrim("text", lit(WHITE_SPACE.decode())) != "")
    return cleaned.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )


def _strip_repeated_lines(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    positions_to_drop = _dropped_positions(docs, min_documents, min_chars)
    rows = docs.select(struct("*").alias("row"), document_key(docs))
    dropped = sort_array(coalesce("dropped", array())).alias("dropped")
    # Wrap the split in a generator, or Spark could re-evaluate it for every line lookup.
    lines_generator = inline(
        array(struct(_split_lines(col("row.text")).alias("lines"), dropped))
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_positions, lambda position: col("lines")[position]), "\n"
    )
    joined = lookup_join(rows, positions_to_drop, ["doc"], "left").select(
        "row", lines_generator
    )
    return joined.select(
        "row",
        size("lines").cast("bigint").alias("n_lines"),
        "dropped",
        when(size("dropped") > 0, cleaned_text)
        .otherwise(col("row.text"))
        .alias("text"),
    )


def _dropped_positions(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return the line positions to drop for each affected ``doc``."""
    texts = docs.select(document_key(docs), "text")
    lines = texts.select(
        "doc", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(WHITE_SPACE.decode()))
    hashed_lines = lines.filter(length(trimmed_line) >= min_chars).select(
        "doc", "position", unhex(md5(_ascii_lower(trimmed_line))).alias("line_hash")
    )
    with workspace(docs.sparkSession, "lines") as checkpoints:
        hashed_lines = checkpoints.keep(hashed_lines)
        repeated_hashes = (
            hashed_lines.select("line_hash", "doc.doc_id")
            .distinct()
            .groupBy("line_hash")
            .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .filter(col("documents") >= min_documents)
        )
        duplicates = lookup_join(hashed_lines, repeated_hashes, ["line_hash"]).filter(
            "NOT doc.doc_id <=> keeper"
        )
        return checkpoints.result(
            duplicates.groupBy("doc").agg(collect_set("position").alias("dropped"))
        )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. For pure ASCII text, ``lower`` is equivalent and much faster."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)
