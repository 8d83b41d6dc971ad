"""Deduplicate spans of lines across a corpus, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.llm.rows import ROW, struct_to_row, row_to_struct
from lagcast.llm.spans import evaluate_once
from lagcast.session import materialize

_WHITESPACE = " \t\r\x0b\x0c"


def dedup_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove every sequence of ``window`` consecutive lines that occurred earlier in the corpus.

    Lines are split on line feeds and trimmed, and windows are compared by a 128-bit hash. The first occurrence, ordered
    by ``doc_id`` and line number, is kept except where it overlaps a duplicate window. Duplicates within a document
    are also removed. Windows are computed on the original text, and overlapping duplicates merge into one removed span.

    Returns every input row with its columns, the remaining ``text``, ``n_lines``, ``n_removed`` (lines removed) and
    ``n_spans`` (spans removed); these overwrite input columns with the same names. A null text stays null and has no
    lines. Texts shorter than a window and all-blank windows are left unchanged. Rows with the same id and text are
    treated as one document and get the same result; rows that share only an id are ordered by text hash. Null ids
    sort last. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    document_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("version"),
    )
    windows = materialize(
        documents.select(
            document_key.alias("document"),
            F.posexplode(_window_hashes(window)).alias("line", "hash"),
        ).filter(F.col("hash").isNotNull())
    )
    position = F.struct("document", "line")
    # Materialize so that both sides of the join below are plain shuffles and Spark can split skewed window hashes.
    repeated_hashes = materialize(
        windows.groupBy("hash")
        .agg(F.min(position).alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    duplicate_windows = windows.join(repeated_hashes, "hash").filter(
        position != F.col("first")
    )
    covered_lines = F.flatten(
        F.transform(
            F.sort_array(F.collect_set("line")),
            lambda start: F.sequence(start, start + window - 1),
        )
    )
    removals = materialize(
        duplicate_windows.groupBy("document").agg(
            F.array_distinct(covered_lines).alias("removed")
        )
    )

    text = F.col(ROW)["text"]
    lines = F.col("lines")
    removed = F.col("removed")
    with_removals = (
        documents.select(row_to_struct(), document_key.alias("document"))
        .join(removals, "document", "left")
        .select(
            ROW,
            F.split(text, "\n").alias("lines"),
            F.coalesce(removed, F.array()).alias("removed"),
        )
    )
    remaining_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed),
        lambda line_index: lines[line_index],
    )
    span_starts = F.filter(
        removed, lambda line_index, i: ~F.get(removed, i - 1).eqNullSafe(line_index - 1)
    )
    return struct_to_row(
        with_removals,
        text=F.when(F.size(removed) > 0, F.array_join(remaining_lines, "\n")).otherwise(
            text
        ),
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        n_removed=F.size(removed).cast("long"),
        n_spans=F.size(span_starts).cast("long"),
    )


def _window_hashes(window: int) -> Column:
    """Return the hash of the window starting at each line, or null if the window is blank or incomplete."""

    def hash_window(lines: Column) -> Column:
        is_valid = (F.size(lines) == window) & F.exists(lines, lambda line: line != "")
        return F.when(
            is_valid,
            F.struct(
                F.xxhash64(lines).alias("high"),
                F.xxhash64(F.lit(1), lines).alias("low"),
            ),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    return evaluate_once(
        trimmed,
        lambda lines: F.transform(
            lines,
            lambda _, i: evaluate_once(F.slice(lines, i + 1, window), hash_window),
        ),
    )
