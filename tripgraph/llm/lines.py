"""Quality rules for texts, and lines that many documents of a host share.

Menus, notices and licence lines stand in document after document of one host.
Every line is hashed in a normalised form and counted once per document. Lines
above the limit are removed, and documents that consist of little else are
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.components import stored
from tripgraph.llm.hashing import NOT_SPACE, mixed, run_hasher, sequence_hasher, texts, word_bounds

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 3

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: np.ndarray) -> tuple[int, int]:
    """How many words lie in windows of three that occur twice or more, and the lowest hash of any window."""
    size = min(WINDOW, len(words))
    if not size:
        return 0, 0
    bounds = np.arange(len(words) - size + 1)
    windows = sequence_hasher(words)(bounds, bounds + size)
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i : i + len(windows)] |= count[place] > 1
    return int(covered.sum()), int(windows.min().view(np.int64))


def measure(data: np.ndarray) -> tuple[list[int], int, np.ndarray, np.ndarray, np.ndarray]:
    """Of one text: its measures and the lowest hash of its word windows; of each line with a word: number, hash, words."""
    start, end = word_bounds(data, NOT_SPACE)
    word_bytes = NOT_SPACE[data]
    repeated, lowest = repeated_words(run_hasher(data, exact=True)(start, end))
    breaks = np.flatnonzero(data == 10)
    # Words never cross line breaks, so each line holds the words between two places.
    first = np.concatenate([[0], np.searchsorted(start, breaks), [len(start)]])
    filled = np.flatnonzero(np.diff(first))
    line_start, line_end = np.concatenate([[0], breaks + 1]), np.append(breaks, len(data))
    exact = run_hasher(data, exact=True)(line_start[filled], line_end[filled])
    # Normalised: words in lower case, with one blank between them.
    lines = sequence_hasher(run_hasher(data)(start, end))(first[filled], first[filled + 1])
    counts = [
        len(start),
        int(np.count_nonzero(word_bytes & ((data & 0xC0) != 0x80))),
        int(np.count_nonzero(SYMBOL[data])),
        len(exact) - len(np.unique(exact)),
        repeated,
    ]
    return counts, lowest, filled, lines.view(np.int64), np.diff(first)[filled]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*parts, parts[0][:0]]), kind))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        counts, lowest, numbers, lines, words = zip(*map(measure, texts(batch.column(2))))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(1),
                *[pa.array(column, pa.int64()) for column in zip(*counts)],
                pa.array(lowest, pa.int64()),
                _lists(numbers, pa.int32()),
                _lists(lines, pa.int64()),
                _lists(words, pa.int32()),
            ],
            ["id", "host", *[field.split()[0] for field in MEASURES.split(", ")], "content", "numbers", "lines", "words"],
        )


def shared_lines(lines: DataFrame, limit: int) -> DataFrame:
    """The ``line`` values that more than ``limit`` different texts hold, given ``line, content`` once per document.

    ``content`` names a document's text, with the same name for most of its
    near copies. A line whose documents are mostly copies of few texts belongs
    to these texts and is no boilerplate.
    """
    texts_of = lines.groupBy("line", "content").agg(F.count("*").alias("n"))
    counted = texts_of.groupBy("line").agg(F.count("*").alias("texts"), F.sum("n").alias("documents"))
    return counted.where((F.col("texts") > limit) & (2 * F.col("texts") > F.col("documents"))).select("line")


def judge(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    limit: int = 20,
    least_words: int = 50,
    most_repeated: int = 50,
) -> DataFrame:
    """Measures and verdict of every document, one row each.

    Returns ``doc_id``; ``n_words``; ``word_chars`` (characters in words);
    ``n_symbols``; ``n_dup_lines`` (lines equal to an earlier one);
    ``n_repeat_words`` (words in three-word windows that occur again);
    ``removed_lines``, the numbers of the lines, from 0, that over ``limit``
    documents of the same host hold, whatever their case and spacing; ``failed``
    and ``kept``.

    A document fails with fewer than ``least_words`` words or over
    ``most_repeated`` percent of repeated ones. It is also not kept if the
    removal of lines leaves it fewer than ``least_words`` words and less than
    half of what it had. Null texts have no words. Documents without a host
    count as one host. Repeated rows and rows sharing an id are judged one by
    one; other columns are ignored.
    """
    rows = documents.select(
        F.col(doc_id).alias("id"), F.col(host).cast("string").alias("host"), F.col(text).cast("string").alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, host string, {MEASURES}, content long, numbers array<int>, lines array<long>, words array<int>"
    # The row number is stored, so it stays the same however often a lost part is read again.
    measured = stored(rows.mapInArrow(_measured, schema).withColumn("row", F.monotonically_increasing_id()), "lines")
    at_host = F.xxhash64("host", "line").alias("line")
    once = measured.select("host", "content", F.explode(F.array_distinct("lines")).alias("line")).select(at_host, "content")
    shared = stored(shared_lines(once, limit), "shared-lines")
    each = measured.select("row", "host", F.inline(F.arrays_zip("numbers", "lines", "words"))).select(
        "row", F.xxhash64("host", "lines").alias("line"), "numbers", "words"
    )
    removed = each.join(shared, "line").groupBy("row").agg(
        F.sort_array(F.collect_list("numbers")).alias("removed_lines"), F.sum("words").alias("removed")
    )
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    depleted = (left < least_words) & (2 * left < F.col("n_words"))
    return measured.join(removed, "row", "left").select(
        F.col("id").alias(doc_id),
        *[field.split()[0] for field in MEASURES.split(", ")],
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        failed.alias("failed"),
        (~failed & ~depleted).alias("kept"),
    )


def without_lines(text: Column, removed_lines: Column) -> Column:
    """``text`` without the lines of these numbers."""
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(removed_lines, i))
    return F.when(F.size(removed_lines) > 0, F.array_join(kept, "\n")).otherwise(text)
