"""Fill-in-the-middle training texts, cut by bytes and counted in characters.

A text is cut in three and put together again with its middle last, so that a
model learns to fill gaps. Cuts are made in the UTF-8 bytes. Only characters of
more than one byte make characters and bytes differ, so an index of just these
converts places; everything between them is plain arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.hashing import NOT_SPACE, texts, word_bounds

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]


class WideCharacters:
    """The characters of a UTF-8 text that take more than one byte: where they start, and bytes beyond the first."""

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte]
        excess = np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))
        #: Excess bytes of the first n of them.
        self.excess = np.concatenate([[0], excess])
        self.char = self.byte - self.excess[:-1]

    def to_char(self, byte: int) -> int:
        """The number of characters before a byte that starts one."""
        return int(byte - self.excess[np.searchsorted(self.byte, byte)])

    def to_byte(self, char: int) -> int:
        """The byte at which a character starts."""
        return int(char + self.excess[np.searchsorted(self.char, char)])


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Past-the-end bytes of the units of a text: words with the white space before them, and white space at the end."""
    ends = word_bounds(data, NOT_SPACE)[1]
    return np.append(ends, len(data)) if len(data) > (ends[-1] if len(ends) else 0) else ends


def _draws(seed: int, doc_id: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def _cut(data: np.ndarray, doc_id: int | None, seed: int, rate: int, spm: int, by: str) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    wide = WideCharacters(data)
    ends = unit_ends(data) if by == "word" else None
    n = wide.to_char(len(data)) if ends is None else len(ends)
    whole = data.tobytes()
    if not whole or doc_id is None or any(mark in whole for mark in MARKS):
        return n, "plain", None, None, whole
    first, second, formed, order = _draws(seed, doc_id)
    if formed % 100 >= rate:
        return n, "plain", None, None, whole
    low, high = sorted((first % (n + 1), second % (n + 1)))
    if ends is None:
        low, high = wide.to_byte(low), wide.to_byte(high)
    else:
        low, high = (int(ends[i - 1]) if i else 0 for i in (low, high))
    prefix, middle, suffix = whole[:low], whole[low:high], whole[high:]
    before = wide.to_char(low)
    chars = before, wide.to_char(high) - before
    p, s, m = MARKS
    if order % 100 < spm:
        return n, "spm", *chars, b"".join((s, suffix, p, prefix, m, middle))
    return n, "psm", *chars, b"".join((p, prefix, s, suffix, m, middle))


def _transformed(seed: int, rate: int, spm: int, by: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _cut(data, doc_id, seed, rate, spm, by)
                for data, doc_id in zip(texts(batch.column(1)), batch.column(0).to_pylist())
            ]
            n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(form, pa.string()),
                    pa.array(prefix, pa.int64()),
                    pa.array(middle, pa.int64()),
                    pa.array(output, pa.binary()).view(pa.string()),
                ],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return run


def fill_in_middle(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 42,
    rate: int = 50,
    spm: int = 80,
    by: str = "word",
) -> DataFrame:
    """(``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``), one row per document.

    Of the documents, ``rate`` percent are cut at two places drawn from the seed
    and their id, so that a rerun or retried task cuts alike. Cuts fall between
    words (``by="word"``; the white space before a word belongs to it) or between
    any characters (``by="character"``); ``n`` counts these units. ``form`` is

    * ``psm``: prefix, suffix, middle, each after its mark;
    * ``spm``: suffix, prefix, middle, for ``spm`` percent of the cut documents;
    * ``plain``: the text as it is, without lengths of its parts.

    Texts that hold a mark themselves, empty texts and rows without an id stay
    plain. Null text is empty. Repeated rows are cut alike, rows sharing an id
    draw the same numbers. Ids are integers; other columns are ignored.
    """
    if by not in ("word", "character"):
        raise ValueError(f"unknown unit {by!r}; use 'word' or 'character'")
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    schema = "id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(_transformed(seed, rate, spm, by), schema).withColumnRenamed("id", doc_id)


def restored(output: Column, form: Column) -> Column:
    """The exact text that an output of :func:`fill_in_middle` was made from."""
    last = F.substring_index(output, MIDDLE, -1)
    cut = F.substring_index(output, MIDDLE, 1)
    psm = F.concat(F.substring_index(F.substring_index(cut, SUFFIX, 1), PREFIX, -1), last, F.substring_index(cut, SUFFIX, -1))
    spm = F.concat(F.substring_index(cut, PREFIX, -1), last, F.substring_index(F.substring_index(cut, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
