"""Fill-in-the-middle texts against a plain computation on characters; every text is made up."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripgraph.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["", None, " ", "one", "é ñ\t日本語  text 😀 end\n", "a <M> mark", "\n\n a b", "x" * 70_000 + " é", "\x85  no space"]


def expected(doc_id, text, by):
    text = text or ""
    units = UNIT.findall(text) if by == "word" else list(text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or doc_id is None or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("by", ["word", "character"])
def test_outputs_equal_a_plain_computation_and_restore_the_text(spark, by):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", "y") for i in range(200)] + [(4, TEXTS[4], "x", "y"), (None, "no id", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, output string")
    got = infilling.fill_in_middle(docs, by=by).withColumn("back", infilling.restored(F.col("output"), F.col("form")))
    found = [tuple(r) for r in got.collect()]
    assert sorted(found, key=str) == sorted([(i, *expected(i, t, by), t or "") for i, t, _, _ in rows], key=str)
    assert {r[2] for r in found} == {"plain", "spm", "psm"}
    assert infilling.fill_in_middle(docs.limit(0)).isEmpty()


def test_places_of_wide_characters():
    text = "aé日😀b😀é"
    wide = infilling.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    for char in range(len(text) + 1):
        byte = len(text[:char].encode())
        assert (wide.to_char(byte), wide.to_byte(char)) == (char, byte)
