"""Long texts cost in proportion to their length; every text is made up."""

import time

import pytest
from pyspark.sql import functions as F

from tripgraph.llm import decontamination, pages, spans


def seconds(run):
    run()
    times = []
    for _ in range(3):
        start = time.perf_counter()
        run()
        times.append(time.perf_counter() - start)
    return min(times)


def test_spans_of_many_matches(spark):
    def found(n):
        text = "é " + "ab12 " * n
        rows = spark.createDataFrame([(text,)], "text string").repartition(1)
        return text, rows.select(spans.find_spans(F.col("text"), "[0-9]+", lambda m: F.lit(True), 3).alias("s"))

    for n in (1, 127, 128, 129, 300):
        text, rows = found(n)
        got = rows.first().s
        assert [(s.start, s.end, s.match, s.before) for s in got] == [
            (4 + 5 * i, 6 + 5 * i, "12", " ab") for i in range(n)
        ]
    short, long = (found(n)[1].select(F.size("s")) for n in (4_000, 40_000))
    assert seconds(long.collect) < 20 * seconds(short.collect)


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<! ", "<p title='", '<p "', "<!-- ", "<svg>"])
def test_pages_of_unclosed_tags(piece):
    assert seconds(lambda: pages.blocks(piece * 50_000)) < 20 * max(seconds(lambda: pages.blocks(piece * 5_000)), 0.002)


def test_shuffled_windows_equal_broadcast_ones(spark, monkeypatch):
    words = [f"w{i % 97}" for i in range(3_000)]
    items = [(1, " ".join(words[40:60])), (2, " ".join(words[:5])), (3, " ".join(words[-10:])), (4, "w1 w1 w1"), (5, None)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[45:58])), (2, "w96"), (3, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found():
        rows = decontamination.contamination(docs, benchmark).collect()
        return sorted((r.doc_id, r.n_words, sorted(r.hits), sorted(r["items"])) for r in rows)

    expected = found()
    assert expected[0][3] == [1, 2, 3]
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", 0)
    assert found() == expected
