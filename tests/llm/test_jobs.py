"""Named jobs against plain Python versions, row by row, over whole tables."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tripgraph.llm import jobs

SECRETS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 16),
}


def passes_luhn(number):
    digits = [int(c) for c in re.sub("[^0-9]", "", number)][::-1]
    return 14 <= len(digits) <= 19 and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 0, lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 0, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", 0, lambda m: passes_luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", 0, lambda m: 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts(spark, folder, table="documents", key="doc_id"):
    return [(r[0], r[1]) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]


@pytest.mark.parametrize("job, kinds", [(jobs.secret_scan, SECRETS), (jobs.personal_data, PERSONAL)])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_spans_equal_a_plain_scan(spark, request, folder, job, kinds):
    folder = request.getfixturevalue(folder)
    expected = []
    for doc, text in texts(spark, folder):
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, flags, keep)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "", flags)
            if keep(m)
        ]
        counts = [sum(rank == r for _, r, _ in spans) for rank in range(len(kinds))]
        expected.append((doc, *counts, sha(",".join(s for *_, s in sorted(spans)))))
    rows = job(spark, folder).select("doc_id", *[f"n_{k}" for k in kinds], "base_sha256").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_contamination_equals_a_plain_search(spark, request, folder):
    folder = request.getfixturevalue(folder)

    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = {}
    for item, text in texts(spark, folder, "benchmark", "item_id"):
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    expected = []
    for doc, text in texts(spark, folder):
        w, hit, items = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected.append((doc, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    got = [tuple(r) for r in jobs.benchmark_contamination(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_chats_are_read_back_whole(spark, sf0001):
    turns = spark.read.parquet(f"{sf0001}/conversations.parquet")
    chats = {}
    for row in turns.orderBy("conv_id", "turn").collect():
        chats.setdefault(row.conv_id, []).append((row.role, row.text or ""))
    expected = {}
    for conv, said in chats.items():
        loss = "".join(text for role, text in said if role == "assistant")
        digest = sha("".join(f"{role}\n{text}\n" for role, text in said))
        expected[conv] = (len(said), digest, len(loss), sha(loss))
    got = jobs.formatted_chats(turns).where(F.col("formatted_chars") > 0).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == expected
