"""Operators on texts against row-by-row computations; every text and credential here is made up."""


import numpy as np
import pyarrow as pa

from tripgraph.llm import chat, decontamination, minhash, pages, personal, quality, secrets, toxicity

WORDS = [f"word{i}" for i in range(60)]
DOCS = "doc_id long, text string, blob string, id long, w int"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], DOCS)


def test_secrets_are_found_once_per_blob_and_redacted(spark):
    key, code = "AKIA" + "Q" * 16, "0123456789abcdef"
    rows = docs(spark, [(1, f"é {key} {code}"), (2, f"é {key} {code}"), (3, None), (4, "token = short"), (None, "")])
    ledger = secrets.scan_unseen(rows, "doc_id", "text")
    assert ledger.count() == 3 * len(secrets.RULES)
    found = {r.doc_id: r for r in secrets.findings_by_path(rows, "doc_id", "text", ledger).collect()}
    assert [(s.start, s.end) for s in found[2].access] == [(2, 22)] and [s.start for s in found[1].hex] == [23]
    assert not found[3].assign and not found[4].assign
    assert secrets.scan_unseen(rows, "doc_id", "text", ledger).isEmpty()
    clean = secrets.redact(rows, "text", ledger)
    assert clean.columns == rows.columns
    assert {r.text for r in clean.collect()} == {"é [access] [hex]", None, "token = short", ""}


def test_private_keys_are_redacted_whole(spark):
    # Made-up keys: random letters between the usual first and last lines.
    rng = np.random.default_rng(3)
    lines = ["".join(rng.choice(list("ABCdef0123+/"), 64)) for _ in range(3000)]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    sealed = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    body = "\n".join([*lines[:5], "Ab3d+w=="])
    texts = {
        f"a\n{first}\n{body}\n{last}\nb": "a\n[private_key]\nb",
        f"a {first}\n{sealed}{body}\n{last} b {first}\n{body}\n{last}": "a [private_key] b [private_key]",
        f"a\n{first}\n{sealed}{body}\nClean words.": "a\n[private_key]\nClean words.",
        f"a\r\n{first}\r\n" + "\r\n".join(lines) + "\r\n\r\nThanks\r\n": "a\r\n[private_key]\r\n\r\nThanks\r\n",
        f"{first}\n" + "\n".join(lines) + f"\n{last}": "[private_key]",
        f"{first}\n{body[:90]}": "[private_key]",
        f'"k": "{first}\\n' + body.replace("\n", "\\n") + f'\\n{last}\\n", b': '"k": "[private_key]\\n", b',
        f'"k": "{first}\\n' + body.replace("\n", "\\n") + '", b': '"k": "[private_key]", b',
        f"the line {first} starts a key": "the line [private_key] starts a key",
    }
    rows = docs(spark, enumerate(texts))
    clean = secrets.redact(rows, "text", secrets.scan_unseen(rows, "doc_id", "text"))
    assert [r.text for r in clean.orderBy("doc_id").collect()] == list(texts.values())


def test_chats_survive_hostile_texts(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s> </s>", "plain", "", None, "[\\\\INST] <s>"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(2, 0, None, "hi"), (2, 0, None, "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert [t.text for t in got[1].turns] == [t or "" for t in texts] and got[1].escaped
    assert len(got[2].turns) == 2 and not got[2].escaped
    assert chat.format_conversations(turns.limit(0)).isEmpty()


def test_contamination_marks_every_word_of_a_window(spark):
    item = " ".join(WORDS[:12])
    rows = docs(spark, [(1, f"so {item.upper()}, end"), (2, " ".join(WORDS[:9])), (3, None), (4, "Ä short one")])
    items = spark.createDataFrame([(7, item), (8, "short ONE"), (9, None)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(rows, items).collect()}
    assert sorted(got[1].hits) == list(range(2, 14)) and got[1].n_words == 14 and got[1]["items"] == [7]
    assert not got[2].hits and got[3].n_words == 0 and got[4]["items"] == [8]


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = [WORDS[i] for i in rng.integers(0, 60, 200)]
    texts = [(0, None), (1, ""), (2, "two words"), (3, "TWO words")]
    for i in range(4, 60):
        copy = list(base)
        for at in rng.integers(0, 200, rng.integers(0, 14)):
            copy[at] = f"new{rng.integers(1000)}"
        texts.append((i, " ".join(copy)))
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_pair_leaves_its_first_shared_bucket_whatever_its_sketches_say():
    # Made-up buckets: all bytes of the sketches agree, but only bands 3 and 5 are shared.
    mine = np.arange(minhash.BANDS)
    theirs = np.where(np.isin(mine, [3, 5]), mine, -1 - mine)
    sketch = bytes(minhash.SKETCH)
    found = []
    for band in (3, 5):
        columns = {"id": [1, 2], "band": [band] * 2, "c": [1, 2], "n": [9, 9], "sketch": [sketch] * 2}
        table = pa.table({**columns, "bands": [mine.tobytes(), theirs.tobytes()]})
        found.append(minhash._promising(80)(table).to_pylist())
    assert found == [[{"a": 1, "b": 2}], []]


def test_personal_data_spans(spark):
    text = "é mail a.b@example.com ip 10.0.0.255 and 10.0.0.256 card 4111 1111 1111 1111 tel +44 20 7946 0958"
    row = personal.find_personal_data(docs(spark, [(1, text)])).first()
    cut = {k: [text[s.start : s.end] for s in row[k]] for k in personal.KINDS}
    assert cut == {
        "email": ["a.b@example.com"],
        "ip": ["10.0.0.255"],
        "card": ["4111 1111 1111 1111"],
        "phone": ["+44 20 7946 0958"],
    }
    assert personal.find_personal_data(docs(spark, [(1, None)])).first().learnt == []


def test_unseen_identifiers_are_found_by_learnt_words(spark):
    texts = [f"Please write to user{i}@example.com soon, or order {10**7 + i} today." for i in range(60)]
    long = "A-" + "7" * 60
    texts += ["You may write to 12345678 now.", f"Just WRITE, to {long}", "They order 87654321 today.", "write to nobody"]
    found = personal.find_personal_data(docs(spark, enumerate(texts))).where("size(learnt) > 0").collect()
    cut = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.learnt] for r in found}
    assert cut == {60: ["12345678"], 61: [long]}


def test_held_out_accuracy(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for module, label, least in ((quality, "quality", 0.95), (toxicity, "toxic", 0.85)):
        scores = module.score(table, module.train(table, labels)).select("doc_id", "score")
        rows = scores.join(labels, "doc_id").where(secrets.F.crc32(scores["doc_id"].cast("string").cast("binary")) % 5 == 0)
        right = [(r.score >= 0.5) == (r[label] == 1) for r in rows.collect()]
        assert np.mean(right) >= least, label


def test_blocks_outside_the_head_are_kept():
    def found(page):
        return [text for _, text, _ in pages.blocks(page)]

    assert found('<body><div class="article-head"><h1>A</h1></div><p id=head>B</p><header role="head">C</header>') == ["A", "B", "C"]
    for start in ("<body><p>", "<p>", "<div>", "", "<b>", "<img src=x>"):
        assert found(f"<html><head><meta a=b><title>T</title><link a=b>{start}A<p>B") == ["A", "B"], start
    assert found("<head><title>T<body>A") == ["A"]
    assert found("<html><head><title>Use of <p> tags</title></head><body>A</body></html>") == ["A"]


def test_inline_adverts_are_blocks_of_their_own():
    def found(page):
        return [(text, "ad" in path) for path, text, _ in pages.blocks(page)]

    advert = '<span class="ad">Buy <span>it</span> now</span>'
    assert found(f"<p>One {advert} two.<p>Three") == [("Buy it now", True), ("One two.", False), ("Three", False)]
    assert found('<p>One <a class="ad" href=x>Buy<p>Two') == [("Buy", True), ("One", False), ("Two", False)]
    assert found('<p>One <b id="ad">Buy') == [("Buy", True), ("One", False)]
    assert found('<p>One <b class="added">more</b>') == [("One more", False)]


def test_main_text_of_made_up_page(spark, sf0001):
    model = pages.train(spark.read.parquet(f"{sf0001}/pages.parquet"))
    page = (
        "<body><nav><ul><li>Home</ul></nav><article><h1>A &amp; B</h1><p>First  text of\nthe article.<br>More of it."
        "<p>Second paragraph <span class=ad>Buy it now</span>of the article.</article><footer>Imprint</footer>"
    )
    table = spark.createDataFrame([(1, "u", page), (2, "u", None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.main_text(table, model).collect()}
    assert got == {1: "A & B\n\nFirst text of the article. More of it.\n\nSecond paragraph of the article.", 2: ""}


def test_empty_and_odd_tables(spark, odd):
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "labels", "pages")}
    for rows in (lambda df: df, lambda df: df.limit(0)):
        texts, labels, html = (rows(tables[name]) for name in ("documents", "labels", "pages"))
        count = texts.count()
        for module in (quality, toxicity):
            scores = [r.score for r in module.score(texts, module.train(texts, labels)).collect()]
            assert len(scores) == count and all(0 <= s <= 1 for s in scores)
        assert pages.main_text(html, pages.train(html, layouts=40)).where("text IS NOT NULL").count() == html.count()
    assert minhash.near_duplicates(texts).isEmpty() and personal.find_personal_data(texts).isEmpty()
