import datetime as dt
from tripgraph.sources import feed
from tripgraph.sources.feed import (
    admitted,
    folder_entries,
    list_folder,
    name_filtered,
    select_period,
    size_filtered,
    unprocessed,
)

MIB = 1048576
T0 = dt.datetime(2024, 1, 1)


def listing(spark, entries):
    return spark.createDataFrame(
        [(p, T0, n) for p, n in entries], "path string, modification_time timestamp_ntz, length bigint"
    )


def test_name_and_size_rules(spark):
    feed = listing(
        spark,
        [
            ("/l/f/a.parquet", 5000),
            ("/l/f/.b.parquet", 5000),
            ("/l/f/._c.parquet", 5000),
            ("/l/f/c.txt", 5000),
            ("/l/f/_d.parquet", 5000),
            ("/l/f/e.PARQUET", 5000),
            ("/l/f/small.parquet", 999),
            ("/l/f/edge.parquet", 1000),
            ("/l/f/sub/x.parquet", 5000),
        ],
    )
    names = {r[0] for r in name_filtered(feed).collect()}
    assert names == {"/l/f/a.parquet", "/l/f/_d.parquet", "/l/f/small.parquet", "/l/f/edge.parquet", "/l/f/sub/x.parquet"}
    sizes = {r[0] for r in size_filtered(feed).collect()}
    assert "/l/f/small.parquet" not in sizes and "/l/f/edge.parquet" in sizes
    inside = {r[0] for r in folder_entries(feed, "/l/f").collect()}
    assert "/l/f/sub/x.parquet" not in inside and "/l/f/.b.parquet" in inside
    processed = spark.createDataFrame([("/l/f/a.parquet",), ("/l/f/gone.parquet",)], "path string")
    new = {r[0] for r in unprocessed(feed, processed).collect()}
    assert "/l/f/a.parquet" not in new and "/l/f/small.parquet" in new
    ok = {r[0] for r in admitted(feed, processed).collect()}
    assert ok == {"/l/f/_d.parquet", "/l/f/edge.parquet", "/l/f/sub/x.parquet"}


def test_period_selection_is_exact(spark):
    feed = listing(
        spark,
        [
            ("/l/a/yellow_tripdata_2024-07.parquet", 1),
            ("/l/b/green_tripdata_2024-12.parquet", 1),
            ("/l/a/fhvhv_tripdata_2023-07.parquet", 1),
            ("/l/a/yellow_tripdata_2024-13.parquet", 1),
            ("/l/a/.yellow_tripdata_2024-07.parquet", 1),
            ("/l/a/yellow_tripdata_2024-07.PARQUET", 1),
            ("/l/a/yellow_tripdata_2024-07.parquet.crc", 1),
        ],
    )
    got = {(r["path"], r["provider"], r["month"]) for r in select_period(feed, 2024).collect()}
    assert got == {("/l/a/yellow_tripdata_2024-07.parquet", "yellow", 7), ("/l/b/green_tripdata_2024-12.parquet", "green", 12)}
    assert {r["path"] for r in select_period(feed, 2024, 12).collect()} == {"/l/b/green_tripdata_2024-12.parquet"}


def pending(spark, sizes_mib):
    return spark.createDataFrame(
        [(f"/l/f{i:04d}.parquet", int(s * MIB)) for i, s in enumerate(sizes_mib)], "path string, length bigint"
    )


def greedy(sizes, limit):
    """Sequential reference: walk files in order, start a batch when the total would reach the limit."""
    batches, total, current = [], 0, -1
    for s in sizes:
        if current < 0 or total + s >= limit:
            current += 1
            total = s
        else:
            total += s
        batches.append(current)
    return batches


def test_list_folder_keeps_every_entry(spark, tmp_path):
    (tmp_path / "a.parquet").write_bytes(b"x" * 1200)
    (tmp_path / ".hidden.parquet").write_bytes(b"x" * 10)
    (tmp_path / "_SUCCESS").write_bytes(b"")
    (tmp_path / "sub").mkdir()
    got = {r["path"].rsplit("/", 1)[-1]: r["length"] for r in list_folder(spark, str(tmp_path)).collect()}
    assert got == {"a.parquet": 1200, ".hidden.parquet": 10, "_SUCCESS": 0}


def test_recursive_listing_asks_once_per_folder(spark, tmp_path, monkeypatch):
    for name in ("a.parquet", "x/b.parquet", "x/c.parquet", "x/y/_d"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * len(name))
    fs, root = feed.file_system(spark, str(tmp_path))
    asked = []

    class FolderCalls:
        def listStatus(self, path):
            asked.append(path.toString())
            return fs.listStatus(path)

    monkeypatch.setattr(feed, "file_system", lambda *_: (FolderCalls(), root))
    got = {r["path"].removeprefix(f"{root.toString()}/"): r["length"] for r in list_folder(spark, str(tmp_path), True).collect()}
    assert got == {"a.parquet": 9, "x/b.parquet": 11, "x/c.parquet": 11, "x/y/_d": 6}
    assert len(asked) == 3
