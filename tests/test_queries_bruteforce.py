"""Jobs without a SQL statement, against brute-force Python over the same
tables (hash routing, text files, numbering, approximate answers)."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from brute_force import decode, key_partition, split_lines
from table_checks import data_dir
from tidelog.plans import profiles, routing, search, stored

SCALES = ["sf0.01", "odd"]


def _rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW records AS SELECT * FROM '{base}/records.parquet'")
    con.execute(f"CREATE VIEW landed_files AS SELECT * FROM '{base}/landed_files.parquet'")
    con.execute(f"CREATE VIEW source_positions AS SELECT * FROM '{base}/source_positions.parquet'")
    return con.execute(sql).fetchall()


def _latest_files(base: str, prefix: str = "") -> dict[str, str]:
    latest = {}
    for path, mtime, content in _rows(base, "SELECT path, modification_time, content FROM landed_files"):
        if path.startswith(prefix) and (path not in latest or mtime > latest[path][0]):
            latest[path] = (mtime, bytes(content))
    return {p: decode(c) for p, (_, c) in latest.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_partition_by_key(spark, scale):
    base = data_dir(scale)
    got = {(r.partition, r.offset): (r.key, r.new_partition) for r in routing.partition_by_key(spark, base).collect()}
    src = _rows(base, "SELECT DISTINCT partition, \"offset\", key FROM records WHERE topic='purchase_orders' AND key IS NOT NULL")
    assert len(got) == len(src)
    for p, o, k in src:
        assert got[(p, o)] == (k, key_partition(k, 10))


@pytest.mark.parametrize("scale", SCALES)
def test_partition_round_robin(spark, scale):
    base = data_dir(scale)
    got = {(r.partition, r.offset): r.new_partition for r in routing.partition_round_robin(spark, base).collect()}
    src = sorted(_rows(base, "SELECT DISTINCT partition, \"offset\", key FROM records WHERE topic='app_events'"), key=lambda r: (r[0], r[1]))
    assert len(got) == len(src)
    i = 0
    for p, o, k in src:
        if k is None:
            assert got[(p, o)] == i % 6
            i += 1
        else:
            assert got[(p, o)] == key_partition(k, 6)


@pytest.mark.parametrize("scale", SCALES)
def test_repartition_records(spark, scale):
    base = data_dir(scale)
    got = {(r.partition, r.offset): r for r in routing.repartition_records(spark, base).collect()}
    src = _rows(base, "SELECT DISTINCT partition, \"offset\", key, \"timestamp\" FROM records WHERE topic='purchase_orders' AND key IS NOT NULL")
    n = max(p for p, *_ in _rows(base, "SELECT partition FROM records WHERE topic='purchase_orders'")) + 3
    assert len(got) == len(src)
    per_new = defaultdict(list)
    for p, o, k, ts in src:
        np_ = key_partition(k, n)
        per_new[np_].append((ts, p, o))
        r = got[(p, o)]
        assert r.new_partition == np_ and r.moved == (np_ != p) and r.key == k
    for np_, items in per_new.items():
        for i, (ts, p, o) in enumerate(sorted(items)):
            assert got[(p, o)].new_offset == i


@pytest.mark.parametrize("job", ["produce_keyed", "produce_pinned", "produce_to_partition"])
@pytest.mark.parametrize("scale", SCALES)
def test_producers(spark, scale, job):
    base = data_dir(scale)
    got = getattr(routing, job)(spark, base).collect()
    src = _rows(
        base,
        "SELECT DISTINCT partition, \"offset\", key, value FROM records WHERE topic='purchase_orders' "
        "AND \"timestamp\" >= TIMESTAMPTZ '2025-03-15 00:00:00+00' AND \"timestamp\" < TIMESTAMPTZ '2025-03-16 00:00:00+00'",
    )
    ends = dict(_rows(base, "SELECT partition, max(\"offset\") + 1 FROM records WHERE topic='purchase_orders' GROUP BY ALL"))
    n = max(ends) + 1
    by_src = {(r.src_partition, r.src_offset): r for r in got}
    expected_count = len([s for s in src if job != "produce_pinned" or s[2] is not None])
    assert len(by_src) == expected_count
    next_offset = dict(ends)
    for p, o, k, v in sorted(src, key=lambda s: (s[0], s[1])):
        if job == "produce_pinned" and k is None:
            continue
        r = by_src[(p, o)]
        if job == "produce_to_partition":
            want = 0
        elif k is None:
            want = r.partition
        elif job == "produce_pinned" and k == "custom":
            want = 0
        else:
            want = key_partition(k, n)
        assert r.partition == want
        assert r.offset == next_offset[want]
        next_offset[want] += 1
        if job == "produce_keyed":
            assert r.receipt == f"purchase_orders-{r.partition}@{r.offset}"


def _stored_positions(base: str, connector: str) -> dict[str, int | None]:
    best = {}
    for conn, fn, pos, ts in _rows(base, "SELECT connector, filename, position, stored_ts FROM source_positions"):
        if conn != connector:
            continue
        cand = (ts, -1 if pos is None else pos, pos)
        if fn not in best or cand[:2] > best[fn][:2]:
            best[fn] = cand
    return {fn: c[2] for fn, c in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_file_relay_laws(spark, scale):
    base = data_dir(scale)
    rows = stored.file_relay(spark, base).collect()
    texts = _latest_files(base, "landing/")
    inputs = Counter(line for t in texts.values() for line in split_lines(t))
    assert Counter(r.text for r in rows) == inputs
    per_file = defaultdict(list)
    for r in rows:
        per_file[r.file].append((r.line_no, r.text))
    for items in per_file.values():
        nos = sorted(n for n, _ in items)
        assert nos == list(range(1, len(nos) + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_keys_daily(spark, scale):
    base = data_dir(scale)
    got = {(r.topic, r.day): r.keys_estimate for r in profiles.approx_distinct_keys_daily(spark, base).collect()}
    exact = _rows(
        base,
        "SELECT topic, CAST(timezone('UTC', \"timestamp\") AS DATE), count(DISTINCT key) FROM records GROUP BY ALL",
    )
    assert len(got) == len(exact)
    for t, d, n in exact:
        assert abs(got[(t, d)] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_value_length_quantiles(spark, scale):
    base = data_dir(scale)
    got = {r.topic: r for r in profiles.approx_value_length_quantiles(spark, base).collect()}
    lengths = defaultdict(list)
    for t, n in _rows(
        base,
        "SELECT topic, octet_length(encode(value)) FROM (SELECT DISTINCT topic, partition, \"offset\", value FROM records) WHERE value IS NOT NULL",
    ):
        lengths[t].append(n)
    for t, ls in lengths.items():
        N = len(ls)
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            assert v in ls
            below = sum(1 for x in ls if x < v)
            at_or_below = sum(1 for x in ls if x <= v)
            assert below <= (q + 0.01) * N and at_or_below >= (q - 0.01) * N


@pytest.mark.parametrize("scale", SCALES)
def test_search_index(spark, scale):
    import unicodedata

    import regex

    base = data_dir(scale)
    expected = defaultdict(set)
    for r in spark.read.parquet(f"{base}/records.parquet").where("topic <> 'ship_addresses' and value is not null").collect():
        for word in regex.findall(r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*", unicodedata.normalize("NFC", r.value).lower()):
            expected[r.topic, r.partition, word].add(r.offset)
    found = search.search_index(spark, base).collect()
    assert {(r.topic, r.partition, r.word): r.offsets for r in found} == {k: sorted(v) for k, v in expected.items()}
    assert len(found) == len(expected)


def test_search_for_one_word(spark, scratch):
    # made-up records; the two forms of the last letter of cafe are the same word
    rows = [("t", 0, 5, "GET /Café"), ("t", 0, 3, "cafe\u0301 cafe"), ("t", 1, 1 << 21, "CAFÉ"), ("t", 1, 7, "-café-"), ("t", 1, 8, None)]
    search.write_index(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"), f"{scratch}/index")
    found = {(r.partition, tuple(r.offsets)) for r in search.read_index(spark, f"{scratch}/index", "Café").collect()}
    assert found == {(0, (3, 5)), (1, (7, 1 << 21))}


def test_index_of_copies_versions_and_distant_offsets(spark, scratch):
    # made-up records: a copy, two values stored at one place, no offset, no partition, no words
    far = 5 << 20
    rows = [("t", 0, 1, "get"), ("t", 0, 1, "get"), ("t", 0, far, "get cart"), ("t", 0, far, "get"), ("t", 0, 9000, "get"), ("t", 0, None, "get")]
    rows += [("t", None, 2, "get"), ("t", 1, 3, ""), ("t", 1, 4, "--"), (None, 1, 5, "get"), ("u", 0, 3, "Get")]
    search.write_index(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"), f"{scratch}/index")
    found = [(r.topic, r.partition, r.word, r.offsets) for r in search.read_index(spark, f"{scratch}/index").collect()]
    assert sorted(found, key=str) == sorted([
        ("t", 0, "get", [None, 1, 9000, far, far]), ("t", 0, "cart", [far]), ("t", None, "get", [2]), (None, 1, "get", [5]), ("u", 0, "get", [3]),
    ], key=str)


def test_offsets_stay_in_order_over_many_batches(spark, scratch):
    rows = spark.range(40_000).selectExpr("'t' topic", "0 partition", "39999 - id offset", "'get ' || id % 3 value")
    search.write_index(rows, f"{scratch}/index")
    found = {r.word: r.offsets for r in search.read_index(spark, f"{scratch}/index").collect()}
    assert found["get"] == [*range(40_000)]
    assert found["0"] == [n for n in range(40_000) if (39_999 - n) % 3 == 0]


def test_index_lists_a_frequent_word_once_per_batch():
    """What is collected afterwards grows with the words, not with the records that hold them."""
    columns = {
        "topic": ["a"] * 4, "partition": [0, 0, 0, 1], "range": [0, 0, 1, 0], "offset": [1, 2, 9, 1],
        "words": pa.array([["get", "cart"], ["get"], ["get"], []], pa.list_(pa.string())),
    }
    found = [row for batch in search.list_offsets([pa.RecordBatch.from_pydict(columns)]) for row in batch.to_pylist()]
    assert {(r["partition"], r["range"], r["word"], tuple(r["offsets"])) for r in found} == {
        (0, 0, "get", (1, 2)), (0, 0, "cart", (1,)), (0, 1, "get", (9,)),
    }
    assert len(found) == 3
