"""Corpus operators against plain versions of their rules, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starload.llm import decontamination, jaccard_join, line_dedup, mixing, personal_data, quality_rules, sharding, toxicity, url_filters, warc

WORDS = [a + b for a in "ka lo mi nu re sa to vi".split() for b in "na re ti bo du".split()]


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, edited copies, shared passages, blanks, a null, and a repeated row."""
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    rows = [text(draw.randint(12, 90)) for _ in range(40)]
    passage = text(20)
    for base in rows[:12]:
        for _ in range(4):
            words = base.split()
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            rows.append(" ".join(words))
    rows += [f"{text(9)} {passage} {text(9)}\n{passage}\n{text(12)}" for _ in range(8)]
    rows += [None, "", " \n\t ", "one", "ONE", "one two", "x" * 5000, "É é\x00ü " * 30, text(3000)]
    return [*enumerate(rows), (0, rows[0])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Has columns whose names operators use for results too."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int, shard string")


def classes(texts, words=5):
    sets = {}
    for i, t in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return {(i, len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("region_shingles", [2_000_000, 300])
def test_near_duplicate_classes_equal_all_pairs(documents, texts, region_shingles):
    found = jaccard_join.near_duplicate_classes(documents, region_shingles=region_shingles).collect()
    assert len(found) == len(texts)
    assert {tuple(r) for r in found} == classes(texts)


def test_near_copies_are_linked_around_a_pivot_that_resembles_none(spark):
    draw = random.Random(8)
    chapters = [[draw.choice(WORDS) for _ in range(60)] for _ in range(4)]
    rows = [" ".join([*chapter, f"end{k}"]) for chapter in chapters for k in range(5)]
    rows.append(" ".join(itertools.chain(*chapters)))
    found = jaccard_join.near_duplicate_classes(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), region_shingles=300).collect()
    assert {tuple(r) for r in found} == classes([*enumerate(rows)])


def test_dividing_a_large_region_stores_no_sets_but_those_of_pivots(spark, monkeypatch):
    def copies(name, count):
        return [" ".join(f"{name}{i}" if i != 7 * k else "other" for i in range(120)) for k in range(1, count + 1)]

    stored = []
    settle = jaccard_join.settle

    def recorded(df):
        df = settle(df)
        stored.extend(df.count() for c in df.columns if c in ("set", "pivot_set"))
        return df

    monkeypatch.setattr(jaccard_join, "settle", recorded)
    monkeypatch.setattr("starload.llm.tables.settle", recorded)
    rows = [*copies("a", 12), *copies("b", 2), *copies("c", 2)]
    found = jaccard_join.near_duplicate_classes(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), region_shingles=600).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 12 else i - i % 2 for i in range(16)}
    assert 0 < sum(stored) < 12  # the large group alone has twelve sets



def test_only_sets_that_may_be_linked_meet_at_a_rare_shingle():
    """Random sets over few shingles, so that most share rare ones by chance."""
    draw = np.random.default_rng(3)
    sets = [set(draw.choice(3000, 100 + k % 60, replace=False).tolist()) for k in range(150)]
    sets += [set(list(s)[draw.integers(0, 22) :]) for s in sets[:50]]
    rows = []
    for k, s in enumerate(sets):
        reach = jaccard_join._reach(len(s), np.arange(len(s) // 4 + 1), 75)
        rows += [(shingle, len(s), r, k) for shingle, r in zip(sorted(s), np.ceil(reach), strict=False)]
    shingle, size, reach, member = np.array(sorted(rows)).astype(np.int64).T
    kept = jaccard_join.may_meet(shingle, size, reach)
    left = set(zip(shingle[kept].tolist(), member[kept].tolist(), strict=True))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            first = min(sets[a] & sets[b])
            assert {(first, a), (first, b)} <= left
    shared = np.bincount(shingle)[shingle] > 1
    assert kept.sum() < 0.75 * shared.sum()


def test_contaminated_words_equal_a_scan(spark, documents, texts):
    long_text = next(t for _, t in texts if t and len(t) > 14000)
    items = [(1, " ".join(long_text.split()[5:40])), (2, "one two"), (3, None), (4, " ".join(long_text.split()[20:30])), (5, "…")]
    found = decontamination.contaminated_spans(documents, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n, r.items) for r in found.withColumn("n", decontamination.covered_words("spans")).collect()}
    assert got[next(i for i, t in texts if t == long_text)] == (3000, 35, ["1", "4"])
    assert got[next(i for i, t in texts if t == "one two")] == (2, 2, ["2"])
    assert got[next(i for i, t in texts if t is None)] == (0, 0, [])
    empty = decontamination.contaminated_spans(documents, spark.createDataFrame([], "item_id long, text string"))
    assert empty.where(F.size("spans") > 0).count() == 0 and empty.count() == len(texts)


def within_one_word(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("fewest", [8, 1])
def test_repeated_lines_equal_a_comparison_with_every_earlier_line(documents, texts, fewest):
    expected, earlier = {}, []
    for i, t in sorted(dict(texts).items()):
        expected[i] = []
        for n, line in enumerate((t or "").split("\n")):
            words = re.findall(r"[^\x20\x09-\x0D]+", line)
            if words and any(w == words or min(len(w), len(words)) >= fewest and within_one_word(w, words) for w in earlier):
                expected[i].append(n)
            if words:
                earlier.append(words)
    found = line_dedup.repeated_lines(documents, fewest_words=fewest).collect()
    assert {r.doc_id: r.repeated for r in found} == expected


def test_mix_keeps_each_source_within_one_block():
    shares = mixing.round_shares({"a": 5, "b": 3, "c": 1.5, "d": 0.01}, 1000)
    done = dict.fromkeys(shares, 0)
    for slot, source in enumerate(mixing.round_order(shares), 1):
        done[source] += 1
        assert all(abs(done[s] - shares[s] * slot / 1000) < 1 for s in shares)
    assert done == shares


def test_mix_and_shards_keep_every_row(documents, texts):
    mixed = mixing.in_mixed_order(documents)
    assert mixed.columns == documents.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(i for i, _ in texts)
    placed = sharding.assign_shards(documents)
    assert placed.count() == len(texts) and placed.columns[-2:] == ["shard_slot", "shard"] and placed.where("shard is null").count() == 0


def test_sharded_documents_can_be_read_in_mixed_order(spark, documents):
    mixed = corpus_pipeline.mix(spark, documents, "")
    sharded = corpus_pipeline.shard(spark, mixed.repartition(5, "text"), "")
    assert [r.doc_id for r in sharded.orderBy("mix_position").collect()] == [r.doc_id for r in mixed.collect()]


def test_shards_take_over_the_order_that_the_mix_gave(spark, documents):
    reverse = corpus_pipeline.mix(spark, documents, "").withColumn("mix_position", -F.col("mix_position"))
    sharded = corpus_pipeline.shard(spark, reverse, "")
    assert sorted(r.mix_position for r in sharded.collect()) == sorted(r.mix_position for r in reverse.collect())


def test_shard_table_is_even_and_stable():
    before = sharding.fill_table([f"n{k}" for k in range(10)], 1009)
    after = sharding.fill_table([f"n{k}" for k in range(9)], 1009)
    assert {before.count(s) for s in set(before)} == {100, 101}
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 300


def test_url_rules(spark):
    urls = {
        "https://a.b.NET/x": "net/", "http://net?q=/": None, "http://example.net/en/1#top": "example.net/en/", "http://myexample.net/en/": "net/",
        "http://m.example.com/de/": "example.com/de/", "http://example.com/d": None, "x": None, None: None, "http://w.org/fr/?a": "org/fr/",
    }
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, "https://a.b.NET/x")], "page_id long, url string")
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, host string, path string")
    found = url_filters.judge_urls(pages, rules).collect()
    assert sorted((r.page_id, r.rule or "") for r in found) == sorted([*enumerate(r or "" for r in urls.values()), (0, "net/")])
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0


def test_archive_round_trip_and_salvage(spark, tmp_path):
    bodies = ["a" * 200, "a" * 200, "short", "short", None, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9, "é\r\n\r\n" * 50]
    pages = spark.createDataFrame([(i, "http://x/ y", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    warc.write_archive(pages.coalesce(1), str(tmp_path / "w"))
    rows = {int(r.record_id): r for r in warc.read_archive(spark, str(tmp_path / "w")).collect()}
    assert [rows[i].record_type for i in range(7)] == ["response", "revisit", *["response"] * 5] and rows[1].refers_to == "0"
    assert all(bytes(rows[i].payload).decode() == (b or "") for i, b in enumerate(bodies) if i != 1)

    data = next((tmp_path / "w").glob("part-*")).read_bytes()
    records = [data[at : at + size] for at, size, *_ in warc.salvage(data)]
    damaged = records[0] + b"junk" + records[2] + records[6][:-30] + records[3]
    found = list(warc.salvage(damaged))
    assert [(p is not None, damaged[at : at + size]) for at, size, p, *_ in found] == [(False, records[0]), (True, b"junk"), (False, records[2]), (True, records[6][:-30]), (False, records[3])]
    zipped = [gzip.compress(r) for r in records]
    found = list(warc.salvage(zipped[0] + zipped[2][:-9] + zipped[3]))
    assert [p is None for _, _, p, *_ in found] == [True, False, True]


def test_archive_files_are_bounded_by_bytes(spark, tmp_path):
    body = F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), F.when(F.col("id") < 40, 1_100_000).otherwise(10)))
    pages = spark.range(0, 100, 1, 1).select(F.col("id").alias("page_id"), F.lit("http://x/").alias("url"), body.alias("html"))
    warc.write_archive(pages, str(tmp_path / "w"))
    assert max(f.stat().st_size for f in (tmp_path / "w").glob("part-*")) < 20_000_000
    assert sorted(int(r.record_id) for r in warc.read_archive(spark, str(tmp_path / "w"), payloads=False).collect()) == [*range(100)]
    warc.write_archive(pages.limit(0), str(tmp_path / "empty"))
    assert warc.read_archive(spark, str(tmp_path / "empty")).count() == 0


@pytest.mark.parametrize("level", [0, 9])
def test_every_record_of_a_gzip_member_is_read_up_to_damage(level):
    draw = random.Random(2)
    bodies = [draw.randbytes(30_000).hex().encode() for _ in range(6)]  # made-up payloads, damaged on purpose below
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in bodies]
    read = lambda data: [None if problem else bodies.index(payload) for _, _, problem, _, payload in warc.salvage(data)]
    whole = gzip.compress(b"".join(records), level)
    assert read(whole) == [0, 1, 2, 3, 4, 5]
    assert read(gzip.compress(records[0] + b"junk" + records[1] + b"junk", level) + gzip.compress(records[2], level)) == [0, None, 1, None, 2]
    cut = whole[: len(whole) * 3 // 5]
    assert read(cut) == [0, 1, 2, None]
    assert read(cut + gzip.compress(records[5], level)) == [0, 1, 2, None, 5]
    legible = [5, None] if level == 0 else []  # stored, not compressed
    assert read(whole[:-8] + bytes(8)) == [0, 1, 2, 3, 4, None, *legible]


def test_personal_data_by_pattern_and_context(spark):
    rows = [(i, f"Call phone: +1 (555) 555-{1000 + i} or a{i}@b.org.") for i in range(60)] + [(90, "Call phone: 555-0199-77 now"), (91, None), (92, "300.1.1.1 4111 1111 1111 1111 4111111111111112")]
    found = {r.doc_id: [(s.kind, s.start, s.end, s.learned) for s in r.spans] for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == [("phone", 12, 29, False), ("email", 33, 41, False)]
    assert found[90] == [("phone", 12, 23, True)]
    assert found[91] == [] and ("ip", 0, 9, False) not in found[92]


def learned_from_phones(spark, texts):
    """What is learned in texts next to many phone numbers and addresses, all made up, with varying words before the cue."""
    rows = [f"{WORDS[i % 40]}{i}'s phone: +1 (555) 555-{1000 + i} and {WORDS[i % 40]}{i}'s email: a{i}@b.org." for i in range(60)]
    found = personal_data.personal_data(spark.createDataFrame([*enumerate(texts + rows)], "doc_id long, text string")).where(F.col("doc_id") < len(texts))
    return [[(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans if s.learned] for r in found.orderBy("doc_id").collect()]


def test_a_trusted_cue_is_enough_whatever_word_precedes_it(spark):
    texts = ["Ann's phone: 555-0199-77", "Bob's order: 555-0199-78"]
    assert learned_from_phones(spark, texts) == [[("phone", "555-0199-77")], []]


def test_spaced_numbers_and_addresses_without_digits_are_learned_whole(spark):
    numbers = ["030 123 456", "555 555 7713", "(555) 555-7713", "030 / 123 (45) 67", "AB-1234-567", "5550199"]
    texts = [f"Ann's phone: {n}, or so" for n in numbers] + ["Ann's email: jane@intranet.", "Ann's phone: 5550199 10.0.0.1", "Ann's phone: 5550199 24h", "Ann's phone: 5550199 1.a@b.org"]
    assert learned_from_phones(spark, texts) == [*([("phone", n)] for n in numbers), [("email", "jane@intranet")], *[[("phone", "5550199")]] * 3]


def test_quality_measures_and_host_verdicts(spark, documents, texts):
    row = spark.createDataFrame([(1, "a b\na b\n\n" + "one two three four five six seven eight " * 2 + "#"), (2, None)], "doc_id long, text string").withColumn("source", F.lit("h"))
    found = {r.doc_id: tuple(r)[1:6] for r in quality_rules.text_measures(row).select("doc_id", *quality_rules.MEASURES).collect()}
    assert found == {1: (21, 69, 1, 1, 16), 2: (0, 0, 0, 0, 0)}
    hosts = [("good", False)] * 200 + [("bad", True)] * 180 + [("bad", False)] * 20 + [("new", True)] + [(f"h{k}", k % 50 == 0 and j == 0) for k in range(60) for j in range(20)]
    verdicts = {r.host: r.host_rejected for r in quality_rules.host_verdicts(spark.createDataFrame(hosts, "host string, base_failed boolean")).collect()}
    assert verdicts["bad"] and not verdicts["good"] and not verdicts["new"]
    assert quality_rules.judge_documents(documents).count() == len(texts)


def test_toxicity_learns_pairs_of_terms():
    import numpy as np

    draw = np.random.default_rng(3)
    docs, labels = [], []
    for _ in range(3000):  # term 1 with term 2 is toxic, either alone is not
        a, b = draw.random(2) < 0.4
        docs.append(np.array(sorted({*draw.integers(10, 60, 8)} | ({1} if a else set()) | ({2} if b else set())), np.int32))
        labels.append(int(a and b))
    model = toxicity.fit(docs[:2400], np.array(labels[:2400]))
    right = sum((model.score(d) >= 0.5) == bool(y) for d, y in zip(docs[2400:], labels[2400:], strict=True))
    assert right > 580


def test_toxicity_on_held_out_labels(spark, data_root):
    path = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, path).where("held_out").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.8 * (counts[1, 1] + counts.get((1, 0), 0)) and counts.get((0, 1), 0) <= 0.01 * counts[0, 0]
