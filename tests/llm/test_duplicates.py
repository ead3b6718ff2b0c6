import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from creditflow.llm import near_dedup
from creditflow.llm.exact_dedup import mark_duplicates
from creditflow.llm.near_dedup import components, near_duplicates
from creditflow.llm.passages import packed, remove_repeats, unpacked
from creditflow.llm.words import prime_hash, rolling_hash
from creditflow.sources.tables import read_table


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def equal_groups(rows):
    groups, out = defaultdict(list), {}
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    for plain, members in groups.items():
        for _, i in members:
            out[i] = (min(members)[1], len(members), i == min(members)[1], hashlib.sha256(plain.encode()).hexdigest())
    return out


def check_equal(docs, rows):
    got = mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in got} == equal_groups(rows)


def test_equal_texts(spark, odd_docs, texts, root):
    check_equal(odd_docs, texts)
    docs = read_table(spark, root, "documents")
    check_equal(docs, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_equal_texts_of_a_large_group(spark):
    rows = [(i, "the same text" + " " * (i % 3)) for i in range(600)] + [(i, f"text {i // 2}") for i in range(600, 900)]
    check_equal(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), rows)


def test_repeated_and_null_ids_keep_one_row(spark, no_docs):
    rows = [(1, "a"), (1, "a"), (None, "b"), (2, "b"), (None, "c")]
    got = mark_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert sorted(r.text for r in got) == ["a", "b", "c"]
    assert mark_duplicates(no_docs).count() == 0


def test_a_large_group_with_a_null_id_keeps_one_row(spark):
    rows = [(i or None, "the same text") for i in range(10)]
    got = mark_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert [r.doc_id for r in got if r.kept] == [None]
    assert {(r.keep_id, r.group_size) for r in got} == {(None, 10)}


def simhash_by_definition(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(prints, distance=3):
    parent = {i: i for i, _ in prints}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, p in prints:
        for j, q in prints:
            if i < j and (p ^ q).bit_count() <= distance:
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: top(i) for i, _ in prints}


def check_near(docs, rows):
    prints = [(i, simhash_by_definition(t)) for i, t in rows]
    got = near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == dict(prints)
    assert {r.doc_id: r.component_id for r in got} == near_groups(prints)


def test_near_duplicates(spark, odd_docs, texts, no_docs, root):
    check_near(odd_docs, texts)
    docs = read_table(spark, root, "documents")
    check_near(docs, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert near_duplicates(no_docs).count() == 0


def test_near_duplicates_with_repeated_and_null_ids(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "quite another text here"), (3, "quite another text here"), (None, "a b c d")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, None), (1, 1), (2, 1), (2, 1), (3, 1)]


def test_a_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_ROWS", 50)
    # Invented fingerprints that differ in 18 of their bits only, so all of them meet in some buckets.
    prints = [(i, int(p) << 40) for i, p in enumerate(np.random.default_rng(5).choice(2**18, 300, replace=False))]
    frame = spark.createDataFrame(prints, "id long, print long")
    found = components(near_dedup.near_links(frame)).collect()
    assert {**{i: i for i, _ in prints}, **{r.id: r.component_id for r in found}} == near_groups(prints)
    placed = near_dedup.in_blocks(frame.select("print", "id", F.lit(0).alias("way"), F.lit(0).alias("key")))
    sizes = [r["count"] for r in placed.groupBy("low", "high").count().collect()]
    assert len(sizes) == 15 and max(sizes) < 150


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component_id for r in got} == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 130), 100)}


def without_repeats(rows, window=13):
    first = {}
    for i, t in rows:
        w = words_of(t)
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, t in rows:
        w = words_of(t)
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def check_repeats(docs, rows):
    got = remove_repeats(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == without_repeats(rows)
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in got)


def test_repeated_passages(spark, odd_docs, texts, no_docs, root):
    check_repeats(odd_docs, texts)
    docs = read_table(spark, root, "documents")
    check_repeats(docs, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert remove_repeats(no_docs).count() == 0


def test_repeated_passages_with_repeated_and_null_ids(spark, odd_docs):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(5, text), (5, text), (None, text), (9, text)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_removed) for r in got] == [(None, 0), (5, 0), (5, 0), (9, 20)]
    assert odd_docs.select(F.max("doc_id")).first()[0] == 25


def test_words_that_differ_by_a_nul(spark):
    words = [f"w{i}" for i in range(13)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:5] + ["w5\0"] + words[6:])), (3, " ".join(words))]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {1: 0, 2: 0, 3: 13}


def test_long_regular_words_are_told_apart(spark):
    # Made up: a Thue-Morse word and its complement have the same hash modulo 2**64 for any odd step.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    two = one.translate(str.maketrans("ab", "ba"))
    spans = np.array([0, 2048]), np.array([2048, 4096])
    both = np.frombuffer((one + two).encode(), np.uint8)
    assert len(set(rolling_hash(both, *spans))) == 1 and len(set(prime_hash(both, *spans))) == 2
    start = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"{start} {one}"), (2, f"{start} {two}"), (3, f"{start} {two}")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {1: 0, 2: 0, 3: 13}


def test_packed_columns_come_back():
    columns = np.array([3, 3, 2**64 - 1], np.uint64), np.array([7, -5, 7]).view(np.uint64), np.array([9, 8, 2**40], np.uint64)
    assert [c.tolist() for c in unpacked(packed(*columns), 3)] == [c.tolist() for c in columns]
