import math
import struct
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from creditflow.llm import packing, queries, vector_search
from creditflow.llm.mixing import KEY_RANGES, key_range, mix_sources, source_targets
from creditflow.llm.packing import pack, pack_documents, sequence_cost
from creditflow.llm.vector_search import top_matches
from creditflow.llm.words import word_count
from creditflow.sources.tables import read_table


def shared_targets(sizes, weights=(3, 1, 2), share=1.5, cap=2.0):
    """Share by weight, cut at the cap and share the excess again until nothing is cut."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(cap * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        targets = {s: cap * sizes[s] if s in full else rest * weight[s] / free for s in names}
        over = {s for s in names if s not in full and targets[s] > cap * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 50, None: 70}, {"é": 5, "z": 5, "a": 0}, {"x": 9}, {"x": 0, "y": 0},
                                   {f"s{i}": (i * 37) % 101 for i in range(40)}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2.0)
    assert {r.source: r.target for r in got.collect()} == pytest.approx(shared_targets(sizes))


def check_mix(docs):
    got = mix_sources(docs, word_count(F.col("text")), F.lit(0.8)).collect()
    assert len(got) == docs.count()
    by_source = defaultdict(list)
    for r in got:
        by_source[r.source].append(r)
        assert r.taken == r.size * r.copies <= 2 * r.size
    targets = shared_targets({s: sum(r.size for r in rows) for s, rows in by_source.items()})
    for s, rows in by_source.items():
        assert rows[0].target == pytest.approx(targets[s])
        assert abs(sum(r.taken for r in rows) - targets[s]) <= max(r.size for r in rows) / 2 + 1e-6
        assert max(r.copies for r in rows) - min(r.copies for r in rows) <= 1
    return got


def test_mix(spark, odd_docs, no_docs, root):
    docs = read_table(spark, root, "documents")
    assert sorted(check_mix(docs)) == sorted(check_mix(docs.repartition(7)))
    check_mix(odd_docs)
    assert mix_sources(no_docs, word_count(F.col("text")), F.lit(None)).count() == 0


def test_mix_takes_the_smallest_keys(spark):
    rows = [(i, f"s{i % 3}", i % 11, [None, 0.0, 0.05, 0.4, 1.0][i % 5]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long, good double").repartition(5)
    got = {r.doc_id: r.copies for r in mix_sources(docs, F.col("words"), F.col("good")).collect()}
    sizes = {s: sum(n for _, t, n, _ in rows if t == s) for s in ("s0", "s1", "s2")}
    for source, target in shared_targets(sizes).items():
        keyed = []
        for i, s, n, good in rows:
            if s == source:
                drawn = xxhash.xxh64_intdigest(struct.pack("<i", 17), xxhash.xxh64_intdigest(struct.pack("<q", i), 42))
                keyed.append((-math.log(((drawn >> 11) + 0.5) / 2**53) / max(good or 0, 0.01), i, n))
        epochs, before = int(target // sizes[source]), 0
        for _, i, n in sorted(keyed):
            assert n == 0 or got[i] == epochs + (0 < before + n / 2 <= target - epochs * sizes[source])
            before += n


@pytest.mark.parametrize("quality", [0.01, 0.02, 0.2, 1.0])
def test_key_ranges_are_even_for_any_quality(spark, quality):
    key = -F.log((F.col("id") + 0.5) / 100_000) / quality
    sizes = spark.range(100_000).groupBy(key_range(key).alias("range")).count().agg(F.max("count"), F.max("range")).first()
    assert sizes[0] <= 100_000 * 17 / KEY_RANGES + 1 and sizes[1] <= KEY_RANGES


def test_rows_without_an_id_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 100)
    docs = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), (F.col("id") + 1).alias("length"))
    placed = pack_documents(docs).groupBy(F.shiftright("sequence_id", 24)).count().collect()
    assert len(placed) == 10 and max(r["count"] for r in placed) < 200


def test_pack_fits_and_wastes_little():
    lengths = np.random.default_rng(1).lognormal(6, 1.2, 4000).astype(int).clip(1, 8192)
    bins, starts, sizes = pack(lengths, (512, 1024, 2048, 4096, 8192), sequence_cost)
    ends, capacity = defaultdict(int), {}
    for i in np.lexsort((starts, bins)):
        assert starts[i] == ends[bins[i]]
        ends[bins[i]] += lengths[i]
        capacity[bins[i]] = sizes[i]
    assert all(ends[b] <= capacity[b] and (capacity[b] == 512 or ends[b] > capacity[b] // 2) for b in ends)
    assert lengths.sum() / sum(capacity.values()) > 0.97


def test_pack_documents(spark, no_docs):
    rows = [(1, 20000), (2, 0), (3, None), (4, 512), (5, 1), (5, 1), (None, 8192)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, length long")).collect()
    long = sorted((r for r in got if r.doc_id == 1), key=lambda r: r.piece)
    assert [(r.piece_start, r.length) for r in long] == [(0, 8192), (8192, 8192), (16384, 3616)]
    assert len(got) == 9 and sum(r.length for r in got) == 20000 + 512 + 2 + 8192
    assert {r.doc_id for r in got if r.sequence_id is None} == {2, 3}
    assert pack_documents(no_docs.select("doc_id", F.col("size").alias("length"))).count() == 0


def best_by_definition(rows, k=20):
    valid = [(i, v) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for q, v in valid:
        if q % 20 == 0:
            scores = sorted((-int(np.dot(np.floor(np.array(v, float) * 64), np.floor(np.array(w, float) * 64))), i)
                            for i, w in valid if i != q and len(w) == len(v))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_nearest_vectors(spark, root, tmp_path):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, root, "embeddings").collect()]
    assert {tuple(r) for r in queries.nearest_vectors(spark, root).collect()} == best_by_definition(rows)
    # Invented vectors: one very common one (ties), nulls, values that are not finite, another length.
    rows = [(i, [1.0, 0.5, float(i % 3)] if i % 2 else [1.0, 1.0, 1.0]) for i in range(200)]
    rows += [(200, None), (220, [None, 1.0, 1.0]), (240, [float("nan"), 1.0, 1.0]), (260, [float("inf"), 1.0, 1.0]),
             (280, []), (300, [1.0, 2.0]), (301, [3.0, -2.0]), (None, [1.0, 1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {tuple(r) for r in queries.nearest_vectors(spark, str(tmp_path)).collect()} == best_by_definition(rows)


def test_bounds_drop_nothing_over_many_dimensions(spark):
    values = np.random.default_rng(3).normal(0, 20, (400, 50)).round() * (np.arange(50) < 20) ** 2
    rows = [(i, (v / 64).tolist()) for i, v in enumerate(values)]
    docs = spark.createDataFrame([(i, (np.array(v) * 64).tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in top_matches(docs, F.col("vec_id") % 20 == 0).collect()} == best_by_definition(rows)


@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_queries_searched_together_find_their_own_best(monkeypatch, kind):
    monkeypatch.setattr(vector_search, "CANDIDATES_TOGETHER", 32)
    values = (np.random.default_rng(5).normal(0, 20, (300, 50)) * 0.9 ** np.arange(50)).round().astype(kind)
    values[::7] = values[0]  # a common vector
    ids = np.arange(300) // 2 * 3 + 2**60  # each id twice
    columns = np.ascontiguousarray(values.T)
    for k in (5, 40, 400):
        found = vector_search.best_candidates(values[:40], ids[:40], columns, vector_search.rest_lengths(columns), ids, k)
        assert list(zip(*(part.tolist() for part in found))) == [
            (own, i, -s) for own, v in zip(ids[:40].tolist(), values)
            for s, i in sorted((-int(v @ w), i) for i, w in zip(ids.tolist(), values) if i != own)[:k]]


def test_matches_keep_ids_too_long_for_a_double(spark):
    rows = [(2**60 + i, [float(i), 1.0]) for i in range(4)] + [(2**60 + 1, [1.0, 1.0]), (2**60 + 9, None), (2**60 + 10, [None, 1.0])]
    found = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 2**60 + 3, k=3)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [
        (2**60 + 3, 1, 2**60 + 2, 7), (2**60 + 3, 2, 2**60 + 1, 4), (2**60 + 3, 3, 2**60 + 1, 4)]


def test_pipeline(spark, root, odd_docs, no_docs, tmp_path):
    docs = read_table(spark, root, "documents")
    placed = corpus_pipeline.run(spark, root)
    assert 0 < placed.select("doc_id").distinct().count() < docs.count()
    for frame in (odd_docs, no_docs, docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, frame, root).schema.names == frame.schema.names
    renamed = odd_docs.withColumnRenamed("label", "col1")
    assert corpus_pipeline.drop_equal(spark, renamed, root).columns == renamed.columns
    assert corpus_pipeline.drop_equal(spark, odd_docs.select("text", "doc_id"), root).columns == ["text", "doc_id"]
    kept = corpus_pipeline.drop_equal(spark, odd_docs, root).collect()
    assert all(r.kept == "mine" and r.size == r.doc_id for r in kept)


def test_near_duplicates_are_dropped_by_row(spark, root):
    a, b, c = ("a text about some thing", "quite another text here", "words of rows without an id")
    rows = [(1, a), (2, a), (2, b), (3, b), (None, c), (None, c), (None, a)]
    kept = corpus_pipeline.drop_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), root).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == [(0, c), (1, a), (2, b)]


def test_mix_repeats_each_row_by_its_own_copies(spark, root):
    rows = [(None if i % 2 else i % 10, f"word{i} " * (i % 7 + 1), "large" if i % 8 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    words = word_count(F.col("text"))
    targets = {r.source: r.target for r in mix_sources(docs, words, F.lit(1.0)).select("source", "target").distinct().collect()}
    mixed = corpus_pipeline.mix(spark, docs, root).groupBy("source").agg(F.sum(words).alias("n")).collect()
    assert {r.source: r.n for r in mixed} == pytest.approx(targets, abs=3.5)
