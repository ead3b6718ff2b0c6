import gzip
import hashlib
import json
import os
import struct
import zipfile
import zlib
from itertools import product

import pyarrow as pa
from tokenizers import Tokenizer

from creditflow.llm import token_files, web_archive
from creditflow.session import scratch_path
from creditflow.sources.tables import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_tokens(spark, docs, rows):
    folder = scratch_path(spark, "tokens")
    token_files.write_tokens(docs, folder, TOKENIZER, end_id=2)
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        expected[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files.token_index(spark, folder).collect()} == expected


def test_tokens_round_trip(spark, odd_docs, texts, no_docs, root):
    check_tokens(spark, odd_docs, texts)
    docs = read_table(spark, root, "documents")
    check_tokens(spark, docs, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    check_tokens(spark, no_docs, [])


def test_tokens_of_repeated_ids(spark):
    folder = scratch_path(spark, "tokens")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    token_files.write_tokens(docs, folder, TOKENIZER, end_id=2)
    assert sorted(r.start for r in token_files.token_index(spark, folder).collect()) == [0, 2, 5]


def test_ids_equal_those_of_whole_texts():
    parts = [" ", "\n", "\t", "\u00a0", "\u3000", "\0", "\x1c", "a", "\u00e9", "\u1c89", "\u00b2", "7", ",", "'s", "<|endoftext|>"]
    texts = ["".join(p) for p in product(parts, repeat=4)] + ["a   b", "a \n \n b", "x" * 100 + "  ", ""]
    whole = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert token_files.Encoder(TOKENIZER).encode(pa.array(texts)).to_pylist() == [t.ids for t in whole]


def test_known_pieces_are_not_encoded_again():
    encoder, text = token_files.Encoder(TOKENIZER), "One  two,\n\nthree!"
    ids = encoder.encode(pa.array([text, None])).to_pylist()
    encoder.tokenizer = encoder.model = None
    assert encoder.encode(pa.array([text, None], pa.large_string())).to_pylist() == ids


def archived(spark, pages):
    packages = web_archive.write_archives(web_archive.mark_revisits(pages), scratch_path(spark, "archives"))
    return packages, web_archive.read_archives(packages).collect()


def expected_records(rows):
    last = {}
    for i, html in rows:
        last[html] = max(i, last.get(html, i))
    out = {}
    for i, html in rows:
        data = (html or "").encode()
        to = last[html] if len(data) >= 1000 and last[html] != i else None
        out[i] = (len(data), hashlib.sha1(data).hexdigest(), "response" if to is None else "revisit", to)
    return out


def test_archives_round_trip(spark, root):
    # Invented pages: copies over and under 1000 bytes, null, header look-alikes.
    big, small = "<p>é</p>\r\n\r\n" * 200, "<p>short</p>"
    rows = [(1, big), (2, small), (3, big), (4, small), (5, None), (6, ""), (7, big), (8, "WARC/1.1\r\n\r\nPK\x05\x06")]
    urls = [(i, None if i == 2 else f"http://example.com/{i} x\n", html, i) for i, html in rows]
    _, got = archived(spark, spark.createDataFrame(urls, "page_id long, url string, html string, payload long").repartition(3))
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected_records(rows)
    assert {r.page_id: bytes(r.payload).decode() for r in got if r.record_type == "response"} == {
        i: html or "" for i, html in rows if i not in (1, 3)}

    pages = read_table(spark, root, "pages")
    _, got = archived(spark, pages)
    expected = expected_records([(r.page_id, r.html) for r in pages.collect()])
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected
    assert archived(spark, pages.where("page_id < 0"))[1] == []


def test_packages_of_several_files_and_null_ids(spark, monkeypatch):
    rows = [(None, None, "no id" * 300), (4, None, "no id" * 300), (4, None, "no id" * 300)]
    packages, got = archived(spark, spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    assert packages.agg({"records": "sum"}).first()[0] == 3
    assert sorted((r.page_id or 0, r.record_type) for r in got) == [(0, "response"), (4, "response"), (4, "response")]


def test_package_with_several_archives(tmp_path):
    # Invented pages in two archives, listed in an order unlike that of their places.
    path, index = tmp_path / "two.wacz", []
    with zipfile.ZipFile(path, "w") as package:
        for name, ids in (("a.warc.gz", (1, 2)), ("b.warc.gz", (3, 4))):
            records = [gzip.compress(web_archive.warc_record(i, None, b"page %d" % i, None, "2024-01-01T00:00:00Z")) for i in ids]
            package.writestr(f"archive/{name}", b"".join(records))
            for k, record in enumerate(records):
                place = {"offset": len(records[0]) * k, "length": len(record), "filename": name}
                index.insert(0, f"- 20240101000000 {json.dumps(place)}\n")
        package.writestr("indexes/index.cdxj", "".join(index))
    got = [r for records in web_archive.read_package(str(path)) for r in records]
    assert {r["page_id"]: r["payload"] for r in got} == {i: b"page %d" % i for i in (1, 2, 3, 4)}


def test_zip64_directory(tmp_path, monkeypatch):
    from pyarrow import fs

    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # makes the writer use ZIP64 fields for small files
    path = tmp_path / "big.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("a", b"first member")
        z.writestr("b", b"second member, longer")
        z.writestr("c", b"packed" * 50, zipfile.ZIP_DEFLATED)
    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        members = web_archive.zip_members(file)
        assert {n: file.read_at(size, at) for n, (at, size) in members.items()} == {
            "a": b"first member", "b": b"second member, longer"}
