"""Reports over made-up rows against plain versions in Python."""

import hashlib
import zlib

import pytest

from eventfold.llm import fingerprints, secret_scan, sharding

TEXTS = ["one two three four", None, "", "é漢字🎉 naïve text that goes on and on", "x", "one two three four", "long words " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(10 * i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(4)


def test_edited_texts_take_their_end_from_the_next_document(docs):
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        r = found[10 * i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert found[0].fingerprint == found[50].fingerprint != found[40].fingerprint


def test_records_keep_their_size_and_checksum(docs):
    found = {r.doc_id: (r["size"], r.text_crc32) for r in sharding.shard_report(docs).collect()}
    whole = {10 * i: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert found == {i: (len(t) + 1, zlib.crc32(t)) for i, t in whole.items()}


def test_secrets_of_odd_rows_and_of_no_rows(odd_docs, no_docs, tmp_path):
    for name, rows in (("odd", odd_docs), ("none", no_docs)):
        report = secret_scan.secret_report(secret_scan.scan_documents(rows, str(tmp_path / name)))
        assert [r.spans for r in report.collect()] == [""] * rows.count()
