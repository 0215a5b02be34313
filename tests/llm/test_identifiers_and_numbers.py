"""Identifiers that are no secrets, and surrogates where numbers are scarce. All keys, names and numbers are made up."""

from __future__ import annotations

import base64
import hashlib

import pytest

from postlake.llm import surrogates
from postlake.llm.secret_scan import find_secrets, labelled_samples, train_pair_model
from postlake.llm.surrogates import assign_surrogates, replace_personal_data

ORDINARY = ["getUserAccountSettingsByIdentifierV2", "XMLHttpRequestUploadEventTarget", "src/main/java/org/example/HttpClient2",
            "IMG_20230401_123456789_HDR_edited", "MAX_CONNECTION_RETRY_COUNT", "internationalization-support-2024"]


def test_identifiers_are_told_from_random_keys(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    model = train_pair_model(labelled_samples(docs))
    # Digests stand in for real keys.
    keys = [base64.b64encode(hashlib.sha256(str(k).encode()).digest()).decode().rstrip("=")[:40] for k in range(100)]
    texts = spark.createDataFrame(list(enumerate(f"see {t} there" for t in ORDINARY + keys)), "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(texts, model).filter("kind = 'random'").collect()}
    assert [ORDINARY[k] for k in sorted(found) if k < len(ORDINARY)] == []
    assert len(found) >= 95


def test_full_number_ranges(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "DRAWN_DIGITS", 2)
    numbers = {f"49301234{k:02d}" for k in range(90)}
    drawn = [r.surrogate for r in assign_surrogates(
        spark.createDataFrame([("phone", n) for n in numbers], "kind string, entity string"), "key").collect()]
    assert len(set(drawn)) == 90 and not set(drawn) & numbers and {len(n) for n in drawn} == {10}
    monkeypatch.setattr(surrogates, "MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError):
        assign_surrogates(spark.createDataFrame([("phone", n) for n in numbers], "kind string, entity string"), "key")


def test_equal_rows_and_titles_without_gender(spark):
    rows = [(1, "Dr Jane Doe called. Mrs Doe left.")] * 3 + [(2, "write to a@b.org")] * 2 + [(2, "nothing"), (2, "nothing"), (None, "a@b.org")]
    found = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len(found) == len(rows)
    texts = {r.text for r in found if r.doc_id == 1}
    assert len(texts) == 1
    [text] = texts
    assert "Doe" not in text and "Jane" not in text and text.startswith("Dr ")
    surname = text.split(" called")[0].split(" ")[-1]
    assert text.endswith(f"Mrs {surname} left.")
