"""Token files: what is read back, and random access to sequences."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicspark.llm import bpe, token_files
from civicspark.sources.lake import new_lake_root

TEXTS = ["", None, "one two", "a" * 3000, "<|endoftext|> x", "日本語 text", "same", "same", " \n ", "long " * 700]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


def test_files_hold_every_document_in_order(spark, vocabulary):
    rows = [(i, TEXTS[i % len(TEXTS)], 0) for i in range(95)] + [(7, "a second row of this id", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(5)
    files = token_files.write_token_files(docs, new_lake_root(spark, "tokens"), vocabulary, length=64)
    stored = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    reference, place = Tokenizer.from_file(vocabulary), 0
    expected = {}
    for i, text, _ in rows:
        expected.setdefault(i, []).append([*reference.encode(text or "", add_special_tokens=False).ids, 2])
    assert [r.id for r in stored] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    for r in stored:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == place and ids in expected[r.id]
        expected[r.id].remove(ids)
        place += len(ids)
    assert not any(expected.values())

    # Sequences of a file, laid end to end without their padding, are its documents.
    at = 0
    for row in sorted(files.collect(), key=lambda r: r.part):
        file = token_files.TokenFile(row.file)
        sequences = [file[k] for k in range(-(-row.tokens // 64))]
        assert {len(ids) for ids, _ in sequences} == {64} and not sequences[0][0].flags.owndata
        ids = np.concatenate([ids[mask] for ids, mask in sequences])
        own = stored[at : at + row.documents]
        assert ids.astype("<u4").tobytes() == b"".join(bytes(r.ids) for r in own) and row.before == own[0].start
        at += row.documents


def test_empty_table_gives_no_files(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    files = token_files.write_token_files(docs, new_lake_root(spark, "tokens"), vocabulary)
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0
