"""Packing of whole tables: every token has one place, and the pieces of a document give its ids."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tracefold.llm import jobs
from tracefold.llm.tokens import Tokenizer


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_token_has_one_place(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    pieces = jobs.packed_documents(spark, tables).collect()
    encode, documents, sequences = Tokenizer(), defaultdict(list), defaultdict(list)
    for piece in pieces:
        documents[piece["doc_id"]].append(piece)
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for row in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect():
        ids, at = np.append(encode(row["text"] or ""), 0).astype("<u4"), 0
        for piece in sorted(documents.pop(row["doc_id"]), key=lambda piece: piece["start"]):
            part = ids[at : at + piece["length"]]
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += piece["length"]
        assert at == len(ids)
    assert not documents
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= jobs.SEQUENCE_TOKENS
    tokens = sum(piece["length"] for piece in pieces)
    assert len(sequences) * jobs.SEQUENCE_TOKENS < 1.02 * tokens + jobs.SEQUENCE_TOKENS
