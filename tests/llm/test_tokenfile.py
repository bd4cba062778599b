from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from edgetally.llm import tokenfile
from edgetally.session import new_folder


def test_codes_decode_to_the_same_ids():
    r = np.random.default_rng(10)
    for n in (0, 1, 2, 31, 33, 64, 65, 1000, 5000, 200_001):
        for high in (1, 3, 65_536):
            ids = r.integers(0, high, n)
            assert (tokenfile.decode_ids(tokenfile.encode_ids(ids), n) == ids).all()


def test_one_id_over_and_over():
    for n in (500, 20_000):
        ids = np.r_[np.full(n, 7), 3, np.full(n, 7)]
        assert (tokenfile.decode_ids(tokenfile.encode_ids(ids), len(ids)) == ids).all()


def test_repeated_passages_are_coded_in_few_bits():
    ids = np.tile(np.random.default_rng(11).integers(0, 50_000, 500), 400)
    assert len(tokenfile.encode_ids(ids)) < len(ids) / 2


def test_damage_is_noticed():
    ids = np.random.default_rng(12).integers(0, 500, 3000)
    block = tokenfile.write_block(np.array([5, 9]), np.array([1000, 2000]), ids)
    assert (tokenfile.read_block(block)[2] == ids).all()
    broken = bytearray(block)
    broken[len(block) // 2] ^= 8
    with pytest.raises(ValueError):
        tokenfile.read_block(bytes(broken))


def test_files_hold_all_documents_in_order(spark, odd_docs, no_docs, tokenizer):
    docs = odd_docs.where("doc_id is not null")
    path = new_folder(spark, "token-files-test")
    tokenfile.write_token_files(docs, tokenizer, path, block_ids=300)
    blocks = tokenfile.read_token_files(spark, path)
    assert blocks.count() >= 3
    found = [tuple(r) for r in tokenfile.documents_in(blocks).orderBy("start").collect()]
    plain, start, wanted = Tokenizer.from_file(tokenizer), 0, []
    for doc in docs.orderBy("doc_id").collect():
        ids = np.array(plain.encode(doc["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        wanted.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == wanted
    path = new_folder(spark, "token-files-test")
    tokenfile.write_token_files(no_docs, tokenizer, path)
    assert tokenfile.documents_in(tokenfile.read_token_files(spark, path)).count() == 0


def test_a_document_without_an_id_is_refused(spark, odd_docs, tokenizer):
    with pytest.raises(Exception, match="without an id"):
        tokenfile.write_token_files(odd_docs, tokenizer, new_folder(spark, "token-files-test"))
