"""Token ids against the vocabulary's own tokenizer."""
import os

import numpy as np
import pyarrow as pa
import pytest

from maskframe.llm import tokens

ODD = [None, "", " ", "a", " a", "a ", "a  b", "a\nb c", "a \n b", "it's  they're x'll", "<|endoftext|>", "a <|endoftext|> b",
       "x<|endoftext|>", " a   b  c", "\x1c a \x85 b", "中文 \U0001f600 été 12 345", "a " * 3000,
       "\t\ta\r\n  b   ", "end.\n Next", "!!!  ### $%", "\x00 \x01", "x\x1fy z", "z" * 5000]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def own(folder):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def test_ids_match_the_tokenizer(folder, own):
    offsets, ids = tokens.encode(pa.array(ODD), folder)
    for i, text in enumerate(ODD):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == own.encode(text or "", add_special_tokens=False).ids, repr(text)
    assert tokens.count(pa.array(ODD), folder).tolist() == np.diff(offsets).tolist()


def test_counts_of_documents(spark, sf001, folder, own):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: r for r in tokens.count_tokens(spark, sf001, folder).collect()}
    assert got.keys() == docs.keys()
    for i, text in docs.items():
        n = len(own.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].over_limit, got[i].n_bytes) == (n, n > 1024, len((text or "").encode()))


def test_batches_are_cut_by_bytes():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 25, "c" * 5, "d" * 5]})
    assert [b["text"].to_pylist() for b in tokens.balanced(iter([batch]), size=12)] == [
        ["a" * 10, None], ["b" * 25], ["c" * 5, "d" * 5]]
