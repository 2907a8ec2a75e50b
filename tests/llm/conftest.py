"""Fixtures for the training-data operators."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from articlemill.llm import parcels
from articlemill.llm.frames import Corpus
from articlemill.llm.token_ids import DEFAULT_TOKENIZER, tokenizer_path


@pytest.fixture
def relayed(monkeypatch):
    """Force a small corpus through the multi-stage shuffle used for very large corpora."""
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(Corpus, "exchange", lambda *_: parcels.Exchange.over(20))


@pytest.fixture(scope="session")
def library_tokenizer():
    """Load the default tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(tokenizer_path(DEFAULT_TOKENIZER)))


@pytest.fixture(scope="session")
def sample_documents(sample_root):
    """Return (doc_id, text) pairs from a realistic sample of documents."""
    table = pq.read_table(f"{sample_root}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
