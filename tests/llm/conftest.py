import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import EDGE_CASE_ROWS, table, add_conflicting_columns
from webmart.operators import joins


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls, empty and very long texts, duplicate rows and ids, and name conflicts."""
    return add_conflicting_columns(table(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return table(spark, [])


@pytest.fixture
def without_broadcasts(monkeypatch, settings, salting):
    """Disable broadcast joins to simulate a corpus whose tables are all too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def plain_encoder():
    """Return a loader that maps a tokenizer file to its library's own text-to-ids encoder."""

    def load_encoder(filename: str):
        path = str(Path(os.environ["TOKENIZER_DIR"], filename))
        if filename.endswith(".model"):
            return sentencepiece.SentencePieceProcessor(model_file=path).encode
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    return load_encoder
