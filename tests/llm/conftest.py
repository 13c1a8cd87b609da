import os
from pathlib import Path

import pytest

from samefirm.sources.workspace import stage
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_documents(spark):
    return stage(
        corpus.with_conflicting_columns(
            corpus.documents(spark, corpus.make_edge_case_rows())
        )
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return stage(corpus.documents(spark, []))


@pytest.fixture(scope="session")
def labelled_dir(sample_dir):
    """Return the path to sample tables with enough labels to evaluate a classifier."""
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
