import os

import pytest

from tests.llm.corpus import edge_case_rows, create_documents_df


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR", pytrace=False
    )


@pytest.fixture(scope="session")
def odd_documents(spark):
    return create_documents_df(spark, edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])
