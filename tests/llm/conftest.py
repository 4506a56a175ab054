import pytest
from tokenizers import Tokenizer

from skyledger.llm.tokenization import load_vocabulary
from skyledger.session import default_settings
from tests.llm.support import make_document_rows, odd_rows


@pytest.fixture(params=["odd", "blank", "empty"])
def rows(request) -> list[dict]:
    return {
        "odd": odd_rows,
        "blank": lambda: make_document_rows([None, "", None]),
        "empty": list,
    }[request.param]()


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles run in multiple tasks, as large ones would."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that calls ``tokenizers`` directly and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
