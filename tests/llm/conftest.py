import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def corpus_schema():
    return "doc_id long, text string, lang string, source string, n_chars long"
