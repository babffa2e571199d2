"""Location of the test tables, from the TEST_DATA_DIR environment variable."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)
