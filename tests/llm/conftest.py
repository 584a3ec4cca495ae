import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads the given columns of a sample table as a list of tuples."""

    def read_columns(table: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_columns
