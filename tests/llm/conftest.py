import pandas as pd
import pytest


@pytest.fixture(scope="session")
def documents(small) -> pd.DataFrame:
    return pd.read_parquet(small / "documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.fixture(scope="session")
def labelled(small, documents) -> pd.DataFrame:
    return documents.merge(pd.read_parquet(small / "labels.parquet"))
