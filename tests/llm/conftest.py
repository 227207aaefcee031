import pandas as pd
import pytest

from pollscope.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def pieces() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="session")
def documents(source_dir: str) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{source_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
