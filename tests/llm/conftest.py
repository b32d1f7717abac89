import pyarrow.parquet as pq
import pytest

from slotcast.llm import hot_keys
from slotcast.llm.queries import SCHEMAS
from slotcast.operators import joins
from tests.builders import to_arrow
from tests.llm.corpus import make_edge_case_documents
from tests.support import dataset_dir


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Write the sample corpus plus the edge-case texts, which get unique IDs and nulls in all other columns."""
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = list(
        enumerate((text for _, text in make_edge_case_documents()), 10**9)
    )
    extra_rows = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases],
        "pages": [{"page_id": page_id, "html": text} for page_id, text in edge_cases],
        "labels": [{"doc_id": 10**9}],
        "benchmark": [],
    }
    for name, schema in SCHEMAS.items():
        rows = pq.read_table(f"{dataset_dir('sf0.01')}/{name}.parquet").to_pylist()
        pq.write_table(
            to_arrow(rows + extra_rows[name], schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def tiny_parts(monkeypatch) -> None:
    """Force large-table query plans on small tables: disable broadcast hints and treat keys with 3+ rows as hot."""
    monkeypatch.setattr(hot_keys, "ROWS_PER_PART", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
