import pytest

from horizonlog.llm import components


@pytest.fixture
def small_chunks(monkeypatch):
    """Graph steps see several chunks even on small graphs."""
    whole = components.connected_components
    monkeypatch.setattr("horizonlog.llm.ngram_join.connected_components",
                        lambda edges: whole(edges, chunk_edges=3))
