import pytest

from marketlens.llm.queries import PACKING_VOCABULARY
from marketlens.llm.tokenizer import AutomatonTokenizer, tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return AutomatonTokenizer.load(tokenizer_path(PACKING_VOCABULARY))


@pytest.fixture
def rows_sent_to_tiles(monkeypatch):
    """Return a helper that spies on a module's `map_tiles`, recording each call's shuffled row count in a list."""

    def install_spy(module):
        shuffled_counts = []
        original_map_tiles = module.map_tiles

        def map_tiles_spy(blocks_df, *args):
            shuffled_counts.append(blocks_df.groupBy().sum("partners").first()[0] or 0)
            return original_map_tiles(blocks_df, *args)

        monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
        return shuffled_counts

    return install_spy
