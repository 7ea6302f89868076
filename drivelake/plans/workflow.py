"""End-to-end pipeline from recorder files to a search index. Each stage reads the previous stage's stored output."""

import logging
from collections.abc import Sequence

from drivelake.chunks.grid import CHUNK_SECONDS
from drivelake.plans import indexing, ingest
from drivelake.search.encoders import Encoder
from drivelake.sources.store import Store

STAGES = ("declare", "ingest", "chunk", "embed")

logger = logging.getLogger(__name__)


def run_stages(
    store: Store,
    input_dir: str,
    encoder: Encoder,
    stages: Sequence[str] = STAGES,
    chunk_seconds: int = CHUNK_SECONDS,
) -> dict[str, int]:
    """Run the selected stages in pipeline order. A failing stage raises, so downstream stages do not run.

    Returns a count per stage: existing rows (declare), rows loaded (ingest), chunks (chunk) and vectors (embed).
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}: choose from {', '.join(STAGES)}"
        )

    def declare_tables() -> int:
        store.declare()
        return store.row_counts().selectExpr("sum(row_count)").first()[0]

    actions = {
        "declare": declare_tables,
        "ingest": lambda: sum(
            report.rows_loaded for report in ingest.load_logs(store, input_dir)
        ),
        "chunk": lambda: indexing.build_chunks(
            store, *store.read_logs(), chunk_seconds
        ),
        "embed": lambda: indexing.embed_chunks(store, encoder),
    }
    counts = {}
    for stage in filter(stages.__contains__, STAGES):
        counts[stage] = actions[stage]()
        logger.info("Stage %s: %d", stage, counts[stage])
    return counts
