"""Jobs that build the knowledge graph and use it to disambiguate names."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from namebridge.operators.aliases import AliasIndex
from namebridge.operators.disambiguation import PageGraphs
from namebridge.operators.relations import HARVEST_KEY, to_edges, harvest
from namebridge.operators.skew import join_skewed
from namebridge.operators.snapshot import Snapshot
from namebridge.sources import folders
from namebridge.sources.schemas import RELATION_FILE_HEADERS
from namebridge.sources.sinks import append_csv_groups, write_csv, write_table
from namebridge.sources.tables import read_relation_files
from namebridge.steps import JobMetrics, log_metrics

DISAMBIGUATION_STRATEGIES: dict[str, Callable[[PageGraphs], DataFrame]] = {
    "targets": lambda graphs: graphs.choose(graphs.target_scores()),
    "references": lambda graphs: graphs.choose(graphs.reference_scores()),
    "weighted-references": lambda graphs: graphs.choose(
        graphs.reference_scores(), "weighted_score"
    ),
    "fallback": PageGraphs.choose_with_fallback,
    "rounds": PageGraphs.choose_in_rounds,
}


def harvest_relations(
    ids: DataFrame,
    id_col: str,
    properties: Sequence[str],
    snapshot: Snapshot,
    output: str,
    prior_relations: DataFrame | None = None,
) -> JobMetrics:
    """Incrementally load ``<output>/<property>``, appending rows for ids that have none for that property yet.

    Rows from earlier harvests passed as ``prior_relations`` are reused instead of being fetched again. The output is
    append-only and each property's files are committed together, so rerunning an interrupted job neither loses nor
    duplicates rows.
    """
    spark = ids.sparkSession
    existing = read_relation_files(
        spark, [output] if folders.exists(spark, output) else []
    )
    reused = existing.limit(0)
    if prior_relations is not None:
        reused = join_skewed(
            prior_relations,
            existing.select(*HARVEST_KEY).distinct(),
            HARVEST_KEY,
            "left_anti",
        )
    fetched = harvest(
        ids.select(col(id_col).alias("qid")),
        properties,
        existing.unionByName(reused),
        snapshot,
    )
    added = append_csv_groups(
        fetched.unionByName(reused), output, "reln_type", RELATION_FILE_HEADERS
    )
    return log_metrics("harvest_relations", {"added": added})


def build_edges(relation_rows: DataFrame, output: str) -> JobMetrics:
    """Write the deduplicated (head, type, tail) edges as CSV, overwriting any existing edge list."""
    return log_metrics(
        "build_edges", {"edges": write_csv(to_edges(relation_rows).distinct(), output)}
    )


def disambiguate(
    mentions: DataFrame, index: AliasIndex, edges: DataFrame, output: str, strategy: str
) -> JobMetrics:
    """Resolve each page's ambiguous names using one of the ``DISAMBIGUATION_STRATEGIES`` and write the links."""
    if strategy not in DISAMBIGUATION_STRATEGIES:
        raise ValueError(
            f"the route must be one of {sorted(DISAMBIGUATION_STRATEGIES)}, not {strategy!r}"
        )
    return log_metrics(
        "disambiguate",
        {
            "targets": write_table(
                DISAMBIGUATION_STRATEGIES[strategy](PageGraphs(mentions, index, edges)),
                output,
            )
        },
    )
