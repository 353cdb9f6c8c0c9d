"""Shared query inputs, loaded from a directory of the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from namebridge.operators.aliases import AliasIndex
from namebridge.operators.pages import get_ready_pages
from namebridge.operators.snapshot import Snapshot
from namebridge.plans.kb_jobs import build_index
from namebridge.scratch import new_work_dir
from namebridge.sources.tables import TableCatalog


class QueryInputs(TableCatalog):
    """Catalog of the standard tables, with helpers that derive job inputs from them."""

    def snapshot(self) -> Snapshot:
        """Return the knowledge source snapshot."""
        return Snapshot(self["source_items"], self["source_claims"])

    def index(self) -> AliasIndex:
        """Return the alias index of the stored knowledge base, computed on demand."""
        return AliasIndex.of(self["kb_entities"], self["kb_aliases"])

    def saved_index(self) -> str:
        """Build and save the index of the stored knowledge base, and return its directory."""
        index_dir = new_work_dir(self.spark, "index")
        build_index(
            self["kb_entities"], self["kb_aliases"], self["word_vectors"], index_dir
        )
        return index_dir

    def pages(self) -> DataFrame:
        """Return the pages that are ready for tagging."""
        return get_ready_pages(self["doc_pages"])

    def lists(self, kind: str) -> DataFrame:
        """Return the list rows of the given kind."""
        return self["list_rows"].filter(col("kind") == kind)

    def files(self, folder: str) -> DataFrame:
        """Return the raw files in the given folder."""
        return self["raw_files"].filter(col("folder") == folder)

    def annotations(self, purpose: str) -> DataFrame:
        """Return the annotations for the given purpose: ``train``, ``gold`` or ``link``."""
        return self["annotations"].filter(col("purpose") == purpose)
