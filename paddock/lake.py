"""Locations of the three storage layers and the catalog databases."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Root URIs of the raw, processed and presentation layers.

    ``raw`` holds the archive exports, ``processed`` one Parquet folder per loaded table,
    ``presentation`` the published reporting tables, ``quarantine`` the records that no load could
    read (beside the processed layer unless given). Any URI Spark can read works.
    """

    raw: str
    processed: str
    presentation: str
    processed_db: str = "f1_processed"
    presentation_db: str = "f1_presentation"
    quarantine: str | None = None

    @classmethod
    def under(cls, root: str, raw: str | None = None) -> "Lake":
        root = root.rstrip("/")
        return cls(raw=raw or f"{root}/raw", processed=f"{root}/processed",
                   presentation=f"{root}/presentation")

    def processed_path(self, table: str) -> str:
        return f"{self.processed}/{table}"

    def presentation_path(self, table: str) -> str:
        return f"{self.presentation}/{table}"

    def quarantine_path(self, dataset: str) -> str:
        return f"{self.quarantine or self.processed.rstrip('/') + '_quarantine'}/{dataset}"
