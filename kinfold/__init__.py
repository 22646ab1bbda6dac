"""Kinfold uses Spark to archive and delete related rows across large sets of tables."""

from kinfold.errors import (
    ConcurrentWriteError,
    CycleError,
    InvalidCall,
    RunPaused,
    VerificationError,
)
from kinfold.jobs.cascade import (
    archive_cascade,
    archive_schema,
    archive_table,
    cascade_delete,
)
from kinfold.jobs.restore import restore_run
from kinfold.jobs.run import Run
from kinfold.operators.integrity import orphan_rows, reconcile
from kinfold.operators.paths import path_join, related_rows, retained_rows, seed_rows
from kinfold.operators.reports import impact_report
from kinfold.operators.selection import Selection, cascade
from kinfold.plans.relations import Catalogue, Relation
from kinfold.plans.seeds import Seed
from kinfold.session import build_session
from kinfold.sources.archive import Archive
from kinfold.sources.base import (
    FolderSource,
    FrameSource,
    Layout,
    SchemaSource,
    open_source,
)
from kinfold.sources.store import TableStore
from kinfold.sources.warehouse import Warehouse

__all__ = [
    "Archive",
    "Catalogue",
    "ConcurrentWriteError",
    "CycleError",
    "FolderSource",
    "FrameSource",
    "InvalidCall",
    "Layout",
    "Relation",
    "Run",
    "RunPaused",
    "SchemaSource",
    "Seed",
    "Selection",
    "TableStore",
    "VerificationError",
    "Warehouse",
    "archive_cascade",
    "archive_schema",
    "archive_table",
    "build_session",
    "cascade",
    "cascade_delete",
    "impact_report",
    "open_source",
    "orphan_rows",
    "path_join",
    "reconcile",
    "related_rows",
    "restore_run",
    "retained_rows",
    "seed_rows",
]
