"""The star of claim events: payments, openings, closures and reopenings as facts.

Unlike the star of claim lines, it keeps the claim number, so that the events of one
claim can be put in order and summed, whichever extracts they come from.  Columns that
extracts name differently feed the same dimension, and whole-row copies are left out, so
that no payment counts twice.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starweave.operators.staging import stage_rows
from starweave.plans import claims
from starweave.plans.load import LINEAGE, LoadResult, StarSpec, load_star, resolved_load
from starweave.plans.quality import first_copies
from starweave.session import new_work_dir
from starweave.sources.tables import read_extracts
from starweave.sources.warehouse import ParquetWarehouse

log = logging.getLogger(__name__)

EVENT_STAR = StarSpec(
    dates=claims.DIM_DATE, dimensions=claims.EVENT_DIMENSIONS, fact=claims.FAIT_EVENEMENT,
    loaded_columns=("EVENT", "EVENT_DATE", "DATESURV", "NUMESINI", "NUMPOLICE", "CODNATSI", "CANAL", "ASSURE",
                    "IMMATRICULATION_ASSURE", "CODEINTE", "INTERMEDIAIRE", "LIEUSINI", "CODEGARA",
                    "PAID", "RESERVE_1", "RESERVE_2"),
    resolved_keys=claims.EVENT_KEY_COLUMNS)


def event_sources(table: str, columns: list[str]) -> dict[str, str]:
    """Loaded column -> the column of ``table`` that feeds it, where it has one."""
    special = {"EVENT_DATE": claims.EVENT_DATES[table], **claims.EVENT_AMOUNTS[table]}
    named = {c: c if c in columns else claims.SYNONYMS.get(c) for c in EVENT_STAR.loaded_columns}
    return {c: source for c, source in (named | special).items() if source in columns}


def stage_events(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Staged events with their lineage and ``copies``, the number of equal rows each stands for."""
    events = {}
    for table, extract in extracts.items():
        sources = event_sources(table, extract.columns)
        kept = first_copies(extract, sorted(set(sources.values())))
        events[table] = kept.select(*LINEAGE, "copies", F.lit(claims.EVENTS[table]).alias("EVENT"),
                                    *[F.col(source).alias(c) for c, source in sources.items()])
    return stage_rows(events, EVENT_STAR.loaded_columns, lineage=(*LINEAGE, "copies"))


def load_events(extracts: Mapping[str, DataFrame], warehouse: ParquetWarehouse, load_id: str) -> LoadResult:
    """Load the events of ``extracts`` into ``warehouse``; the report also counts the copies left out."""
    seen = Observation(f"events-{load_id}")
    staged = stage_events(extracts).observe(seen, F.sum("copies").alias("rows")).drop("copies")
    result = load_star(staged, warehouse, load_id, EVENT_STAR, tables=list(extracts))
    kept, read = result.report["rows_read"], int(seen.get["rows"] or 0)
    result.report.update(rows_read=read, copies_dropped=read - kept)
    return result


def load_claim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all four extracts into a new star of claim events; each event with its members' keys."""
    warehouse = ParquetWarehouse(spark, new_work_dir(spark, "event-warehouse"))
    result = load_events(read_extracts(spark, tables_dir), warehouse, "events-1")
    log.info("claim events: %s", result.report)
    keys = [name for name, _, _ in EVENT_STAR.resolved_keys]
    return resolved_load(result, EVENT_STAR).select(*LINEAGE, "event", *keys, *EVENT_STAR.fact.measures)
