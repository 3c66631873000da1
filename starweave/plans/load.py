"""Warehouse loads: extracts in, star schema out.

A load runs in four steps, each reading the previous step's stored output:

1. **Stage**: stack the extracts by column name, keep the fifteen loaded columns,
   make missing markers null, and store the rows with their lineage under the
   load id.  Counts for the load report are observed during this write.
2. **Members**: seed each dimension's unknown member, then append members whose
   key is not stored yet, with ids after the stored maximum in key order.
3. **Facts**: resolve every staged row to the nine member ids and store these
   staged facts (with lineage) under the load id.
4. **Publish**: copy the staged facts' thirteen fact columns into
   ``fait_sinistre``, replacing that load's partition.

Members are written before the facts that use them, so a load that stops part-way
leaves members without facts but never a fact without its member; rerunning the
same load id replaces its partial facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starweave.functions.amounts import amount_malformed
from starweave.functions.dates import parse_date, strict_date_ok
from starweave.functions.markers import MISSING_MARKERS, present
from starweave.functions.text import normalize_header
from starweave.operators.dimensions import (LONG_SCHEMA, DateDimensionSpec, add_members_long,
                                            from_long, member_rows, to_long)
from starweave.operators.facts import (DEFAULT_BROADCAST_ROWS, build_fact, fits_broadcast, should_broadcast,
                                       skip_conflicts)
from starweave.operators.staging import stage_rows, union_by_name
from starweave.plans import claims
from starweave.sources.delimited import field_by_name, read_csv_files
from starweave.sources.tables import EXTRACT_TABLES, read_extracts
from starweave.sources.warehouse import ParquetWarehouse

STAGING = "_staging"
STAGED_FACTS = "_staged_facts"
LOAD_ID = "load_id"


class MalformedInputError(ValueError):
    """Raised by a strict load when a present date or amount cannot be read."""


@dataclass(frozen=True)
class StarSpec:
    dates: DateDimensionSpec
    dimensions: tuple
    fact: object
    loaded_columns: tuple[str, ...]
    # Business keys of a resolved fact: (output column, foreign key, member column).
    resolved_keys: tuple[tuple[str, str, str], ...] = ()

    @property
    def all_dimensions(self) -> tuple:
        return (self.dates,) + tuple(self.dimensions)


CLAIMS_STAR = StarSpec(dates=claims.DIM_DATE, dimensions=claims.DIMENSIONS,
                       fact=claims.FAIT_SINISTRE, loaded_columns=claims.LOADED_COLUMNS,
                       resolved_keys=claims.RESOLVED_KEY_COLUMNS)


LINEAGE = ("src_file", "src_line")


@dataclass
class LoadResult:
    warehouse: ParquetWarehouse
    load_id: str
    report: dict[str, int] = field(default_factory=dict)
    stats: dict[str, dict[str, int]] = field(default_factory=dict)
    lineage: tuple[str, ...] = LINEAGE

    def staged_facts(self) -> DataFrame:
        return self.warehouse.read_partition(STAGED_FACTS, LOAD_ID, self.load_id).drop(LOAD_ID)


def stage_claims(extracts: Mapping[str, DataFrame], star: StarSpec = CLAIMS_STAR,
                 markers: Sequence[str] = MISSING_MARKERS,
                 lineage: Sequence[str] = LINEAGE) -> DataFrame:
    """Stacked extract rows with the loaded columns and lineage."""
    return stage_rows(extracts, star.loaded_columns, lineage=lineage, markers=markers)


def stage_records(records: DataFrame, star: StarSpec = CLAIMS_STAR,
                  markers: Sequence[str] = MISSING_MARKERS, normalize: bool = True,
                  whole_path: bool = False) -> DataFrame:
    """Staged rows from parsed CSV records of any layout: each loaded column is
    taken by (normalized) header name, so layouts align without a shuffle.
    Lineage is the file's name, or its whole path, and the record's position in it."""
    names = F.transform("header", normalize_header) if normalize else F.col("header")
    file = F.col("path") if whole_path else F.element_at(F.split("path", "/"), -1)
    keyed = records.select(file.alias("src_file"),
                           F.col("record_no").alias("src_line"), names.alias("_names"), "fields")
    markers = list(markers)
    cols = [present(field_by_name("_names", "fields", c), markers).alias(c) for c in star.loaded_columns]
    return keyed.select("src_file", "src_line", *cols, F.col("src_file").alias("table_name"))


def read_claims_folder(spark: SparkSession, folder: str, star: StarSpec = CLAIMS_STAR) -> DataFrame:
    """Staged rows of every CSV extract directly in ``folder``; fails when the
    folder holds no CSV file."""
    return stage_records(read_csv_files(spark, folder), star)


def _date_columns(star: StarSpec) -> list[str]:
    return list(star.fact.date_roles.values())


def _amount_columns(star: StarSpec) -> list[str]:
    return list(star.fact.amount_sources)


def stage_load(staged: DataFrame, warehouse: ParquetWarehouse, load_id: str, star: StarSpec = CLAIMS_STAR,
               tables: Sequence[str] = EXTRACT_TABLES, count_bad_dates: bool = False) -> dict[str, int]:
    """Store the staged rows under ``load_id`` (step 1) and return the load
    report's input counts, observed while writing; ``count_bad_dates`` adds the
    count of present dates no accepted format reads."""
    obs = Observation(f"staging-{load_id}")
    metrics = [F.count(F.lit(1)).alias("rows_read")]
    metrics += [F.count_if(F.col("table_name") == F.lit(t)).alias(f"rows_read_{t}") for t in tables]
    malformed = F.lit(0)
    for c in _amount_columns(star):
        malformed = malformed + amount_malformed(F.col(c)).cast("int")
    metrics.append(F.sum(malformed).alias("malformed_amounts"))
    if count_bad_dates:
        bad_dates = F.lit(0)
        for c in _date_columns(star):
            bad_dates = bad_dates + (~strict_date_ok(F.col(c))).cast("int")
        metrics.append(F.sum(bad_dates).alias("malformed_dates"))
    observed = staged.observe(obs, *metrics)
    warehouse.replace_partition(observed, STAGING, LOAD_ID, load_id)
    return {k: int(v or 0) for k, v in obs.get.items()}


def load_members(staged: DataFrame, warehouse: ParquetWarehouse, star: StarSpec = CLAIMS_STAR,
                 order_by: Sequence[str] = ("src_file", "src_line")) -> dict[str, dict[str, int]]:
    """Seed unknown members and append unseen members of every dimension.

    Stored members are read and the new ones materialized before anything is
    appended, so the anti-join cannot see its own output.  Returns, per table,
    members after the load, members added and the unknown member's id.
    """
    specs = star.all_dimensions
    spark = staged.sparkSession
    dates = _date_columns(star)
    parsed = staged.select(*order_by, *[c for c in staged.columns if c not in dates and c not in order_by],
                           *[parse_date(c).alias(c) for c in dates])
    stored = [to_long(warehouse.read(s.table), s) for s in specs if warehouse.exists(s.table)]
    existing = union_by_name(stored + [spark.createDataFrame([], LONG_SCHEMA)])
    fresh, stats = add_members_long(member_rows(parsed, specs, dates, order_by), existing, specs)
    # The tables are independent, so their appends run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        done = [pool.submit(warehouse.append, from_long(fresh, s), s.table)
                for s in specs if stats[s.table]["added"]]
        for f in done:
            f.result()
    return stats


def read_dimensions(warehouse: ParquetWarehouse, star: StarSpec = CLAIMS_STAR) -> dict[str, DataFrame]:
    return {spec.table: warehouse.read(spec.table, spec.schema()) for spec in star.all_dimensions}


def load_facts(staged: DataFrame, warehouse: ParquetWarehouse, load_id: str,
               star: StarSpec = CLAIMS_STAR, conflict_key: Sequence[str] | None = None,
               broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
               stats: Mapping[str, Mapping[str, int]] | None = None,
               lineage: Sequence[str] = LINEAGE, publish: bool = True) -> dict[str, int]:
    """Resolve staged rows, store them as staged facts, then publish the partition."""
    dims = read_dimensions(warehouse, star)
    facts = build_fact(staged, dims, star.fact, star.dates, keep=lineage,
                       broadcast_rows=broadcast_rows, stats=stats, carry=resolved_key_columns(star))
    attempted = None
    if conflict_key:
        stored = (warehouse.read(star.fact.table).where(F.col(LOAD_ID) != F.lit(load_id))
                  if warehouse.exists(star.fact.table) else None)
        attempt_obs = Observation(f"attempted-{load_id}")
        facts = facts.observe(attempt_obs, F.count(F.lit(1)).alias("facts_attempted"))
        facts = skip_conflicts(facts, stored, conflict_key, order_by=lineage)
    obs = Observation(f"facts-{load_id}")
    facts = facts.observe(obs, F.count(F.lit(1)).alias("facts_written"))
    warehouse.replace_partition(facts, STAGED_FACTS, LOAD_ID, load_id)
    written = int(obs.get.get("facts_written") or 0)
    if conflict_key:
        attempted = int(attempt_obs.get.get("facts_attempted") or 0)
    if publish:
        publish_facts(warehouse, load_id, star)
    return {"facts_attempted": written if attempted is None else attempted,
            "facts_written": written}


def publish_facts(warehouse: ParquetWarehouse, load_id: str, star: StarSpec = CLAIMS_STAR) -> None:
    staged = warehouse.read_partition(STAGED_FACTS, LOAD_ID, load_id)
    warehouse.publish_partition(staged.select(*star.fact.columns), star.fact.table, LOAD_ID, load_id)


def load_star(staged: DataFrame, warehouse: ParquetWarehouse, load_id: str,
              star: StarSpec = CLAIMS_STAR, conflict_key: Sequence[str] | None = None,
              strict: bool = False, tables: Sequence[str] = EXTRACT_TABLES,
              broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
              lineage: Sequence[str] = LINEAGE, order_by: Sequence[str] | None = None,
              publish: bool = True) -> LoadResult:
    """Full or incremental load of staged rows into ``warehouse`` under ``load_id``.

    ``strict`` fails the load, before any member or fact is written, when a present
    date or amount is malformed.  ``conflict_key`` (fact columns) skips a fact
    whose key repeats an earlier row's or a stored fact's.  ``order_by``
    (default: the lineage) decides which row is a key's first: it supplies a
    new member's attributes.  Without ``publish`` the facts stay staged.
    """
    report = stage_load(staged, warehouse, load_id, star, tables, count_bad_dates=strict)
    if strict and (report["malformed_dates"] or report["malformed_amounts"]):
        raise MalformedInputError(
            f"load {load_id}: {report['malformed_dates']} malformed dates and "
            f"{report['malformed_amounts']} malformed amounts; no fact written")
    staged = warehouse.read_partition(STAGING, LOAD_ID, load_id).drop(LOAD_ID)
    stats = load_members(staged, warehouse, star, order_by=order_by or lineage)
    for table, st in stats.items():
        report[f"added_{table}"] = st["added"]
        report[f"members_{table}"] = st["members"]
    report.update(load_facts(staged, warehouse, load_id, star, conflict_key, broadcast_rows, stats,
                             lineage, publish))
    return LoadResult(warehouse, load_id, report, stats, tuple(lineage))


def resolved_key_columns(star: StarSpec = CLAIMS_STAR) -> dict[str, list[tuple[str, str]]]:
    """Per foreign key, the (output column, member column) pairs of the business
    keys a resolved fact shows."""
    out: dict[str, list[tuple[str, str]]] = {}
    for name, fk, dim_col in star.resolved_keys:
        out.setdefault(fk, []).append((name, dim_col))
    return out


def resolve_facts(facts: DataFrame, dims: Mapping[str, DataFrame], star: StarSpec = CLAIMS_STAR,
                  keep: Sequence[str] = ("src_file", "src_line"),
                  stats: Mapping[str, Mapping[str, int]] | None = None,
                  broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Replace each foreign key of ``facts`` by its member's business key(s)."""
    out = facts
    by_role = resolved_key_columns(star)
    role_dims = {fk: star.dates for fk in star.fact.date_roles}
    role_dims.update(star.fact.dimension_roles)
    for fk, cols in by_role.items():
        spec = role_dims[fk]
        dim = dims[spec.table].select(F.col(spec.id_col).alias(f"_{fk}_id"),
                                      *[F.col(dc).alias(name) for name, dc in cols])
        if stats is not None:
            small = fits_broadcast(stats[spec.table], broadcast_rows)
        else:
            small = should_broadcast(dims[spec.table], broadcast_rows)
        if small:
            dim = F.broadcast(dim)
        out = out.join(dim, out[fk] == dim[f"_{fk}_id"], "left").drop(f"_{fk}_id")
    names = [n for n, _, _ in star.resolved_keys]
    return out.select(*keep, *names, *star.fact.measures, *star.fact.texts)


def resolved_columns(star: StarSpec = CLAIMS_STAR, lineage: Sequence[str] = LINEAGE) -> list[str]:
    return [*lineage, *[name for name, _, _ in star.resolved_keys], *star.fact.measures, *star.fact.texts]


def resolved_load(result: LoadResult, star: StarSpec = CLAIMS_STAR) -> DataFrame:
    """The facts of one load with their members' business keys, keyed by
    lineage.  The keys were kept from the lookup joins that resolved the ids."""
    return result.staged_facts().select(*resolved_columns(star, result.lineage))


# ------------------------------------------------------------------ jobs

def claims_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_claims(read_extracts(spark, tables_dir))
