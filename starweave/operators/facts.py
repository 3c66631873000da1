"""Fact resolution: replace business keys by dimension ids.

Every lookup is a many-to-one left join, so the fact row count never changes and a
key that matches no member gets the unknown member's id.  A dimension whose
member count is below ``broadcast_rows`` is broadcast.  Larger ones are joined with a
shuffle that no single key can fill: a count finds the keys that many rows share, their
few members are broadcast, and these rows, like those with a missing key, are spread
over many partitions instead of all hashing to one.  Three and more larger dimensions share
one shuffle of the facts: each distinct combination of their keys is resolved first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.amounts import AMOUNT_TYPE, parse_amount
from starweave.functions.dates import parse_date
from starweave.operators.sets import row_digest
from starweave.session import materialize

DEFAULT_BROADCAST_ROWS = 1_000_000
# And at most this many bytes of text, so that nine lookups fit in every executor.
BROADCAST_BYTES = 64 << 20
# Keys with at least this share of all rows are looked up without a shuffle.
HOT_SHARE = 0.005
# Buckets in which rows are counted to find such keys; an even share of one is far below that.
KEY_BUCKETS = 1 << 12
# From this many larger dimensions on, combinations of keys cost less than a shuffle for each.
SHARED_LOOKUPS = 3
# Values that rows with a missing or frequent key are spread over; as days they are still dates.
NULL_KEY_SPREAD = 1 << 20


@dataclass(frozen=True)
class FactSpec:
    """Fact layout: date roles, dimension roles, amounts and text columns, each
    mapped to the staged column that feeds it.  An amount in ``sums`` adds up several
    staged columns; a missing one counts as zero unless all are."""

    table: str
    date_roles: Mapping[str, str]
    dimension_roles: Mapping[str, object]
    amounts: Mapping[str, str]
    texts: Mapping[str, str]
    sums: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def amount_sources(self) -> tuple[str, ...]:
        return tuple(self.amounts.values()) + tuple(c for parts in self.sums.values() for c in parts)

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(self.amounts) + tuple(self.sums)

    @property
    def foreign_keys(self) -> tuple[str, ...]:
        return tuple(self.date_roles) + tuple(self.dimension_roles)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.foreign_keys + self.measures + tuple(self.texts)


def unknown_id(dim: DataFrame, keys: Mapping[str, object], id_col: str) -> int:
    """Id of the sentinel member (one scalar read on the driver)."""
    cond = None
    for k, v in keys.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    row = dim.where(cond).select(id_col).head()
    if row is None:
        raise ValueError("dimension has no unknown member; seed it first")
    return int(row[0])


def fits_broadcast(stats: Mapping[str, int], broadcast_rows: int | None) -> bool:
    """Whether a dimension with these counted members and bytes may be broadcast."""
    return (broadcast_rows or 0) >= stats["members"] and stats["bytes"] <= BROADCAST_BYTES


def should_broadcast(dim: DataFrame, broadcast_rows: int | None) -> bool:
    """The same for a dimension that has not been counted yet."""
    if broadcast_rows is None or broadcast_rows <= 0:
        return False
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in dim.dtypes if kind == "string"]
    width = sum(texts, F.lit(0)).cast("long")
    members, text_bytes = dim.limit(broadcast_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return fits_broadcast({"members": members, "bytes": text_bytes or 0}, broadcast_rows)


def frequent_keys(facts: DataFrame, keys: Mapping[str, Sequence[Column]],
                  share: float = HOT_SHARE) -> dict[str, list[tuple]]:
    """Per role, every key that at least ``share`` of all rows have; at most ``1 / share`` keys a role.

    One pass counts rows by a hash of their keys in few buckets.  A frequent key fills its bucket, so only
    the rows of full buckets are counted by the keys themselves.
    """
    if not keys:
        return {}
    roles = {role: {f"_k{i}": c for i, c in enumerate(parts)} for role, parts in keys.items()}
    buckets = {}
    for n, (role, parts) in enumerate(roles.items()):
        complete = reduce(lambda a, b: a & b, [c.isNotNull() for c in parts.values()])
        bucket = F.pmod(F.xxhash64(*parts.values()), F.lit(KEY_BUCKETS)) + F.lit(n * KEY_BUCKETS)
        buckets[role] = F.when(complete, bucket)
    # Every row also counts in bucket -1, which gives the number of all rows.
    counted = facts.select(F.explode(F.array(F.lit(-1).cast("long"), *buckets.values())).alias("bucket"))
    counts = {r["bucket"]: r["count"] for r in counted.groupBy("bucket").count().collect()}
    least = share * counts.pop(-1, 0)
    found = {}
    for n, (role, parts) in enumerate(roles.items()):
        full = [b for b, count in counts.items() if b is not None and b // KEY_BUCKETS == n and count >= least]
        found[role] = []
        if full:
            rows = facts.where(buckets[role].isin(full)).select(*[c.alias(name) for name, c in parts.items()])
            frequent = rows.groupBy(*parts).count().where(F.col("count") >= F.lit(least))
            found[role] = [tuple(r) for r in frequent.select(*parts).collect()]
    return found


def lookup(facts: DataFrame, dim: DataFrame, fact_keys: Sequence[Column], dim_keys: Sequence[str],
           id_col: str, out_col: str, unknown: int, broadcast: bool,
           spread_by: Sequence[str] = ("src_file", "src_line"),
           carry: Mapping[str, tuple[str, object]] | None = None, hot: Sequence[tuple] = ()) -> DataFrame:
    """Left-join ``facts`` to ``dim`` on equal keys and add ``out_col``.

    ``out_col`` is the member id, or ``unknown`` when a key part is null or
    matches no member.  ``carry`` maps output columns to (member column,
    unknown member's value): the resolved member's attributes come along from
    the same join.  ``hot`` lists keys that many rows share.
    """
    tag = f"_{out_col}"
    carry = dict(carry or {})
    d = dim.select(F.col(id_col).alias(f"{tag}_id"),
                   *[F.col(k).alias(f"{tag}_k{i}") for i, k in enumerate(dim_keys)],
                   *[F.col(src).alias(f"{tag}_c_{name}") for name, (src, _) in carry.items()])
    f = facts.withColumns({f"{tag}_f{i}": c for i, c in enumerate(fact_keys)})
    if broadcast:
        cond = [F.col(f"{tag}_f{i}") == F.col(f"{tag}_k{i}") for i in range(len(dim_keys))]
        joined = f.join(F.broadcast(d), cond, "left")
    else:
        missing = F.lit(False)
        for i in range(len(dim_keys)):
            missing = missing | F.col(f"{tag}_f{i}").isNull()
        if hot:
            keys = facts.sparkSession.createDataFrame(hot, d.select(*[f"{tag}_k{i}" for i in range(len(dim_keys))]).schema)
            # No more members than hot keys, since a key has one member.
            members = d.join(F.broadcast(keys), keys.columns).select(*[F.col(c).alias(f"{tag}_hot{c}") for c in d.columns])
            f = f.join(F.broadcast(members), [F.col(f"{tag}_f{i}") == F.col(f"{tag}_hot{tag}_k{i}")
                                              for i in range(len(dim_keys))], "left")
            missing = missing | F.col(f"{tag}_hot{tag}_id").isNotNull()
        spread = (F.abs(F.xxhash64(*[F.col(c) for c in spread_by])) % NULL_KEY_SPREAD)
        f = f.withColumn(f"{tag}_miss", missing)
        f = f.withColumns({
            f"{tag}_f{i}": F.when(F.col(f"{tag}_miss"), spread.cast(d.schema[f"{tag}_k{i}"].dataType)
                                   if d.schema[f"{tag}_k{i}"].dataType.typeName() != "date"
                                   else F.date_add(F.lit("1970-01-01").cast("date"), spread.cast("int")))
                              .otherwise(F.col(f"{tag}_f{i}"))
            for i in range(len(dim_keys))})
        d = d.withColumn(f"{tag}_dmiss", F.lit(False))
        cond = [F.col(f"{tag}_miss") == F.col(f"{tag}_dmiss")] + [
            F.col(f"{tag}_f{i}") == F.col(f"{tag}_k{i}") for i in range(len(dim_keys))]
        joined = f.join(d, cond, "left")
        if hot:
            joined = joined.withColumns({c: F.coalesce(F.col(f"{tag}_hot{c}"), F.col(c)) for c in d.columns if c != f"{tag}_dmiss"})
    matched = F.col(f"{tag}_id").isNotNull()
    out = joined.withColumns({
        out_col: F.coalesce(F.col(f"{tag}_id"), F.lit(unknown).cast("long")),
        **{name: F.when(matched, F.col(f"{tag}_c_{name}")).otherwise(F.lit(value).cast(d.schema[f"{tag}_c_{name}"].dataType))
           for name, (_, value) in carry.items()}})
    return out.drop(*[c for c in out.columns if c.startswith(f"{tag}_")])


def lookup_key(facts: DataFrame, dim: DataFrame, spec, fk: str, unknown: int,
               broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Resolve one text dimension role (single or composite key)."""
    fact_keys = [F.nullif(F.col(spec.sources[k]), F.lit("")) for k in spec.keys]
    small = should_broadcast(dim, broadcast_rows)
    hot = {} if small else frequent_keys(facts, {fk: fact_keys})
    return lookup(facts, dim, fact_keys, list(spec.keys), spec.id_col, fk, unknown, small, hot=hot.get(fk, ()))


def lookup_dates(facts: DataFrame, dim_date: DataFrame, roles: Mapping[str, str], date_spec,
                 unknown: int, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                 parse: bool = True) -> DataFrame:
    """Resolve several date roles against the one date dimension."""
    bc = should_broadcast(dim_date, broadcast_rows)
    for fk, src in roles.items():
        key = parse_date(F.col(src)) if parse else F.col(src)
        facts = lookup(facts, dim_date, [key], [date_spec.key], date_spec.id_col, fk, unknown, bc)
    return facts


def lookup_together(facts: DataFrame, dims: Mapping[str, DataFrame], roles: Mapping[str, object],
                    keys: Mapping[str, Sequence[Column]], unknown: Mapping[str, int], spread_by: Sequence[str],
                    carry: Mapping[str, Mapping[str, tuple[str, object]]]) -> DataFrame:
    """Resolve several text dimension roles with one shuffle of ``facts``.

    Only the distinct combinations of keys are joined to one dimension after the other;
    each fact then finds its combination by a digest, which is shorter than the keys.  A missing
    key counts as the unknown member's.
    """
    parts = {fk: [f"_key_{fk}_{i}" for i in range(len(spec.keys))] for fk, spec in roles.items()}
    names = [name for of_role in parts.values() for name in of_role]
    columns = {}
    for fk, spec in roles.items():
        complete = reduce(lambda a, b: a & b, [c.isNotNull() for c in keys[fk]])
        columns |= {name: F.when(complete, c).otherwise(F.lit(spec.unknown[k]))
                    for name, c, k in zip(parts[fk], keys[fk], spec.keys)}
    facts = facts.withColumns(columns)
    found = materialize(facts.select(*names).distinct(), "key-combinations")
    hot = frequent_keys(found, {fk: [F.col(name) for name in of_role] for fk, of_role in parts.items()})
    for fk, spec in roles.items():
        found = lookup(found, dims[spec.table], [F.col(name) for name in parts[fk]], list(spec.keys), spec.id_col, fk,
                       unknown[fk], False, spread_by=names, carry=carry[fk], hot=hot[fk])
    whole = F.base64(row_digest(names))
    found = materialize(found.withColumn("_combination", whole).drop(*names), "resolved-combinations")
    first, *others = roles
    attributes = {fk: (fk, unknown[fk]) for fk in others}
    attributes |= {name: (name, value) for fk in roles for name, (_, value) in carry[fk].items()}
    return lookup(facts, found, [whole], ["_combination"], first, first, unknown[first], False, spread_by=spread_by,
                  carry=attributes, hot=frequent_keys(facts, {first: [whole]})[first]).drop(*names)


def add_amounts(columns: Sequence[str]) -> Column:
    """Sum of amount texts, null when none of them is an amount."""
    parts = [parse_amount(F.col(c), AMOUNT_TYPE) for c in columns]
    total = reduce(lambda a, b: a + b, [F.coalesce(p, F.lit(0).cast(AMOUNT_TYPE)) for p in parts])
    return F.when(F.coalesce(*parts).isNotNull(), total)


def build_fact(staged: DataFrame, dims: Mapping[str, DataFrame], spec: FactSpec, date_spec,
               keep: Iterable[str] = ("src_file", "src_line"),
               broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
               stats: Mapping[str, Mapping[str, int]] | None = None,
               carry: Mapping[str, Sequence[tuple[str, str]]] | None = None) -> DataFrame:
    """One fact per staged row with every foreign key resolved (never null),
    amounts as decimals (malformed text gives null) and text columns copied.

    ``stats`` (member count, bytes and unknown id per dimension, as the member step
    reports them) saves one small query per dimension.  ``carry`` maps a
    foreign key to (output column, member column) pairs to keep the resolved
    member's business keys next to its id.
    """
    carry = {fk: list(pairs) for fk, pairs in (carry or {}).items()}
    keep = list(keep)

    def unknown_of(table, dim, keys, id_col):
        if stats is not None:
            return int(stats[table]["unknown_id"])
        return unknown_id(dim, keys, id_col)

    def small(table, dim):
        if stats is not None:
            return fits_broadcast(stats[table], broadcast_rows)
        return should_broadcast(dim, broadcast_rows)

    dim_date = dims[date_spec.table]
    date_unknown = unknown_of(date_spec.table, dim_date,
                              {date_spec.key: F.to_date(F.lit(date_spec.unknown))}, date_spec.id_col)
    needed = set(spec.date_roles.values()) | set(spec.amount_sources) | set(spec.texts.values())
    for dspec in spec.dimension_roles.values():
        needed |= {dspec.sources[k] for k in dspec.keys}
    facts = staged.select(*keep, *sorted(needed - set(keep)))
    tables = {fk: date_spec.table for fk in spec.date_roles} | {fk: d.table for fk, d in spec.dimension_roles.items()}
    keys = {fk: [parse_date(F.col(src))] for fk, src in spec.date_roles.items()}
    keys |= {fk: [F.nullif(F.col(d.sources[k]), F.lit("")) for k in d.keys] for fk, d in spec.dimension_roles.items()}
    is_small = {table: small(table, dims[table]) for table in dict.fromkeys(tables.values())}
    unknown = {fk: unknown_of(d.table, dims[d.table], {k: d.unknown[k] for k in d.keys}, d.id_col)
               for fk, d in spec.dimension_roles.items()}
    kept_keys = {fk: {name: (col, d.unknown[col]) for name, col in carry.get(fk, [])}
                 for fk, d in spec.dimension_roles.items()}
    together = {fk: d for fk, d in spec.dimension_roles.items() if not is_small[d.table]}
    if len(together) >= SHARED_LOOKUPS:
        facts = lookup_together(facts, dims, together, keys, unknown, keep, kept_keys)
    else:
        together = {}
    hot = frequent_keys(facts, {fk: parts for fk, parts in keys.items()
                                if not is_small[tables[fk]] and fk not in together})
    date_sentinel = F.to_date(F.lit(date_spec.unknown))
    kept_keys |= {fk: {name: (col, date_sentinel) for name, col in carry.get(fk, [])} for fk in spec.date_roles}
    unknown |= dict.fromkeys(spec.date_roles, date_unknown)
    specs = dict.fromkeys(spec.date_roles, date_spec) | dict(spec.dimension_roles)
    # Larger dimensions first: their lookups shuffle the facts, which grow wider with each lookup.
    for fk in sorted(specs, key=lambda role: is_small[tables[role]]):
        if fk not in together:
            dspec = specs[fk]
            names = [dspec.key] if fk in spec.date_roles else list(dspec.keys)
            facts = lookup(facts, dims[dspec.table], keys[fk], names, dspec.id_col, fk, unknown[fk],
                           is_small[dspec.table], spread_by=keep, carry=kept_keys[fk], hot=hot.get(fk, ()))
    carried = [name for pairs in carry.values() for name, _ in pairs]
    return facts.select(
        *keep, *spec.foreign_keys, *carried,
        *[parse_amount(F.col(src), AMOUNT_TYPE).alias(c) for c, src in spec.amounts.items()],
        *[add_amounts(parts).alias(c) for c, parts in spec.sums.items()],
        *[F.col(src).alias(c) for c, src in spec.texts.items()])


def skip_conflicts(facts: DataFrame, stored: DataFrame | None, conflict_key: Sequence[str],
                   order_by: Sequence[str] = ("src_file", "src_line")) -> DataFrame:
    """Insert-or-ignore on ``conflict_key``: keep the first fact per key in
    ``order_by`` order, then drop facts whose key is already stored.

    Rows with a null key part never conflict (as with a unique index).
    """
    conflict_key, order_by = list(conflict_key), list(order_by)
    has_null = F.lit(False)
    for c in conflict_key:
        has_null = has_null | F.col(c).isNull()
    nullable = facts.where(has_null)
    keyed = facts.where(~has_null)
    others = [c for c in facts.columns if c not in conflict_key]
    first = (keyed.groupBy(*conflict_key)
                  .agg(F.min_by(F.struct(*others), F.struct(*order_by)).alias("_row"))
                  .select(*conflict_key, *[F.col(f"_row.{c}").alias(c) for c in others])
                  .select(*facts.columns))
    if stored is not None:
        first = first.join(stored.select(*conflict_key).distinct(), conflict_key, "left_anti")
    return first.unionByName(nullable)
