"""How far chain-ladder reserves could be off, by redrawing the claims.

Each claim enters a draw as often as a Poisson number with mean one says, which
follows from the claim and the draw alone.  So all draws are summed in one pass over
the claims, in whatever order and wherever they lie.  Scaled to the number of claims
there are, such a draw acts like one with replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.plans.common import text
from starweave.plans.reports import LAST_DEVELOPMENT_YEAR, chain_ladder_reserves, dated_payments
from starweave.sources.tables import read_table

DRAWS = 1000
SEED = 1
ROWS_AT_ONCE = 2000
# Up to how many times a claim may come: a greater number has a chance below 1e-19.
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


def draw_weights(claims: np.ndarray, draws: int) -> np.ndarray:
    """How often each claim (a 64-bit hash) enters each draw."""
    # Mixes claim and draw until every bit depends on both.
    x = claims.view(np.uint64)[:, None] + (np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return np.searchsorted(POISSON, (x >> np.uint64(11)) * 2.0 ** -53, side="right")


def draw_sums(cells: DataFrame, draws: int) -> DataFrame:
    """(occ_year, dev_year, draw, cents) from (claim, occ_year, dev_year, cents)."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One row of totals for each cell of the triangle, whatever the number of claims.
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[begin:begin + ROWS_AT_ONCE]
                drawn = draw_weights(part["claim"].to_numpy(), draws) * part["cents"].to_numpy()[:, None]
                for cell, rows in part.reset_index(drop=True).groupby(["occ_year", "dev_year"]).indices.items():
                    totals[cell] = totals.get(cell, 0) + drawn[rows].sum(axis=0)
        for (occ_year, dev_year), cents in totals.items():
            yield pd.DataFrame({"occ_year": occ_year, "dev_year": dev_year, "draw": np.arange(draws), "cents": cents})

    sums = cells.mapInPandas(add, "occ_year int, dev_year int, draw int, cents long")
    return sums.groupBy("occ_year", "dev_year", "draw").agg(F.sum("cents").alias("cents"))


def triangle_reserves(paid: np.ndarray) -> np.ndarray:
    """Reserve of each year from what it paid in each development year.

    Row ``y`` counts up to column ``len(paid) - 1 - y``.
    """
    years = len(paid)
    cumulative = paid.cumsum(axis=1)
    ultimate = 1.0
    reserves = np.zeros(years)
    for dev in range(years - 1, -1, -1):
        known = cumulative[:years - 1 - dev]
        if len(known) and known[:, dev].sum():
            ultimate *= known[:, dev + 1].sum() / known[:, dev].sum()
        latest = cumulative[years - 1 - dev, dev]
        reserves[years - 1 - dev] = latest * ultimate - latest
    return reserves


def estimate_reserve_uncertainty(spark: SparkSession, tables_dir: str, draws: int = DRAWS, seed: int = SEED,
                                 last_year: int = LAST_DEVELOPMENT_YEAR) -> DataFrame:
    """Chain-ladder reserve per occurrence year with the spread over random redraws of the claims."""
    number = text("SINISTRE")
    # A payment without a claim number is a claim of its own.
    claim = F.when(F.trim(number) != "", F.xxhash64(F.lit(seed), number)).otherwise(
        F.xxhash64(F.lit(seed), "src_file", "src_line"))
    rows = dated_payments(read_table(spark, tables_dir, "claim_payments"), last_year, claim.alias("claim"))
    rows = rows.where(F.col("occ_year") <= last_year)
    cells = rows.groupBy("claim", "occ_year", "dev_year").agg(F.sum(F.col("amt") * 100).cast("long").alias("cents"))
    # The claims themselves are counted in a cell of their own.
    counted = rows.select("claim").distinct().select("claim", F.lit(0).alias("occ_year"), F.lit(0).alias("dev_year"),
                                                     F.lit(1).cast("long").alias("cents"))
    sums = draw_sums(cells.unionByName(counted), draws)

    def reserves(draw: pd.DataFrame) -> pd.DataFrame:
        of_claims = draw["occ_year"] == 0
        claims, draw = draw.loc[of_claims, "cents"].sum(), draw[~of_claims]
        if draw.empty:
            return pd.DataFrame({"occ_year": [], "drawn": [], "claims": []})
        first = draw["occ_year"].min()
        paid = np.zeros((last_year - first + 1,) * 2)
        paid[draw["occ_year"] - first, draw["dev_year"]] = draw["cents"] / 100
        return pd.DataFrame({"occ_year": np.arange(first, last_year + 1), "drawn": triangle_reserves(paid), "claims": claims})

    # Every draw has a row for each cell, drawn or not, and there are few cells.
    drawn = sums.groupBy("draw").applyInPandas(reserves, "occ_year int, drawn double, claims double")
    scaled = drawn.select("occ_year", F.when(
        F.col("claims") > 0, F.col("drawn") * counted.count() / F.col("claims")).otherwise(0.0).alias("drawn"))
    spread = scaled.groupBy("occ_year").agg(F.stddev("drawn").alias("std_error"), F.percentile("drawn", F.lit(0.05)).alias("low"),
                                            F.percentile("drawn", F.lit(0.95)).alias("high"))
    known = chain_ladder_reserves(spark, tables_dir, last_year).select("occ_year", "reserve")
    return known.join(spread, "occ_year")
