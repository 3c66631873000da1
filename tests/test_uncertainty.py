import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.plans.reports import chain_ladder_reserves, dated_payments
from starweave.plans.uncertainty import draw_weights, estimate_reserve_uncertainty, triangle_reserves


def test_weights_are_poisson_and_independent():
    claims = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 5000)
    weights = draw_weights(claims, 300)
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.02
    correlations = np.corrcoef(weights[:60])
    assert np.abs(correlations - np.eye(60)).max() < 0.3
    assert (draw_weights(claims[::-1], 300)[::-1] == weights).all()


def test_spread_equals_drawing_claims_with_replacement(spark, tiny):
    found = {r["occ_year"]: r for r in estimate_reserve_uncertainty(spark, tiny, draws=1500).collect()}
    reserves = {r["occ_year"]: r["reserve"] for r in chain_ladder_reserves(spark, tiny).collect()}
    assert {y: r["reserve"] for y, r in found.items()} == reserves
    claim = F.coalesce(F.when(F.trim("SINISTRE").isin("", "NA", "N/A", "n/a", "null", "NULL", "nan", "None", "#N/A"), None)
                        .otherwise(F.col("SINISTRE")), F.concat("src_file", "src_line"))
    rows = dated_payments(spark.read.parquet(f"{tiny}/claim_payments.parquet"), 2025, claim.alias("claim")).toPandas()
    first = min(reserves)
    number, claims = rows["claim"].factorize()
    paid = np.zeros((len(claims), 2026 - first, 2026 - first))
    np.add.at(paid, (number, rows["occ_year"] - first, rows["dev_year"]), rows["amt"].astype(float))
    assert triangle_reserves(paid.sum(axis=0)) == pytest.approx([reserves.get(y, 0) for y in range(first, 2026)], abs=1e-3)
    rng = np.random.default_rng(2)
    draws = np.array([triangle_reserves(np.tensordot(np.bincount(rng.integers(0, len(claims), len(claims)), minlength=len(claims)),
                                                     paid, 1)) for _ in range(1500)])
    for year, row in found.items():
        drawn = draws[:, year - first]
        assert row["std_error"] == pytest.approx(drawn.std(), rel=0.15, abs=1e-6)
        for name, low, high in (("low", 2.5, 7.5), ("high", 92.5, 97.5)):
            assert np.percentile(drawn, low) - 1e-6 <= row[name] <= np.percentile(drawn, high) + 1e-6
