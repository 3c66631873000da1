import pytest
from pyspark.sql import functions as F

from starweave.plans import corrections
from starweave.plans.corrections import load_corrections, stored_facts
from starweave.plans.load import load_star, resolved_columns
from starweave.plans.star_jobs import claims_staged
from starweave.sources.warehouse import ParquetWarehouse


def rows(df):
    return sorted(tuple(map(str, r)) for r in df.select(*resolved_columns()).collect())


def facts(warehouse):
    return sorted(map(str, warehouse.read("fait_sinistre").select("montant_reglement", "motif_cloture").collect()))


@pytest.fixture
def deliveries(spark, tiny):
    staged = claims_staged(spark, tiny)
    name = F.xxhash64("src_file") % 3
    old, late, new = (staged.where(name == F.lit(n)) for n in (0, 1, 2))
    # Made-up corrections: every other line is gone, and the rest has a new reason.
    fixed = late.unionByName(new).where("src_line % 2 = 1").withColumn("MOTIF", F.lit("corrected"))
    return old, late, fixed


def test_corrected_files_replace_their_earlier_facts(spark, deliveries, tmp_path, monkeypatch):
    old, late, fixed = deliveries
    warehouse, plain = (ParquetWarehouse(spark, str(tmp_path / n)) for n in ("star", "plain"))
    load_star(old, warehouse, "01")
    load_star(late, warehouse, "02")
    ids = {(r["nom_assure"], r["immatriculation"]): r["id"] for r in warehouse.read("dim_assure").collect()}
    before = facts(warehouse)

    # A run that fails before the exchange leaves the earlier facts.
    with monkeypatch.context() as broken:
        broken.setattr(corrections, "materialize", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_corrections(fixed, warehouse, "03")
    assert facts(warehouse) == before

    report = load_corrections(fixed, warehouse, "03").collect()
    assert {r["load_id"] for r in report} == {"02", "03"}
    assert sum(r["facts_removed"] for r in report) == late.count()
    assert sum(r["facts_written"] for r in report) == fixed.count()
    load_star(old.unionByName(fixed), plain, "all")
    expected = rows(stored_facts(plain, "all"))
    for _ in range(2):
        stored = [stored_facts(warehouse, n) for n in ("01", "02", "03")]
        assert rows(stored[0].unionByName(stored[1]).unionByName(stored[2])) == expected
        assert facts(warehouse) == facts(plain)
        load_corrections(fixed, warehouse, "03")
    now = {(r["nom_assure"], r["immatriculation"]): r["id"] for r in warehouse.read("dim_assure").collect()}
    assert ids.items() <= now.items()
