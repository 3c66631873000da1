import re
from collections import defaultdict

import pytest
from starweave.plans.load import resolved_load
from starweave.plans.star_jobs import full_load, integrity_checks
from starweave.plans.upkeep import purge_expired

PARTS = {"dim_assure": ("nom_assure", "immatriculation"), "dim_intermediaire": ("code_intermediaire", None),
         "dim_lieu_surv": ("code_lieusini", None), "dim_police": ("numero_police", None),
         "dim_canal": ("libelle_canal", None), "dim_garantie": ("code_garantie", None)}
UNKNOWN = {("UNKNOWN", None), ("UNKNOWN", "UNK")}


@pytest.fixture
def star(spark, tiny):
    return full_load(spark, tiny)


def facts_by_member(result):
    counts, closed = defaultdict(int), defaultdict(set)
    for row in resolved_load(result).collect():
        for table, (one, two) in PARTS.items():
            member = table, row[one], row[two] if two else None
            counts[member] += 1
            closed[member].add(str(row["date_cloture"]))
    return counts, closed


def amounts(warehouse):
    return sorted(map(str, warehouse.read("fait_sinistre").select("montant_reserve", "montant_reglement", "fk_date_cloture").collect()))


def broken(warehouse):
    return [tuple(r) for r in integrity_checks(warehouse).collect() if r[-1]]


def test_parties_go_when_all_their_claims_closed_long_ago(star):
    counts, closed = facts_by_member(star)
    before = amounts(star.warehouse)
    found = purge_expired(star.warehouse, "2022-06-01").collect()
    assert {r["dimension_name"] for r in found} == {"dim_assure", "dim_police"}
    for r in found:
        member = r["dimension_name"], r["key_1"], r["key_2"]
        expired = member[1:] not in UNKNOWN and all("1900-01-01" != d < "2022-06-01" for d in closed[member])
        assert r["deleted"] == expired and r["facts_before"] == counts[member]
        assert member[1:] in UNKNOWN or r["facts_after"] == (0 if expired else counts[member])
    assert any(r["deleted"] for r in found)
    for table in ("dim_assure", "dim_police"):
        assert sum(r["facts_before"] - r["facts_after"] for r in found if r["dimension_name"] == table) == 0
    assert amounts(star.warehouse) == before and not broken(star.warehouse)
    again = purge_expired(star.warehouse, "2022-06-01").collect()
    assert not any(r["deleted"] for r in again) and len(again) == sum(not r["deleted"] for r in found)
