"""A small folder load worked out by hand: two CSV files of different layouts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starweave.plans.load import load_star, read_claims_folder, read_dimensions
from starweave.plans.star_jobs import NINE_KEYS
from starweave.sources.warehouse import ParquetWarehouse

# Made-up extract rows for the test.
A_CSV = """DATESURV,DATE_OUVERTURE,DATE_CLOTURE,ASSURE,IMMATRICULATION_ASSURE,CODEINTE,INTERMEDIAIRE,LIEUSINI,NUMPOLICE,CODNATSI,CODEGARA,MNT_RESERVE,MNT_REGLEMENT,MOTIF,USER_CLOTURE
2023-01-01,2023-01-02,2023-04-01,Ana Diaz,AA-1,1001,,route,P1,choc,2001,500,450,paid,u1
2023-01-02,2023-01-02,,Ana Diaz,AA-2,1001,Acme,route,P1,vol,2002,300,,open,u2
2023-02-30,2023-04-01,2023-04-01,Bo Li,,1003,Zeta,NA,P2,choc,2001,0,0,void,u1
2023-01-01,2023-01-02,2023-04-01,Ana Diaz,AA-1,1001,,route,P1,choc,2001,500,450,paid,u1
"""
B_CSV = """DATE_SURVENANCE,DATE_OUVERTURE,POLICE,CANAL,CODNATSI,CODEINTE,INTERMADIAIRE,CODEGARA,MNT_REGLEMENT
2023-05-05,2023-05-06,P9,web,vol,1002,Beta,2002,75
"""

FACTS = [
    (2, 3, 4, 2, 2, 2, 2, 2, 2, "500.00", "450.00", "paid", "u1"),
    (3, 3, 1, 3, 2, 2, 2, 3, 3, "300.00", None, "open", "u2"),
    (1, 4, 4, 1, 4, 1, 3, 2, 2, "0.00", "0.00", "void", "u1"),
    (2, 3, 4, 2, 2, 2, 2, 2, 2, "500.00", "450.00", "paid", "u1"),
    (1, 5, 1, 1, 3, 1, 1, 3, 3, None, "75.00", None, None),
]
FACT_COLUMNS = ["fk_date_survenance", "fk_date_ouverture", "fk_date_cloture", "fk_assure", "fk_intermediaire",
                "fk_lieu_survenance", "fk_police", "fk_canal", "fk_garantie", "montant_reserve",
                "montant_reglement", "motif_cloture", "user_cloture"]


@pytest.fixture()
def folder():
    d = tempfile.mkdtemp(prefix="golden-")
    with open(os.path.join(d, "a.csv"), "w", newline="") as f:
        f.write(A_CSV)
    with open(os.path.join(d, "b.CSV"), "w", newline="") as f:
        f.write(B_CSV)
    with open(os.path.join(d, "notes.txt"), "w") as f:
        f.write("not an extract\n")
    return d


def _facts(warehouse):
    rows = warehouse.read("fait_sinistre").select(*FACT_COLUMNS, "load_id").collect()
    out = []
    for r in rows:
        vals = list(r)[:-1]
        vals[9] = None if vals[9] is None else str(vals[9])
        vals[10] = None if vals[10] is None else str(vals[10])
        out.append((tuple(vals), r.load_id))
    return out


def test_golden_folder_load(spark, folder):
    wh = ParquetWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    staged = read_claims_folder(spark, folder)
    report = load_star(staged, wh, "load-1").report
    dims = {k: sorted(tuple(r) for r in v.collect()) for k, v in read_dimensions(wh).items()}
    assert dims["dim_date"] == [
        (1, dt.date(1900, 1, 1), 1900, 1, 1, 1, 1), (2, dt.date(2023, 1, 1), 2023, 1, 1, 1, 7),
        (3, dt.date(2023, 1, 2), 2023, 1, 1, 2, 1), (4, dt.date(2023, 4, 1), 2023, 2, 4, 1, 6),
        (5, dt.date(2023, 5, 6), 2023, 2, 5, 6, 6)]
    assert dims["dim_assure"] == [(1, "UNKNOWN", "UNK"), (2, "Ana Diaz", "AA-1"), (3, "Ana Diaz", "AA-2")]
    assert dims["dim_intermediaire"] == [(1, "UNKNOWN", "UNK"), (2, "1001", None), (3, "1002", None),
                                         (4, "1003", "Zeta")]
    assert dims["dim_lieu_surv"] == [(1, "UNKNOWN", "UNK"), (2, "route", "route")]
    assert dims["dim_police"] == [(1, "UNKNOWN"), (2, "P1"), (3, "P2")]
    assert dims["dim_canal"] == [(1, "UNKNOWN"), (2, "choc"), (3, "vol")]
    assert dims["dim_garantie"] == [(1, "UNKNOWN"), (2, "2001"), (3, "2002")]
    assert sorted(f for f, _ in _facts(wh)) == sorted(FACTS)
    assert report["rows_read"] == 5 and report["facts_written"] == 5

    # A second load under a new load id adds no member and appends the facts again.
    load_star(read_claims_folder(spark, folder), wh, "load-2")
    again = {k: sorted(tuple(r) for r in v.collect()) for k, v in read_dimensions(wh).items()}
    assert again == dims
    assert len(_facts(wh)) == 10

    # Rerunning a load id replaces its own facts.
    load_star(read_claims_folder(spark, folder), wh, "load-2")
    assert len(_facts(wh)) == 10


def test_conflict_key_skips_repeated_facts(spark, folder):
    wh = ParquetWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    r1 = load_star(read_claims_folder(spark, folder), wh, "load-1", conflict_key=NINE_KEYS)
    assert r1.report["facts_attempted"] == 5 and r1.report["facts_written"] == 4
    r2 = load_star(read_claims_folder(spark, folder), wh, "load-2", conflict_key=NINE_KEYS)
    assert r2.report["facts_written"] == 0
    assert len(_facts(wh)) == 4


def test_folder_without_csv_fails(spark):
    d = tempfile.mkdtemp(prefix="empty-")
    with open(os.path.join(d, "x.txt"), "w") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises(Exception):
        read_claims_folder(spark, d).count()


def test_unknown_key_merges_with_sentinel(spark):
    rows = [("f", 1, "UNKNOWN", "Acme")]
    staged = spark.createDataFrame(rows, "src_file string, src_line long, CODEINTE string, INTERMEDIAIRE string")
    for c in ["DATESURV", "DATE_OUVERTURE", "DATE_CLOTURE", "ASSURE", "IMMATRICULATION_ASSURE", "LIEUSINI",
              "NUMPOLICE", "CODNATSI", "CODEGARA", "MNT_RESERVE", "MNT_REGLEMENT", "MOTIF", "USER_CLOTURE"]:
        staged = staged.withColumn(c, F.lit(None).cast("string"))
    staged = staged.withColumn("table_name", F.lit("t"))
    wh = ParquetWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load_star(staged, wh, "l")
    assert [tuple(r) for r in wh.read("dim_intermediaire").collect()] == [(1, "UNKNOWN", "UNK")]
