import tempfile

import pytest

from starweave.functions.amounts import amount_malformed, parse_amount
from starweave.plans.load import MalformedInputError, load_star, resolved_load, stage_claims
from starweave.plans.star_jobs import load_claims_flat_file
from starweave.sources.warehouse import ParquetWarehouse, path_exists

COLUMNS = ("NUMESINI string, CODNATSI string, NUMPOLICE string, DATESURV string, ASSURESP string, "
           "LIEUSINI string, CODEINTE string, INTERMEDIAIRE string, ASSURE string, IMMATRICULATION_ASSURE string, "
           "DATE_OUVERTURE string, DATE_CLOTURE string, USER_CLOTURE string, CODEGARA string, MNT_RESERVE string, "
           "MNT_REGLEMENT string, MOTIF string, src_file string, src_line long")


def closures(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_clean_flat_file_keeps_markers_as_real_keys(spark):
    # Made-up closure rows for the test.
    rows = [("1", "NA", "P1", "2023-01-05", "0", "route", "4417", "Acme", "Ana", "AB-1", "03/04/2023",
             "2023-04-10 08:00:00", "u1", "G1", "100", "-20.5", "ok", "f.csv", 1),
            ("2", "vol", None, None, "0", "NA", None, None, "Bo", None, "2023-02-01", None, None, "G2", None, "7",
             None, "f.csv", 2)]
    wh = ParquetWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    staged = stage_claims({"claim_closures": closures(spark, rows)}, markers=())
    result = load_star(staged, wh, "flat", strict=True, tables=["claim_closures"])
    got = {r.src_line: r for r in resolved_load(result).collect()}
    assert got[1].libelle_canal == "NA" and got[2].code_lieusini == "NA"
    assert str(got[1].date_ouverture) == "2023-03-04" and str(got[1].date_cloture) == "2023-04-10"
    assert got[2].numero_police == "UNKNOWN" and got[2].nom_assure == "UNKNOWN" and got[2].immatriculation == "UNK"
    assert str(got[1].montant_reglement) == "-20.50"


def test_malformed_flat_file_fails_before_any_member_or_fact(spark):
    rows = [("1", "x", "P1", "n/d", "0", "r", "1", "A", "Ana", "AB", "2023-01-01", None, "u", "G", "1", "2",
             "m", "f.csv", 1)]
    wh = ParquetWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    staged = stage_claims({"claim_closures": closures(spark, rows)}, markers=())
    with pytest.raises(MalformedInputError):
        load_star(staged, wh, "flat", strict=True, tables=["claim_closures"])
    assert not path_exists(spark, wh.path("fait_sinistre"))
    assert not path_exists(spark, wh.path("dim_police"))


def test_loads_the_stored_flat_file(spark, tiny):
    rows = load_claims_flat_file(spark, tiny)
    assert rows.count() == spark.read.parquet(f"{tiny}/claims_flat_file.parquet").count()
    assert rows.where("code_intermediaire IS NULL OR date_survenance IS NULL").isEmpty()


def test_amounts_with_a_line_break_or_too_many_digits_are_malformed(spark):
    values = [("12",), ("12\n",), ("1" * 17,), (None,), ("12345678901234.5",)]
    rows = spark.createDataFrame(values, "v string").select(amount_malformed("v"), parse_amount("v").isNull()).collect()
    assert [tuple(r) for r in rows] == [(False, False), (True, True), (True, True), (False, True), (False, False)]


def test_large_dimensions_resolve_rows_with_any_lineage(spark):
    # A made-up closure row whose lineage is a workbook cell range, not a file line.
    rows = [("1", "x", None, "2023-01-05", "0", "r", "1", "A", "Ana", "AB", "2023-01-01", None, "u", "G", "1", "2",
             "m", "f.csv", 1)]
    staged = stage_claims({"claim_closures": closures(spark, rows)})
    staged = staged.withColumnsRenamed({"src_file": "book", "src_line": "row_no"})
    wh = ParquetWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    result = load_star(staged, wh, "01", broadcast_rows=0, lineage=("book", "row_no"))
    assert [r.numero_police for r in resolved_load(result).collect()] == ["UNKNOWN"]


def test_load_ids_are_texts(spark):
    wh = ParquetWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for load_id, n in (("1", 1), ("01", 5)):
        wh.replace_partition(spark.range(n), "t", "load_id", load_id)
    assert wh.read_partition("t", "load_id", "1").count() == 1
    assert wh.read("t").where("load_id = '01'").count() == 5
