from starweave.plans.events import load_events
from starweave.sources.warehouse import ParquetWarehouse


def test_brokers_get_their_names_from_either_spelling_of_the_column(spark, tmp_path):
    # Made-up rows: one broker is named in each layout.
    payments = spark.createDataFrame(
        [("b1", "North", "c1", "10.00", "f1", 1, None), ("b1", "North", "c1", "10.00", "f1", 2, None)],
        "CODEINTE string, INTERMADIAIRE string, SINISTRE string, MNT_REGLEMENT string, src_file string, src_line long, src_mtime timestamp")
    closures = spark.createDataFrame(
        [("b2", "South", "c1", "7.50", "f2", 1, None)],
        "CODEINTE string, INTERMEDIAIRE string, NUMESINI string, MNT_RESERVE string, src_file string, src_line long, src_mtime timestamp")
    result = load_events({"claim_payments": payments, "claim_closures": closures}, ParquetWarehouse(spark, str(tmp_path)), "x")
    names = {r["code_intermediaire"]: r["nom_intermediaire"] for r in result.warehouse.read("dim_intermediaire").collect()}
    assert names == {"UNKNOWN": "UNK", "b1": "North", "b2": "South"}
    assert result.report["members_dim_sinistre"] == 2 and result.report["copies_dropped"] == 1
