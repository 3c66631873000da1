"""Reports on how claims are handled, over small made-up extracts."""

from decimal import Decimal

from starweave.plans import reports

LINEAGE = {"src_file": "f.csv", "src_mtime": None}


def write(spark, tiny, folder, table, rows):
    """Rows of an extract with its stored columns; what a row leaves out is null."""
    schema = spark.read.parquet(f"{tiny}/{table}.parquet").schema
    full = [tuple({**LINEAGE, "src_line": i, **row}.get(c) for c in schema.names) for i, row in enumerate(rows, 1)]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{table}.parquet")


def test_paths_from_opening_to_closing(spark, tiny, tmp_path):
    paid = lambda claim, day: {"SINISTRE": claim, "DATESAIS": day}
    write(spark, tiny, tmp_path, "claim_openings", [
        {"SINISTRE": c, "DATE_CREATION_OUVERTURE": "2024-01-01"} for c in ("A", "A", "B", " ", "NA", None)])
    write(spark, tiny, tmp_path, "claim_payments", [
        paid("A", "2024-01-03"), paid("A", "2024-01-05"), paid("A", "n/d"), paid("B", "2024-01-02"), paid("C", "2024-02-01"),
        paid("D", "2024-03-01"), paid("D", "2024-03-04")])
    write(spark, tiny, tmp_path, "claim_closures", [{"NUMESINI": c, "DATE_CLOTURE": "2024-01-05"} for c in "AB"])
    write(spark, tiny, tmp_path, "claim_reopenings", [{"NUMESINI": "B", "DATE_REOUVERTURE": "2024-01-05"}])
    found = {tuple(r) for r in reports.claim_process_paths(spark, str(tmp_path)).collect()}
    assert found == {("OPENED>PAID>CLOSED", 1, 4.0), ("OPENED>PAID>CLOSED>REOPENED", 1, 4.0), ("PAID", 2, 1.5)}


def test_payments_approved_by_their_own_clerk(spark, tiny, tmp_path):
    users = [("ann", "ANN ", "bob"), ("ann", "bob", " Ann"), ("cid", "bob", "Bob"), ("x", "x", "X"), ("a", "b", "c"),
             (None, None, "a"), ("NA", "NA", "b"), (" ", " ", " "), (None, "bob", "bob")]
    rows = [{"UTILSAIS": a, "UTILVALI": b, "UTILSIGN": c, "SINISTRE": str(i), "MNT_REGLEMENT": "10.5"}
            for i, (a, b, c) in enumerate(users)]
    # A copy and two payments that never took place.
    rows += [rows[0], {**rows[3], "STATUT_REG": "REJETE"}, {**rows[3], "STATUT_REG": "ANNULE"}]
    write(spark, tiny, tmp_path, "claim_payments", rows)
    found = sorted(tuple(r)[2:] for r in reports.self_approved_payments(spark, str(tmp_path)).collect())
    amount = Decimal("10.50")
    assert found == [("0", "ANN", True, True, False, amount), ("1", "ANN", True, False, True, amount),
                     ("2", "BOB", False, True, True, amount), ("3", "X", True, True, True, amount),
                     ("8", "BOB", False, True, True, amount)]
