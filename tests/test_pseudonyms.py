import hashlib
import hmac

from pyspark.sql import functions as F

from starweave.plans.pseudonyms import PERSONAL_COLUMNS, keyed_digest, pseudonymize_extracts
from starweave.sources.tables import EXTRACT_TABLES, read_table


def test_keyed_digest_is_a_standard_one(spark):
    # Made-up names and secrets for the test.
    for secret in ("short", "é" * 50):
        for text in ("Amal Idrissi", "", "é\n"):
            got = spark.range(1).select(keyed_digest(F.lit(text), secret)).first()[0]
            assert got == hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()


def test_every_personal_text_is_replaced_and_nothing_else(spark, odd, tmp_path):
    result = pseudonymize_extracts(spark, odd, "made-up secret", str(tmp_path))
    pairs = {}
    count = 0
    for table in EXTRACT_TABLES:
        before, after = read_table(spark, odd, table), read_table(spark, str(tmp_path), table)
        assert before.columns == after.columns
        replaced = [c for c in PERSONAL_COLUMNS if c in before.columns]
        same = before.drop(*replaced, "COMMENTAIRE")
        rest = after.drop(*replaced, "COMMENTAIRE")
        assert same.exceptAll(rest).isEmpty() and rest.exceptAll(same).isEmpty()
        if "COMMENTAIRE" in after.columns:
            assert after.where(F.col("COMMENTAIRE").isNotNull()).isEmpty()
        count += before.count()
        # Copies of a row are equal, so file and line tell which rows belong together.
        a = {(r.src_file, r.src_line): r for r in before.collect()}
        for r in after.collect():
            for c in replaced:
                pairs.setdefault(a[r.src_file, r.src_line][c], set()).add(r[c])
    assert result.count() == count
    assert all(len(p) == 1 for p in pairs.values())
    changed = {t: p for t, (p,) in pairs.items() if t != p}
    assert len(set(changed.values())) == len(changed) and not set(changed.values()) & set(pairs)
    assert all(t is None or not t.strip(" ") or len(t) < 9 for t in pairs if t not in changed)


def test_secrets_decide_the_pseudonyms(spark, tiny, tmp_path):
    def names(secret, folder):
        df = pseudonymize_extracts(spark, tiny, secret, str(tmp_path / folder))
        return {r[0] for r in df.where(F.col("ASSURE").startswith("P")).select("ASSURE").collect()}
    assert names("one", "a") == names("one", "b")
    assert not names("one", "c") & names("two", "d")
    assert not names(None, "e") & names(None, "f")
