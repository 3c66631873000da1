from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starweave.plans import models
from starweave.plans.common import day, text
from starweave.sources.tables import read_table


def test_doubtful_model_beats_the_bar_on_held_out_claims(spark, small, tmp_path):
    path = str(tmp_path / "model")
    scored = models.train_doubtful_claim_model(spark, small, path)
    data = models.doubtful_features(spark, small)
    held = scored.where("held_out").join(data.select("claim_no", "label"), "claim_no")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.70
    assert scored.count() == data.count()
    assert scored.where("score < 0 or score > 1").count() == 0
    again = models.score_doubtful_claims(PipelineModel.load(path), data)
    assert again.count() == scored.count()


def test_investigation_outcome_is_not_a_feature():
    assert "DECISION_FINAL_INVESTIGATION" not in models.DOUBTFUL_CATEGORICAL
    assert "DECISION_FINAL_INVESTIGATION" not in models.DOUBTFUL_NUMERIC


def test_a_coverage_reopened_after_its_last_closure_is_open(spark, tiny):
    def latest(table, claim, date):
        rows = read_table(spark, tiny, table).select(text(claim), text("CODEGARA"), day(date)).collect()
        found = {}
        for claim_no, coverage, when in rows:
            if claim_no and coverage:
                found.setdefault((claim_no, coverage), []).append(when)
        return {k: max((d for d in v if d), default=None) for k, v in found.items()}

    opened = latest("claim_openings", "SINISTRE", "DATE_CREATION_OUVERTURE")
    closed = latest("claim_closures", "NUMESINI", "DATE_CLOTURE")
    again = latest("claim_reopenings", "NUMESINI", "DATE_REOUVERTURE")
    reopened = {k for k in opened if closed.get(k) and again.get(k) and again[k] > closed[k]}
    assert reopened
    open_now = models.settlement_features(spark, tiny).where("not closed").select("claim_no", "CODEGARA").collect()
    assert {tuple(r) for r in open_now} == (opened.keys() - closed.keys()) | reopened


def test_later_payments_and_closures_do_not_change_what_is_learned_from(spark, tiny, tmp_path):
    # Made-up later rows: every payment and closure once more, long after the others.
    for table, date in (("claim_payments", "DATESAIS"), ("claim_closures", "DATE_CLOTURE"),
                        ("claim_reopenings", None), ("claim_openings", None)):
        rows = read_table(spark, tiny, table)
        if date:
            rows = rows.unionByName(rows.withColumns({date: F.lit("9999-12-31"), "MNT_REGLEMENT": F.lit("99999.00")}))
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    plain = lambda df: sorted(map(repr, df.collect()))

    dated = lambda path: models.reopening_features(spark, path).where("closed_on < '9999-12-31'")
    before = plain(dated(tiny))
    assert before and plain(dated(str(tmp_path))) == before

    # Only payments are added here, since a later closure does change the settled amount.
    rows = read_table(spark, tiny, "claim_closures")
    rows.write.mode("overwrite").parquet(f"{tmp_path}/claim_closures.parquet")
    closed = lambda path: models.settlement_features(spark, path).where("closed")
    assert plain(closed(str(tmp_path))) == plain(closed(tiny))
    assert closed(tiny).where("payments_so_far > 0").count() > 0
