"""Business reports over the claim extracts.

Every report is one declarative plan: column pruning and the lenient readers are
applied at the scan, aggregations combine partially before their shuffle, and
windows are partitioned by a business key, never over the whole table.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.plans.common import SUM_TYPE, amount, day, month_start, text, total
from starweave.plans.quality import dedupe_extract
from starweave.session import materialize
from starweave.sources.tables import layout_columns, read_table

AS_OF = "2025-12-28"
LAST_DEVELOPMENT_YEAR = 2025


def paid_by_broker_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and amounts paid per broker code and entry month."""
    p = read_table(spark, tables_dir, "claim_payments")
    rows = p.select(text("CODEINTE").alias("CODEINTE"), month_start(day("DATESAIS")).alias("pay_month"),
                    amount("MNT_REGLEMENT").alias("amt"),
                    text("MNT_REGLEMENT").alias("raw"))
    return rows.groupBy("CODEINTE", "pay_month").agg(
        F.count(F.lit(1)).alias("payments"),
        total(F.col("amt")).alias("paid"),
        F.coalesce(total(F.when(F.col("amt") < 0, F.col("amt"))), F.lit(0).cast(SUM_TYPE)).alias("recoveries"),
        F.count_if(F.col("raw").isNotNull() & F.col("amt").isNull()).alias("malformed_amounts"))


def reserve_and_paid_by_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserve, paid and paid-to-reserve ratio per coverage code on closed claims."""
    c = read_table(spark, tables_dir, "claim_closures")
    agg = c.groupBy(text("CODEGARA").alias("CODEGARA")).agg(
        F.count(F.lit(1)).alias("closures"),
        total(amount("MNT_RESERVE")).alias("reserve"),
        total(amount("MNT_REGLEMENT")).alias("paid"))
    ratio = F.when(F.col("reserve") != 0, F.col("paid").cast("double") / F.col("reserve").cast("double"))
    return agg.withColumn("paid_ratio", ratio)


def open_claims_aging(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Claims still open at ``as_of`` by age band since their first opening."""
    o = read_table(spark, tables_dir, "claim_openings")
    c = read_table(spark, tables_dir, "claim_closures")
    r = read_table(spark, tables_dir, "claim_reopenings")
    opened = (o.select(text("SINISTRE").alias("claim_no"), day("DATE_CREATION_OUVERTURE").alias("d"))
               .where(F.col("claim_no").isNotNull())
               .groupBy("claim_no").agg(F.min("d").alias("first_opened")))
    closed = (c.select(text("NUMESINI").alias("claim_no"), day("DATE_CLOTURE").alias("d"))
               .where(F.col("claim_no").isNotNull())
               .groupBy("claim_no").agg(F.max("d").alias("last_closed")))
    reopened = (r.select(text("NUMESINI").alias("claim_no"), day("DATE_REOUVERTURE").alias("d"))
                 .where(F.col("claim_no").isNotNull())
                 .groupBy("claim_no").agg(F.max("d").alias("last_reopened")))
    status = (opened.join(closed.withColumn("has_closure", F.lit(True)), "claim_no", "left")
                    .join(reopened, "claim_no", "left"))
    is_open = (F.col("has_closure").isNull()
               | F.coalesce(F.col("last_reopened") > F.col("last_closed"), F.lit(False)))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("first_opened"))
    band = (F.when(F.col("first_opened").isNull(), "undated")
             .when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 365, "91-365")
             .otherwise("over_365"))
    return (status.where(is_open).groupBy(band.alias("age_band"))
                  .agg(F.countDistinct("claim_no").alias("open_claims")))


def closure_lag_by_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from opening to closing per coverage code in the closures extract."""
    c = read_table(spark, tables_dir, "claim_closures")
    lags = (c.select(text("CODEGARA").alias("CODEGARA"),
                     F.datediff(day("DATE_CLOTURE"), day("DATE_OUVERTURE")).alias("lag"))
             .where(F.col("lag").isNotNull()))
    return lags.groupBy("CODEGARA").agg(
        F.count(F.lit(1)).alias("rows_with_lag"),
        F.avg("lag").alias("avg_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lag)").cast("int").alias("p90_days"),
        F.max("lag").cast("int").alias("max_days"),
        F.count_if(F.col("lag") < 0).alias("negative_lags"))


def top_policies_by_paid(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` policies with the largest total paid (a top-k report).

    Each task keeps its own top ``k`` before the final merge, so only ``k`` rows
    per task reach the last step.
    """
    p = read_table(spark, tables_dir, "claim_payments")
    per_policy = (p.select(text("POLICE").alias("POLICE"), amount("MNT_REGLEMENT").alias("amt"))
                   .where(F.col("POLICE").isNotNull())
                   .groupBy("POLICE")
                   .agg(total(F.col("amt")).alias("paid"), F.count(F.lit(1)).alias("payments"))
                   .where(F.col("paid").isNotNull()))
    top = per_policy.orderBy(F.col("paid").desc(), F.col("POLICE").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("paid").desc(), F.col("POLICE").asc()))
    return top.select(rank.cast("int").alias("rank"), "POLICE", "paid", "payments")


def reopening_rate_by_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of closed claim coverages that were reopened, per coverage code."""
    def pairs(name):
        t = read_table(spark, tables_dir, name)
        return (t.select(text("NUMESINI").alias("claim_no"), text("CODEGARA").alias("CODEGARA"))
                 .na.drop(how="any").distinct())
    closed = pairs("claim_closures")
    reopened = pairs("claim_reopenings").withColumn("reopened", F.lit(1))
    both = closed.join(reopened, ["claim_no", "CODEGARA"], "left")
    return (both.groupBy("CODEGARA")
                .agg(F.count(F.lit(1)).alias("closed"), F.count("reopened").alias("reopened"))
                .withColumn("reopen_rate", F.col("reopened") / F.col("closed")))


def claim_lifecycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lifecycle line per claim number across the four extracts.

    The extracts are stacked as (claim, event) rows and grouped once, instead of
    joining four per-claim aggregates.
    """
    def events(name, claim_col, opened=None, closed=None, reopened=None, paid=False):
        t = read_table(spark, tables_dir, name)
        return t.select(
            text(claim_col).alias("claim_no"),
            (day(opened) if opened else F.lit(None).cast("date")).alias("opened"),
            (day(closed) if closed else F.lit(None).cast("date")).alias("closed"),
            (day(reopened) if reopened else F.lit(None).cast("date")).alias("reopened"),
            F.lit(1 if paid else 0).alias("payment"),
            (amount("MNT_REGLEMENT") if paid else F.lit(None).cast("decimal(18,2)")).alias("amt"))
    rows = (events("claim_openings", "SINISTRE", opened="DATE_CREATION_OUVERTURE")
            .unionByName(events("claim_payments", "SINISTRE", paid=True))
            .unionByName(events("claim_closures", "NUMESINI", closed="DATE_CLOTURE"))
            .unionByName(events("claim_reopenings", "NUMESINI", reopened="DATE_REOUVERTURE"))
            .where(F.col("claim_no").isNotNull()))
    agg = rows.groupBy("claim_no").agg(
        F.min("opened").alias("first_opened"),
        F.max("closed").alias("last_closed"),
        F.countDistinct("reopened").alias("reopenings"),
        F.sum("payment").cast("long").alias("payments"),
        total(F.col("amt")).alias("paid"),
        F.max("reopened").alias("_last_reopened"))
    status = F.when(F.col("last_closed").isNull()
                    | F.coalesce(F.col("_last_reopened") > F.col("last_closed"), F.lit(False)),
                    "OPEN").otherwise("CLOSED")
    return agg.withColumn("status", status).drop("_last_reopened")


def _distinct_pairs(spark, tables_dir, sources, key_cols, value_cols):
    parts = []
    for name, key_col, value_col in sources:
        t = read_table(spark, tables_dir, name)
        parts.append(t.select(text(key_col).alias(key_cols), text(value_col).alias(value_cols),
                              F.lit(name).alias("table_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.na.drop(how="any", subset=[key_cols, value_cols])


def broker_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker codes seen with two or more distinct names across the extracts.

    Rows are first reduced to distinct (code, name) pairs with their row counts,
    so a busy broker contributes one row per name variant.
    """
    rows = _distinct_pairs(spark, tables_dir, [
        ("claim_payments", "CODEINTE", "INTERMADIAIRE"),
        ("claim_reopenings", "CODEINTE", "INTERMEDIAIRE"),
        ("claim_openings", "CODEINTE", "INTERMADIAIRE"),
        ("claim_closures", "CODEINTE", "INTERMEDIAIRE")], "CODEINTE", "name")
    pairs = rows.groupBy("CODEINTE", "name").agg(F.count(F.lit(1)).alias("n"))
    per_code = pairs.groupBy("CODEINTE").agg(
        F.sort_array(F.collect_list("name")).alias("names"),
        F.count(F.lit(1)).cast("int").alias("name_count"),
        F.sum("n").cast("long").alias("rows"))
    return per_code.where(F.col("name_count") >= 2)


def insured_with_many_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insured names linked to two or more licence plates."""
    rows = _distinct_pairs(spark, tables_dir, [
        ("claim_openings", "ASSURE", "IMMATRICULATION_ASSURE"),
        ("claim_closures", "ASSURE", "IMMATRICULATION_ASSURE"),
        ("claim_reopenings", "ASSURE", "IMMATRICULATION_ASSURE")], "ASSURE", "plate")
    pairs = rows.select("ASSURE", "plate").distinct()
    per_name = pairs.groupBy("ASSURE").agg(F.sort_array(F.collect_list("plate")).alias("plates"),
                                           F.count(F.lit(1)).cast("int").alias("plate_count"))
    return per_name.where(F.col("plate_count") >= 2)


def cross_extract_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose policy number differs between extracts."""
    rows = _distinct_pairs(spark, tables_dir, [
        ("claim_payments", "SINISTRE", "POLICE"),
        ("claim_reopenings", "NUMESINI", "NUMPOLICE"),
        ("claim_openings", "SINISTRE", "POLICE"),
        ("claim_closures", "NUMESINI", "NUMPOLICE")], "claim_no", "policy").distinct()
    per_claim = rows.groupBy("claim_no").agg(
        F.sort_array(F.collect_set("policy")).alias("policies"),
        F.sort_array(F.collect_set("table_name")).alias("extracts"))
    return per_claim.where(F.size("policies") >= 2)


def monthly_paid_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly paid per coverage code with a running total over that code's months."""
    p = read_table(spark, tables_dir, "claim_payments")
    monthly = (p.select(text("CODEGARA").alias("CODEGARA"), month_start(day("DATESAIS")).alias("pay_month"),
                        amount("MNT_REGLEMENT").alias("amt"))
                .where(F.col("pay_month").isNotNull())
                .groupBy("CODEGARA", "pay_month")
                .agg(F.coalesce(total(F.col("amt")), F.lit(0).cast(SUM_TYPE)).alias("paid")))
    running = Window.partitionBy("CODEGARA").orderBy("pay_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_paid", F.sum("paid").over(running).cast(SUM_TYPE))


def paid_share_by_nature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount paid per claim-nature code and its share of all parsed payments."""
    p = read_table(spark, tables_dir, "claim_payments")
    rows = p.select(text("CODNATSI").alias("CODNATSI"), amount("MNT_REGLEMENT").alias("amt"))
    per_code = rows.groupBy("CODNATSI").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(total(F.col("amt")), F.lit(0).cast(SUM_TYPE)).alias("paid"))
    grand = per_code.agg(F.sum("paid")).head()[0] or Decimal(0)
    share = (F.col("paid").cast("double") / F.lit(float(grand))) if grand else F.lit(None).cast("double")
    return per_code.withColumn("paid_share", share)


def payment_approval_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waits between payment entry, validation and signature, per validating user."""
    p = read_table(spark, tables_dir, "claim_payments")
    rows = p.select(text("UTILVALI").alias("UTILVALI"),
                    F.datediff(day("DATEVALI"), day("DATESAIS")).alias("e2v"),
                    F.datediff(day("DATESIGN"), day("DATEVALI")).alias("v2s"))
    return rows.groupBy("UTILVALI").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count("e2v").alias("validated"),
        F.avg("e2v").alias("avg_entry_to_validation"),
        F.count("v2s").alias("signed"),
        F.avg("v2s").alias("avg_validation_to_signature"),
        F.max("e2v").cast("int").alias("max_entry_to_validation"))


def handler_workload_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closures per handler and month, with the handler's dense rank in the month."""
    c = read_table(spark, tables_dir, "claim_closures")
    monthly = (c.select(month_start(day("DATE_CLOTURE")).alias("close_month"),
                        text("USER_CLOTURE").alias("USER_CLOTURE"))
                .where(F.col("close_month").isNotNull())
                .groupBy("close_month", "USER_CLOTURE").agg(F.count(F.lit(1)).alias("closures")))
    w = Window.partitionBy("close_month").orderBy(F.col("closures").desc())
    return monthly.withColumn("rank", F.dense_rank().over(w).cast("int"))


def payments_after_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows entered after their claim's latest closing date."""
    p = read_table(spark, tables_dir, "claim_payments")
    c = read_table(spark, tables_dir, "claim_closures")
    closed = (c.select(text("NUMESINI").alias("claim_no"), day("DATE_CLOTURE").alias("d"))
               .where(F.col("claim_no").isNotNull() & F.col("d").isNotNull())
               .groupBy("claim_no").agg(F.max("d").alias("closed_on")))
    pays = (p.select("src_file", "src_line", text("SINISTRE").alias("claim_no"), day("DATESAIS").alias("pay_date"))
             .where(F.col("claim_no").isNotNull() & F.col("pay_date").isNotNull()))
    late = pays.join(closed, "claim_no").where(F.col("pay_date") > F.col("closed_on"))
    return late.select("src_file", "src_line", "claim_no", "pay_date", "closed_on",
                       F.datediff("pay_date", "closed_on").cast("int").alias("days_after"))


def reserve_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial against current reserve per coverage code in the openings extract."""
    o = read_table(spark, tables_dir, "claim_openings")
    zero = F.lit(0).cast("decimal(18,2)")
    a = {c: F.coalesce(amount(c), zero) for c in ("MONTANT_RESERVE_DEBUT_P", "MONTANT_RESERVE_DEBUT_H",
                                                   "MONTANT_RESERVE_P", "MONTANT_RESERVE_H")}
    rows = o.select(text("CODEGARA").alias("CODEGARA"),
                    (a["MONTANT_RESERVE_DEBUT_P"] + a["MONTANT_RESERVE_DEBUT_H"]).alias("initial"),
                    (a["MONTANT_RESERVE_P"] + a["MONTANT_RESERVE_H"]).alias("current"))
    agg = rows.groupBy("CODEGARA").agg(F.count(F.lit(1)).alias("openings"),
                                       total(F.col("initial")).alias("initial_reserve"),
                                       total(F.col("current")).alias("current_reserve"))
    return agg.withColumn("change", (F.col("current_reserve") - F.col("initial_reserve")).cast(SUM_TYPE))


def reconcile_payments_to_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of individual payments against the paid amount on the claim coverage's
    last closure row (latest closing date, undated rows first, then file and line)."""
    c = read_table(spark, tables_dir, "claim_closures")
    p = read_table(spark, tables_dir, "claim_payments")
    last = (c.select(text("NUMESINI").alias("claim_no"), text("CODEGARA").alias("CODEGARA"),
                     amount("MNT_REGLEMENT").alias("amt"),
                     F.struct(day("DATE_CLOTURE").alias("d"), "src_file", "src_line").alias("o"))
             .na.drop(how="any", subset=["claim_no", "CODEGARA"])
             .groupBy("claim_no", "CODEGARA").agg(F.max_by("amt", "o").alias("closure_paid")))
    paid = (p.select(text("SINISTRE").alias("claim_no"), text("CODEGARA").alias("CODEGARA"),
                     amount("MNT_REGLEMENT").alias("amt"))
             .na.drop(how="any", subset=["claim_no", "CODEGARA"])
             .groupBy("claim_no", "CODEGARA").agg(total(F.col("amt")).alias("payments_paid")))
    both = last.join(paid, ["claim_no", "CODEGARA"], "left")
    payments_paid = F.coalesce(F.col("payments_paid"), F.lit(0).cast(SUM_TYPE))
    return both.select("claim_no", "CODEGARA", F.col("closure_paid").cast("decimal(18,2)"),
                       payments_paid.alias("payments_paid"),
                       (payments_paid - F.col("closure_paid")).cast(SUM_TYPE).alias("difference"))


def policy_period_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opened claims whose occurrence date lies outside the policy's period."""
    o = read_table(spark, tables_dir, "claim_openings")
    rows = o.select("src_file", "src_line", "SINISTRE", "POLICE",
                    day("DATE_SURVENANCE").alias("occurred"), day("DATE_EFFET_POLICE").alias("policy_start"),
                    day("DATE_FIN_POLICE").alias("policy_end"))
    bad = rows.where(F.col("occurred").isNotNull() & F.col("policy_start").isNotNull()
                     & F.col("policy_end").isNotNull()
                     & ((F.col("occurred") < F.col("policy_start")) | (F.col("occurred") > F.col("policy_end"))))
    outside = F.when(F.col("occurred") < F.col("policy_start"),
                     F.datediff("policy_start", "occurred")).otherwise(F.datediff("occurred", "policy_end"))
    return bad.withColumn("days_outside", outside.cast("int"))


def declaration_delay_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between occurrence and declaration per declaration channel."""
    o = read_table(spark, tables_dir, "claim_openings")
    rows = (o.select(text("CANAL").alias("CANAL"),
                     F.datediff(day("DATEDECL"), day("DATE_SURVENANCE")).alias("delay"))
             .where(F.col("delay").isNotNull()))
    return rows.groupBy("CANAL").agg(
        F.count(F.lit(1)).alias("declared"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        (F.count_if(F.col("delay") > 30) / F.count(F.lit(1))).alias("late_share"),
        F.count_if(F.col("delay") < 0).alias("negative"))


def doubtful_flag(c: str = "TYPE_SINISTRE_DOUTEUX"):
    v = text(c)
    return (v.isNotNull() & (F.replace(v, F.lit(" "), F.lit("")) != F.lit("")) & (v != F.lit("NON")))


def doubtful_claims_by_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of opened claims flagged as doubtful, per broker code."""
    o = read_table(spark, tables_dir, "claim_openings")
    rows = (o.select(text("SINISTRE").alias("claim_no"), text("CODEINTE").alias("CODEINTE"),
                     doubtful_flag().alias("flag"))
             .where(F.col("claim_no").isNotNull()))
    claims = rows.groupBy("claim_no").agg(F.max(F.col("flag").cast("int")).alias("doubtful"))
    pairs = rows.select("CODEINTE", "claim_no").distinct()
    per_code = (pairs.join(claims, "claim_no")
                     .groupBy("CODEINTE")
                     .agg(F.count(F.lit(1)).alias("claims"), F.sum("doubtful").cast("long").alias("doubtful")))
    return per_code.withColumn("doubtful_share", F.col("doubtful") / F.col("claims"))


def dated_payments(payments: DataFrame, last_year: int, *keep: Column) -> DataFrame:
    """(occ_year, dev_year, amt) and ``keep`` of the payments that a triangle counts."""
    rows = payments.select(day("DATE_SURVENANCE").alias("occ"), day("DATESAIS").alias("pay"),
                           amount("MNT_REGLEMENT").alias("amt"), *keep)
    rows = rows.withColumns({"occ_year": F.year("occ"), "dev_year": F.year("pay") - F.year("occ")})
    return rows.where(F.col("occ_year").isNotNull() & F.col("pay").isNotNull() & F.col("amt").isNotNull()
                      & (F.col("dev_year") >= 0) & (F.col("pay") <= F.lit(f"{last_year}-12-31").cast("date"))).drop("occ", "pay")


def paid_development_triangle(spark: SparkSession, tables_dir: str,
                              last_year: int = LAST_DEVELOPMENT_YEAR) -> DataFrame:
    """Cumulative paid triangle by occurrence year and development year."""
    kept = dated_payments(read_table(spark, tables_dir, "claim_payments"), last_year)
    cells = kept.groupBy("occ_year", "dev_year").agg(total(F.col("amt")).alias("paid"))
    grid = (kept.select("occ_year").distinct()
                .where(F.col("occ_year") <= last_year)
                .select("occ_year", F.explode(F.sequence(F.lit(0), F.lit(last_year) - F.col("occ_year")))
                        .alias("dev_year")))
    tri = grid.join(cells, ["occ_year", "dev_year"], "left").withColumn(
        "paid", F.coalesce(F.col("paid"), F.lit(0).cast(SUM_TYPE)))
    w = Window.partitionBy("occ_year").orderBy("dev_year").rowsBetween(Window.unboundedPreceding, 0)
    return tri.select(F.col("occ_year").cast("int"), F.col("dev_year").cast("int"), "paid",
                      F.sum("paid").over(w).cast(SUM_TYPE).alias("cumulative_paid"))


def chain_ladder_reserves(spark: SparkSession, tables_dir: str,
                          last_year: int = LAST_DEVELOPMENT_YEAR) -> DataFrame:
    """Chain-ladder ultimate and outstanding reserve per occurrence year."""
    triangle = materialize(paid_development_triangle(spark, tables_dir, last_year), "paid-triangle")
    return chain_ladder(triangle, last_year)


def chain_ladder(tri: DataFrame, last_year: int) -> DataFrame:
    """Carry each occurrence year of a cumulative triangle to its ultimate value.

    The development factors (one per development year, a bounded handful) are
    combined on the driver.
    """
    nxt = tri.select("occ_year", (F.col("dev_year") - 1).alias("dev_year"),
                     F.col("cumulative_paid").alias("next_paid"))
    pairs = tri.join(nxt, ["occ_year", "dev_year"])
    sums = {r["dev_year"]: (r["cur"], r["nxt"]) for r in
            pairs.groupBy("dev_year").agg(F.sum("cumulative_paid").alias("cur"),
                                          F.sum("next_paid").alias("nxt")).collect()}
    factors = {j: (float(n) / float(c) if c else 1.0) for j, (c, n) in sums.items()}
    tail = {}
    for j in sorted(factors, reverse=True):
        tail[j] = factors[j] * tail.get(j + 1, 1.0)
    tail_map = F.create_map(*[x for j, f in sorted(tail.items()) for x in (F.lit(j), F.lit(f))]) \
        if tail else F.create_map().cast("map<int,double>")
    latest = tri.where(F.col("dev_year") == F.lit(last_year) - F.col("occ_year"))
    factor = F.coalesce(F.try_element_at(tail_map, F.col("dev_year")), F.lit(1.0))
    out = latest.select(F.col("occ_year").cast("int"), F.col("dev_year").cast("int").alias("latest_dev"),
                        F.col("cumulative_paid").cast("double").alias("latest_paid"),
                        (F.col("cumulative_paid").cast("double") * factor).alias("ultimate"))
    return out.withColumn("reserve", F.col("ultimate") - F.col("latest_paid"))


def monthly_claim_inventory(spark: SparkSession, tables_dir: str, first_month: str = "2019-01-01",
                            last_month: str = "2025-12-01") -> DataFrame:
    """Claims opened, closed and reopened per month, and claims open at its end.

    A claim changes between open and closed only in months with an event of its
    own, so the inventory is the running total of these changes.
    """
    events = []
    for table, claim, column, kind in (("claim_openings", "SINISTRE", "DATE_CREATION_OUVERTURE", "opening"),
                                       ("claim_closures", "NUMESINI", "DATE_CLOTURE", "closing"),
                                       ("claim_reopenings", "NUMESINI", "DATE_REOUVERTURE", "reopening")):
        dates = read_table(spark, tables_dir, table).select(text(claim).alias("claim"), day(column).alias("on"))
        dates = dates.where("claim IS NOT NULL AND on IS NOT NULL")
        if kind == "opening":
            dates = dates.groupBy("claim").agg(F.min("on").alias("on"))
        events.append(dates.withColumn("kind", F.lit(kind)))
    latest = [F.max(F.when(F.col("kind") == k, F.col("on"))).alias(k) for k in ("opening", "closing", "reopening")]
    months = (events[0].unionByName(events[1]).unionByName(events[2])
              .groupBy("claim", month_start(F.col("on")).alias("month")).agg(*latest))
    claim = Window.partitionBy("claim")
    history = claim.orderBy("month")
    so_far = lambda kind: F.max(kind).over(history)
    is_open = so_far("opening").isNotNull() & (so_far("closing").isNull()
                                               | F.coalesce(so_far("reopening") > so_far("closing"), F.lit(False)))
    changes = (months.withColumn("_claim_opening", F.max("opening").over(claim)).where("_claim_opening IS NOT NULL")
                     .withColumn("_open", is_open.cast("int"))
                     .withColumn("_change", F.col("_open") - F.coalesce(F.lag("_open").over(history), F.lit(0))))
    by_month = changes.groupBy("month").agg(F.count("opening").alias("opened"), F.count("closing").alias("closed"),
                                            F.count("reopening").alias("reopened"), F.sum("_change").alias("_change"))
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.lit(first_month).cast("date"), F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # One row per month from here on.
    running = F.sum(F.coalesce("_change", F.lit(0))).over(Window.orderBy("month"))
    return (by_month.join(calendar, "month", "full").withColumn("open_at_end", running)
                    .where(F.col("month").between(first_month, last_month))
                    .select("month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("opened", "closed", "reopened")],
                            F.col("open_at_end").cast("long").alias("open_at_end")))


def suspected_double_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of one amount for one claim and coverage that occur more than once,
    whole-row copies of a payment not counted."""
    p = read_table(spark, tables_dir, "claim_payments")
    paid = amount("MNT_REGLEMENT")
    rows = (p.where((paid > 0) & text("SINISTRE").isNotNull() & text("CODEGARA").isNotNull()
                    & ~F.coalesce(F.col("STATUT_REG").isin("REJETE", "ANNULE"), F.lit(False)))
             .select(*layout_columns(p)).distinct())
    return (rows.groupBy("SINISTRE", "CODEGARA", paid.alias("amount"))
                .agg(F.count(F.lit(1)).alias("payments"), F.min(day("DATESAIS")).alias("first_entered"),
                     F.max(day("DATESAIS")).alias("last_entered"))
                .where("payments > 1")
                .select("SINISTRE", "CODEGARA", "amount", "payments",
                        (F.col("amount") * (F.col("payments") - 1)).cast(SUM_TYPE).alias("excess"),
                        "first_entered", "last_entered"))


# Names of a claim's events, in their order on one day.
CLAIM_EVENTS = (("OPENED", "claim_openings", "SINISTRE", "DATE_CREATION_OUVERTURE"),
                ("PAID", "claim_payments", "SINISTRE", "DATESAIS"),
                ("CLOSED", "claim_closures", "NUMESINI", "DATE_CLOTURE"),
                ("REOPENED", "claim_reopenings", "NUMESINI", "DATE_REOUVERTURE"))


def claim_process_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ways that claims take from event to event, how many take each and for how long.

    Repeated events of a claim on one day count once, so a claim with many
    payments stays a short list of days.
    """
    def events(order, name, table, claim, date):
        rows = read_table(spark, tables_dir, table).select(
            text(claim).alias("claim_no"), day(date).alias("d"), F.lit(order).alias("ord"), F.lit(name).alias("event"))
        return rows.where((F.trim("claim_no") != "") & F.col("d").isNotNull())

    steps = reduce(DataFrame.unionByName, [events(i, *e) for i, e in enumerate(CLAIM_EVENTS)]).distinct()
    claims = steps.groupBy("claim_no").agg(F.array_sort(F.collect_list(F.struct("d", "ord", "event"))).alias("steps"),
                                           F.date_diff(F.max("d"), F.min("d")).alias("days"))
    changes = F.filter("steps", lambda s, i: (i == 0) | (s["event"] != F.get("steps.event", i - 1)))
    paths = claims.select(F.array_join(F.transform(changes, lambda s: s["event"]), ">").alias("path"), "days")
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("claims"), F.median("days").alias("median_days"))


def self_approved_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that one person entered, validated or signed in more than one role."""
    payments = dedupe_extract(read_table(spark, tables_dir, "claim_payments"))
    payments = payments.where(~F.coalesce(F.col("STATUT_REG").isin("REJETE", "ANNULE"), F.lit(False)))
    user = lambda c: F.nullif(F.upper(F.trim(text(c))), F.lit(""))
    roles = {"entered": "UTILSAIS", "validated": "UTILVALI", "signed": "UTILSIGN"}
    named = payments.select("src_file", "src_line", text("SINISTRE").alias("claim_no"),
                            *[user(c).alias(role) for role, c in roles.items()], amount("MNT_REGLEMENT").alias("amount"))
    # Of three users two are equal, or none.
    same = F.when(F.col("entered").isin(F.col("validated"), F.col("signed")), F.col("entered")).when(
        F.col("validated") == F.col("signed"), F.col("validated"))
    return named.withColumn("user_id", same).where(F.col("user_id").isNotNull()).select(
        "src_file", "src_line", "claim_no", "user_id",
        *[F.coalesce(F.col(role) == F.col("user_id"), F.lit(False)).alias(role) for role in roles], "amount")
