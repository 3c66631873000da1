"""Linking records that belong to the same party."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.markers import present
from starweave.functions.text import plate_token
from starweave.operators.components import connected_components
from starweave.session import materialize
from starweave.sources.tables import read_table

# Node kinds; the prefixes sort claims first, so a component's smallest node is
# its smallest claim number whenever it holds a claim.
CLAIM, POLICY, PLATE = "C:", "P:", "V:"

PARTY_SOURCES = {
    "claim_payments": ("SINISTRE", "POLICE", ("IMMATRICULATION_ASSURE",)),
    "claim_reopenings": ("NUMESINI", "NUMPOLICE", ("IMMATRICULATION_ASSURE",)),
    "claim_openings": ("SINISTRE", "POLICE", ("IMMATRICULATION_ASSURE", "IMMATRICULATION_ASSURE_1")),
    "claim_closures": ("NUMESINI", "NUMPOLICE", ("IMMATRICULATION_ASSURE",)),
}


def _node_text(c: str) -> Column:
    v = present(F.col(c))
    return F.when(F.replace(v, F.lit(" "), F.lit("")) != F.lit(""), v)


def party_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge from every node of a row to the row's smallest node."""
    rows = []
    for table, (claim, policy, plates) in PARTY_SOURCES.items():
        t = read_table(spark, tables_dir, table)
        nodes = [F.concat(F.lit(CLAIM), _node_text(claim)), F.concat(F.lit(POLICY), _node_text(policy))]
        nodes += [F.concat(F.lit(PLATE), plate_token(present(F.col(p)))) for p in plates]
        rows.append(t.select(F.filter(F.array(*nodes), lambda x: x.isNotNull()).alias("nodes")))
    rows = reduce(DataFrame.unionByName, rows).where(F.size("nodes") > 0)
    hub = F.array_min("nodes")
    return rows.select(hub.alias("src"), F.explode("nodes").alias("dst")).distinct()


def link_insured_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims sharing a policy or a licence plate, transitively, form one party."""
    comp = connected_components(party_edges(spark, tables_dir))
    kind = F.substring("node", 1, 2)
    sizes = comp.groupBy("component").agg(
        F.count_if(kind == CLAIM).alias("party_claims"),
        F.count_if(kind == POLICY).alias("party_policies"),
        F.count_if(kind == PLATE).alias("party_plates"))
    claims = comp.where(kind == CLAIM)
    return (claims.join(sizes, "component")
                  .select(F.substring("node", 3, 1 << 30).alias("claim_no"),
                          F.substring("component", 3, 1 << 30).alias("party"),
                          "party_claims", "party_policies", "party_plates"))


# Accented Latin letters folded for name matching, each to its base letter.
NAME_FOLD = {
    "à": "a", "á": "a", "â": "a", "ã": "a", "ä": "a", "å": "a", "ç": "c",
    "è": "e", "é": "e", "ê": "e", "ë": "e", "ì": "i", "í": "i", "î": "i", "ï": "i",
    "ñ": "n", "ò": "o", "ó": "o", "ô": "o", "õ": "o", "ö": "o", "ù": "u", "ú": "u",
    "û": "u", "ü": "u", "ý": "y", "ÿ": "y",
}

def name_key(c: Column) -> Column:
    """Case, accent and spacing-insensitive key of a name."""
    folded = F.translate(F.lower(c), "".join(NAME_FOLD), "".join(NAME_FOLD.values()))
    letters = F.regexp_replace(folded, r"[^a-z0-9 ]", " ")
    return F.trim(F.regexp_replace(letters, r" +", " "))


def spelling_groups(keys: DataFrame) -> DataFrame:
    """Give each of the (name_key, rows) spellings a leading one: (name_key, match_group).

    Two spellings are one slip apart when both become the same text by dropping
    at most one letter, spaces aside.  Each round compares spellings through these
    shortened texts, so no pairs are formed.  A spelling more frequent than all its
    neighbours (ties: first in order) leads a group; neighbours whose best choice
    it is join it.  The others try again among themselves.  Every member is thus
    one slip from its leader, and groups do not chain from name to name.
    """
    compact = F.replace(F.col("name_key"), F.lit(" "), F.lit(""))
    shortened = F.transform(F.sequence(F.lit(1), F.length(compact)),
                            lambda i: F.concat(F.substring(compact, 1, i - 1), F.substring(compact, i + 1, 1 << 30)))
    variants = F.filter(F.array_union(F.array(compact), shortened), lambda v: v != "")
    left = materialize(keys.select(F.struct((-F.col("rows")).alias("rank"), "name_key").alias("spelling"),
                                   F.explode(variants).alias("variant")), "spelling-variants")
    grouped = []
    while not left.isEmpty():
        best = left.groupBy("variant").agg(F.min("spelling").alias("leader"))
        choice = materialize(left.join(best, "variant").groupBy("spelling").agg(F.min("leader").alias("leader")),
                             "spelling-leaders")
        leaders = choice.where(F.col("spelling") == F.col("leader")).select("leader")
        grouped.append(choice.join(leaders, "leader", "left_semi"))
        left = materialize(left.join(grouped[-1], "spelling", "left_anti"), "spelling-variants")
    if not grouped:
        return keys.select("name_key", F.col("name_key").alias("match_group"))
    return reduce(DataFrame.unionByName, grouped).select(F.col("spelling.name_key").alias("name_key"),
                                                         F.col("leader.name_key").alias("match_group"))


def match_insured_names_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group insured names that differ only by case, spacing, accents or one
    typing slip (a letter missing, extra, wrong or two letters swapped).

    One row per distinct name text: insured_name, name_key, match_group (the key
    of its group's leading spelling), group_names (distinct names in the group),
    rows (rows with this name).  Names without any Latin letter or digit are left out.
    """
    names = reduce(DataFrame.unionByName, [
        read_table(spark, tables_dir, t).select(present(F.col("ASSURE")).alias("insured_name"))
        for t in ("claim_reopenings", "claim_openings", "claim_closures")])
    names = (names.where(F.col("insured_name").isNotNull())
                  .groupBy("insured_name").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("name_key", name_key(F.col("insured_name")))
                  .where(F.col("name_key") != F.lit("")))
    groups = spelling_groups(names.groupBy("name_key").agg(F.sum("rows").alias("rows")))
    named = names.join(groups, "name_key")
    sizes = named.groupBy("match_group").agg(F.count(F.lit(1)).alias("group_names"))
    return named.join(sizes, "match_group").select("insured_name", "name_key", "match_group",
                                                   "group_names", "rows")
