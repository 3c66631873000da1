import random

from starweave.operators.components import connected_components
from starweave.plans import parties


def brute_force(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 160)]  # a long chain
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    touched = sorted({n for e in edges for n in e})
    assert got == brute_force(edges, touched)


def test_party_linking_is_consistent(spark, tiny):
    rows = parties.link_insured_parties(spark, tiny).collect()
    by_party = {}
    for r in rows:
        by_party.setdefault(r.party, []).append(r)
    for party, members in by_party.items():
        assert party == min(m.claim_no for m in members)
        assert all(m.party_claims == len(members) for m in members)


def test_fuzzy_names_group_slips_but_not_strangers(spark):
    from pyspark.sql import functions as F
    # Made-up names for the test.
    names = ["Jean Dupont", "jean  dupont", " JEAN DUPONT", "Jéan Dupont", "Jean Dupomt", "Jean Dupond",
             "Marie Curie"]
    df = spark.createDataFrame([(n,) for n in names], "ASSURE string")
    keys = {r.ASSURE: r.k for r in df.select("ASSURE", parties.name_key(F.col("ASSURE")).alias("k")).collect()}
    assert len({keys[n] for n in names[:4]}) == 1
    assert keys["Marie Curie"] == "marie curie"


def test_spellings_join_the_leading_one_without_chaining(spark):
    # Made-up name keys with their numbers of rows.
    keys = [("marc martin", 1), ("mark martin", 1), ("mary martin", 1), ("gary martin", 1),
            ("amal idrissi", 50), ("amal idrisi", 2), ("amal idrrissi", 1), ("ama lidrissi", 3), ("amla idrissi", 1),
            ("li", 9), ("lim", 1), ("x", 1), ("y", 1)]
    groups = dict(map(tuple, parties.spelling_groups(spark.createDataFrame(keys, "name_key string, rows long")).collect()))
    assert set(groups) == {k for k, _ in keys}
    assert {k for k, g in groups.items() if g == "amal idrissi"} == {k for k, _ in keys[4:9]}
    assert groups["marc martin"] == groups["mark martin"] != groups["gary martin"] == groups["mary martin"]
    assert groups["lim"] == "li" and groups["x"] != groups["y"]


def test_fuzzy_match_has_one_row_per_name(spark, odd):
    rows = parties.match_insured_names_fuzzy(spark, odd).collect()
    assert rows and len({r.insured_name for r in rows}) == len(rows)
    members = {}
    for r in rows:
        members.setdefault(r.match_group, []).append(r)
    assert all(r.group_names == len(m) for m in members.values() for r in m)
    assert all(any(r.name_key == g for r in m) for g, m in members.items())


MARKERS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def test_party_linking_matches_union_find_over_the_tables(spark, tiny):
    import re
    edges, nodes = [], set()
    for table, (claim, policy, plates) in parties.PARTY_SOURCES.items():
        for r in spark.read.parquet(f"{tiny}/{table}.parquet").select(claim, policy, *plates).collect():
            row_nodes = []
            for kind, v in (("C:", r[0]), ("P:", r[1])):
                if v is not None and v not in MARKERS and v.replace(" ", "") != "":
                    row_nodes.append(kind + v)
            for v in r[2:]:
                if v is not None and v not in MARKERS:
                    token = re.sub(r"[^A-Za-z0-9]", "", v).upper()
                    if token:
                        row_nodes.append("V:" + token)
            nodes.update(row_nodes)
            edges += [(row_nodes[0], n) for n in row_nodes[1:]]
    label = brute_force(edges, sorted(nodes))
    members = {}
    for n, comp in label.items():
        members.setdefault(comp, []).append(n)
    expected = {}
    for comp, ns in members.items():
        claims = sorted(n[2:] for n in ns if n.startswith("C:"))
        for c in claims:
            expected[c] = (claims[0], len(claims), sum(n.startswith("P:") for n in ns),
                           sum(n.startswith("V:") for n in ns))
    got = {r.claim_no: (r.party, r.party_claims, r.party_policies, r.party_plates)
           for r in parties.link_insured_parties(spark, tiny).collect()}
    assert got == expected
