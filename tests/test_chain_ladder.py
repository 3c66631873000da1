import pytest

from starweave.plans.reports import chain_ladder


def test_chain_ladder_on_a_hand_worked_triangle(spark):
    # Factors: (150 + 240) / (100 + 200) = 1.3 after year 0, 165 / 150 = 1.1 after year 1.
    cells = [(2020, 0, 100), (2020, 1, 150), (2020, 2, 165), (2021, 0, 200), (2021, 1, 240), (2022, 0, 300)]
    tri = spark.createDataFrame(cells, "occ_year int, dev_year int, cumulative_paid int")
    got = {r.occ_year: (r.latest_dev, r.latest_paid, r.ultimate, r.reserve) for r in chain_ladder(tri, 2022).collect()}
    assert got == {2020: (2, 165.0, pytest.approx(165), pytest.approx(0)),
                   2021: (1, 240.0, pytest.approx(264), pytest.approx(24)),
                   2022: (0, 300.0, pytest.approx(429), pytest.approx(129))}
