from decimal import Decimal

from pyspark.sql import functions as F

from geotally.functions import rates as R


def test_filing_rate_whole_and_cents(spark):
    rows = [(1, 8), (23, 40), (5, 0), (0, None), (1, None), (3, 2), (1, 3), (1, 32), (0, 0)]
    df = spark.createDataFrame(rows, "n long, r int")
    out = df.select("n", "r", R.filing_rate_whole("n", "r").alias("w"),
                    R.filing_rate_cents("n", "r").alias("c")).collect()
    got = {(r.n, r.r): (r.w, r.c) for r in out}
    assert got[(1, 8)][0] == 13
    assert got[(23, 40)][0] == 58
    assert got[(5, 0)] == (0, Decimal("0.00"))
    assert got[(0, None)] == (0, Decimal("0.00"))
    assert got[(1, None)] == (None, None)
    assert got[(3, 2)][0] == 150
    assert got[(1, 3)][1] == Decimal("33.33")
    assert got[(1, 32)][1] == Decimal("3.13")
    assert got[(0, 0)][0] == 0


def test_filing_rate_matches_exact_half_up(spark):
    rows = [(n, r) for r in range(1, 120) for n in range(0, r + 3)]
    df = spark.createDataFrame(rows, "n long, r int")
    out = df.select("n", "r", R.filing_rate_whole("n", "r").alias("w"),
                    R.filing_rate_cents("n", "r").alias("c")).collect()
    for row in out:
        if row.n == 0:
            assert row.w == 0
            continue
        exact = Decimal(100 * row.n) / Decimal(row.r)
        assert row.w == int(exact.quantize(Decimal("1"), rounding="ROUND_HALF_UP"))
        assert row.c == exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def test_renter_rate_branches_and_ties_to_even(spark):
    rows = [(7, 1), (5, 3), (17, 23), (0, 4), (4, 0), (0, 0), (None, 4), (0, None), (None, 0)]
    df = spark.createDataFrame(rows, "o int, r int")
    out = df.select("o", "r", R.renter_rate("o", "r").alias("rate"),
                    R.households("o", "r").alias("h"), R.populated("o", "r").alias("p")).collect()
    got = {(r.o, r.r): r.rate for r in out}
    assert got == {(7, 1): 12, (5, 3): 38, (17, 23): 57, (0, 4): 100, (4, 0): 0, (0, 0): 0,
                   (None, 4): None, (0, None): 0, (None, 0): 0}
    pop = {(r.o, r.r): r.p for r in out}
    assert pop[(None, 4)] is True and pop[(0, None)] is None and pop[(0, 0)] is False


def test_block_group_id_trim_order(spark):
    df = spark.createDataFrame([("000201", "1"), ("000000", "0"), (" 00100", "2")], "t string, b string")
    out = df.select(R.block_group_id("t", "b", trim_first=True).alias("first"),
                    R.block_group_id("t", "b", trim_first=False).alias("after")).collect()
    assert [(r.first, r.after) for r in out] == [("2011", "2011"), ("0", ""), (" 001002", " 001002")]
