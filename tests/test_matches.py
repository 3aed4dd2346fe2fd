"""Rows that are sorted out before a join."""

from keytally.operators.matches import likely_matches


def test_no_match_is_missed(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) as id", "'x' as other")
    keys = rows.where("id % 10 = 0 or id is null").select("id")
    likely = [r.id for r in likely_matches(rows, "id", keys).collect()]
    rest = [r.id for r in likely_matches(rows, "id", keys, others=True).collect()]
    assert set(likely) >= {None, *range(0, 20_000, 10)} and len(likely) < 4000
    assert len(likely) + len(rest) == 20_000 and not set(likely) & set(rest)
    assert likely_matches(rows, "id", keys.limit(0)).count() == 0
