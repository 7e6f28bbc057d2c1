"""Places and running totals against plain sorting, with one group that holds half of the rows and null keys."""

from collections import defaultdict

from pyspark.sql import functions as F

from tarmac.operators.ranks import running_totals, with_place


def rows(spark):
    group = F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 5 == 0, F.lit(None)).otherwise((F.col("id") % 7).cast("string"))
    return spark.range(3000).select(group.alias("g"), F.xxhash64("id").alias("h"), (F.col("id") % 11).alias("v"))


def by_group(found):
    groups = defaultdict(list)
    for r in sorted(found, key=lambda r: r.h):
        groups[r.g].append(r)
    return groups.values()


def test_places(spark):
    for group in by_group(with_place(rows(spark), ["h"], ["g"]).collect()):
        assert [r.place for r in group] == list(range(len(group)))
    assert sorted(r.place for r in with_place(rows(spark), ["h"]).collect()) == list(range(3000))


def test_running_totals(spark):
    for group in by_group(running_totals(rows(spark), ["h"], {"upto": "v"}, ["g"]).collect()):
        assert [r.upto for r in group] == [sum(x.v for x in group[: i + 1]) for i in range(len(group))]


def test_no_rows(spark):
    none = rows(spark).limit(0)
    assert with_place(none, ["h"], ["g"]).count() == 0
    assert running_totals(none, ["h"], {"upto": "v"}).count() == 0
