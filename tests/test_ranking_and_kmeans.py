"""Distributed rank and k-means against brute-force versions on made-up amounts."""

import random
from decimal import Decimal as D
from fractions import Fraction


from tillroll.operators.kmeans import assign_clusters, kmeans_1d
from tillroll.operators.ranking import rank_descending, value_counts_ranked


def _amounts(seed, n, distinct):
    rnd = random.Random(seed)
    pool = [D(rnd.randint(0, 10**6)) / 100 for _ in range(distinct)]
    # A heavy tie: a third of the rows share one value.
    return [(i, pool[0] if i % 3 == 0 else rnd.choice(pool)) for i in range(n)]


def test_rank_matches_brute_force_with_heavy_ties_and_nulls(spark):
    data = _amounts(7, 3000, 200) + [(10_000 + i, None) for i in range(5)]
    df = spark.createDataFrame(data, "k bigint, v decimal(38,2)").repartition(7)
    got = {r["k"]: r["rank"] for r in rank_descending(df, "v", buckets=9).collect()}
    values = [v for _, v in data if v is not None]
    for k, v in data:
        expected = len(values) + 1 if v is None else 1 + sum(1 for w in values if w > v)
        assert got[k] == expected


def test_value_counts_ranked_counts(spark):
    data = _amounts(3, 500, 40)
    df = spark.createDataFrame(data, "k bigint, v decimal(38,2)")
    stats = {r["v"]: r for r in value_counts_ranked(df, "v", buckets=5).collect()}
    values = [v for _, v in data]
    for v, r in stats.items():
        assert r["cnt"] == values.count(v)
        assert r["smaller"] == sum(1 for w in values if w < v)
        assert r["greater"] == sum(1 for w in values if w > v)


def _brute_kmeans(values):
    s = sorted(values)
    centers = sorted({Fraction(s[0]), Fraction(s[(len(s) - 1) // 2]), Fraction(s[-1])})
    assign = None
    while True:
        new = [min(range(len(centers)), key=lambda i: (abs(Fraction(v) - centers[i]), i)) for v in values]
        if new == assign:
            return new, centers
        assign = new
        groups = {}
        for v, a in zip(values, assign):
            groups.setdefault(a, []).append(Fraction(v))
        centers = [sum(g) / len(g) for _, g in sorted(groups.items())]
        assign = [sorted(groups).index(a) for a in assign]


def test_kmeans_matches_brute_force(spark):
    rnd = random.Random(11)
    values = [D(rnd.choice([rnd.randint(100, 900), rnd.randint(5000, 9000), rnd.randint(40000, 90000)])) for _ in range(400)]
    values += [values[0]] * 30
    df = spark.createDataFrame(list(enumerate(values)), "k bigint, v decimal(38,2)")
    fixed = df.checkpoint(eager=True)
    thresholds, centers = kmeans_1d(fixed, "v")
    got = {r["k"]: (r["cluster"], r["center"]) for r in assign_clusters(fixed, "v", thresholds, centers).collect()}
    assign, brute_centers = _brute_kmeans(values)
    for k, a in enumerate(assign):
        assert got[k][0] == a
        assert abs(got[k][1] - float(brute_centers[a])) < 1e-6


def test_kmeans_with_two_distinct_values_drops_empty_cluster(spark):
    df = spark.createDataFrame([(i, D(10) if i < 5 else D(20)) for i in range(8)], "k bigint, v decimal(38,2)")
    thresholds, centers = kmeans_1d(df.checkpoint(eager=True), "v")
    assert len(centers) == 2
