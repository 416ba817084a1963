"""URL rules and nearest neighbours against brute force, with odd rows."""

import numpy as np

from voltlake.llm import neighbours, url_filter

RULES = {"org/": "allow", "a.org/es/": "block", "a.org/en/1": "block", "com/de/": "block"}


def test_url_rules(spark):
    urls = ["http://A.org/es/x?y", "https://b.a.org/en/12#z", "http://a.org/es", "http://xa.org/es/", None,
            "no url", "http://c.com/de/1", "http://c.com/fr/", "http://a.org?x=/es/", "x://", "http://org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert [found[k]["rule"] for k in range(len(urls))] == [
        "a.org/es/", "a.org/en/1", "org/", "org/", None, None, "com/de/", None, None, None, "org/"]
    assert {k for k in found if found[k]["verdict"] == "block"} == {0, 1, 6}
    assert (found[0]["host"], found[0]["path"]) == ("a.org", "/es/x")
    assert url_filter.judge_urls(pages.limit(0), RULES).collect() == []


def test_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) high", "xxhash64(id, 1) low", "id % 37 = 0 listed")
    cascade = url_filter.build_cascade(keys.where("listed"), keys)
    assert len(cascade.levels) > 1
    rows = keys.toPandas()
    assert (cascade.listed(rows["high"].to_numpy(), rows["low"].to_numpy()) == rows["listed"]).all()


def test_nearest_equal_brute_force(spark):
    order = np.random.default_rng(4)
    vectors = order.normal(size=(300, 16)).astype(np.float32)
    vectors[7] = vectors[100] = vectors[20]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [rows[5], (900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [None] * 16),
             (1300, [1.0, 2.0]), (None, [1.0] * 16), (1400, [])]
    table = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = neighbours.find_nearest(table.where("vec_id % 100 = 0"), table, block=64).collect()
    exact = vectors.astype(float)
    for query in (0, 100, 200):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        wanted = [k for k in np.lexsort((np.arange(300), distance)) if k != query][:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [vec_id for _, vec_id, _ in got] == wanted
        assert np.allclose([score for _, _, score in got], distance[wanted], rtol=1e-12)
    assert {r["query_id"] for r in found} == {0, 100, 200}
    assert neighbours.find_nearest(table.limit(0), table).collect() == []
