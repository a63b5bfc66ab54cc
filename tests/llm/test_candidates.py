"""Which texts the near-duplicate join puts in one candidate group."""

from shoplens.llm.jaccard import FEW, candidate_links

COLUMNS = "token long, node long, n int, place int"


def links(spark, rows):
    return {tuple(sorted(row)) for row in candidate_links(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_one_shingle_shared_by_chance_connects_nothing(spark):
    chain = [row for i in range(30) for row in ((i, i, 100, 12), (i, i + 1, 100, 15))]
    assert links(spark, chain) == set()


def test_pairs_that_may_be_similar_stay(spark):
    rows = [(t, node, 100, t) for t in range(12) for node in (1, 2)]  # 12 shared, 88 to follow
    shorter = [(50, 3, 100, 0), (50, 4, 80, 0)]  # the shorter may lie within the longer
    assert links(spark, rows + shorter) == {(1, 2), (3, 4)}


def test_a_shingle_of_many_texts_connects_them(spark):
    assert links(spark, [(7, node, 100, 20) for node in range(FEW + 1)]) == {(0, node) for node in range(1, FEW + 1)}
