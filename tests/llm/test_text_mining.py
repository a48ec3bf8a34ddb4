"""Ranked search, collocations and toxicity, on rows made up for the tests."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

import biotope.llm.collocations as collocations
import biotope.llm.lexical_search as lexical_search
from biotope.llm.collocations import mine_collocations
from biotope.llm.jobs import COLLOCATIONS_SQL, RANKED_SEARCH_SQL
from biotope.llm.lexical_search import search
from biotope.llm.toxicity import score_toxicity
from compare import assert_same_rows

DOCUMENTS = "doc_id long, text string, lang string"


def sql_result(statement, **tables):
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame.toArrow())
    return con.execute(statement).df()


def random_texts(n, seed, words, length):
    """Made-up texts in which frequent and rare words, marks and line ends alternate."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(words)] + ["Été", "ÀB", "naïve", "x-y"]
    for _ in range(n):
        picked = [vocabulary[min(int(draw.expovariate(4 / words)), len(vocabulary) - 1)] for _ in range(draw.randint(0, length))]
        yield "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for w in picked)


def odd_documents():
    texts = [*random_texts(300, 1, 60, 80), "", None, " .\n", "?", "w1 " * 30_000, "w1 w2 w3"]
    rows = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)]
    return rows + [(1000 + i, "Call me now, w1 w2", "en") for i in range(40)]


def test_search_equals_sql(spark):
    docs = spark.createDataFrame(odd_documents(), DOCUMENTS).repartition(5)
    many = " ".join(f"W{i}" for i in range(60)) + " " + " ".join(f"unseen{i}" for i in range(90))
    items = [(1, "w1 w2"), (2, "W50, w51 été"), (3, None), (4, ""), (5, "nowhere"), (6, many), (7, "call"), (7, "call"), (7, "me w9")]
    items = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0))
    want = sql_result(RANKED_SEARCH_SQL, documents=docs, benchmark=items)
    assert {1, 2, 6, 7} == set(want.item_id)
    assert_same_rows(search(docs.withColumn("score", F.lit("x")), items).toPandas(), want)


def test_search_in_blocks_of_queries(spark, monkeypatch):
    docs = spark.createDataFrame(odd_documents(), DOCUMENTS)
    items = spark.createDataFrame([(i, f"w{i} w{i + 3}") for i in range(7)], "item_id long, text string")
    want = search(docs, items).toPandas()
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    assert_same_rows(search(docs, items).toPandas(), want)


def test_search_ranks_repeated_and_unnamed_rows(spark):
    docs = spark.createDataFrame([(None, "sun", "en"), (2, "sun", "en"), (2, "sun", "en"), (5, "moon", "en")], DOCUMENTS)
    items = spark.createDataFrame([(1, "sun")], "item_id long, text string")
    assert [(r["rank"], r.doc_id) for r in search(docs, items).orderBy("rank").collect()] == [(1, 2), (2, 2), (3, None)]


def test_search_of_nothing(spark):
    docs = spark.createDataFrame(odd_documents()[:3], DOCUMENTS)
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize(("top", "frontier"), [(2000, 10_000), (15, 20)])
def test_collocations_equal_sql(spark, monkeypatch, top, frontier):
    """With a small frontier the phrases are found in several rounds."""
    monkeypatch.setattr(collocations, "BUFFER", 5000)
    rows = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(random_texts(500, 4, 14, 60))]
    rows += [(i, "w9 all the best w8. To\tYou all", "en") for i in range(50)] + odd_documents()
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(4).withColumn("f", F.lit(1))
    want = sql_result(COLLOCATIONS_SQL.replace("rank <= 2000", f"rank <= {top}"), documents=docs)
    assert len(want) > 40 and "call me now" in set(want.phrase)
    assert_same_rows(mine_collocations(docs, top, frontier).toPandas(), want)


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "one two", "en")], DOCUMENTS)
    assert mine_collocations(docs).count() == 0
    assert mine_collocations(docs.limit(0)).count() == 0


def labelled_texts():
    """Made-up texts; every fifth holds rude words, and few are labelled."""
    draw = random.Random(2)
    rows, labels = [], []
    for i, text in enumerate(random_texts(1500, 3, 400, 150)):
        rude = i % 5 == 0
        words = text.split(" ") + [draw.choice(["blockhead", "blockheads", "nitwit"]) for _ in range(3 + len(text) // 150)] * rude
        draw.shuffle(words)
        rows.append((i, " ".join(words), "en"))
        if i % 3 == 0:
            labels.append((i, int(rude) if i % 2 else None if not rude else 1))
    return rows, labels


def test_toxicity_of_held_out_texts(spark):
    rows, labels = labelled_texts()
    docs = spark.createDataFrame([*rows, (9000, None, "en"), (9001, "", "en"), (None, "nitwit", "en")], DOCUMENTS).withColumn("toxic", F.lit("x"))
    labels = spark.createDataFrame([*labels, (None, 1), (0, 0)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels, F.col("doc_id") % 4 == 1).toPandas()
    assert len(got) == 1503 and got.score.between(0, 1).all() and got.score.notna().all()
    assert (got.predicted == (got.score >= 0.7)).all()
    tested = got[got.held_out & (got.doc_id < 9000)]
    rude = tested.doc_id % 5 == 0
    assert tested.predicted[rude].mean() > 0.95
    assert tested.predicted[~rude].mean() < 0.01
    assert (got[got.doc_id >= 9000].predicted == 0).all()


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, None, "en")], DOCUMENTS)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert [r.score for r in score_toxicity(docs, known, F.lit(False)).collect()] == [0.0, 0.0]
    assert score_toxicity(docs.limit(0), labels, F.lit(False)).count() == 0
