"""Text search from the stored index, and recommendations on held-out reviews."""

import random
from collections import defaultdict

from reviewlens.operators import search


def test_a_search_reads_only_its_words(spark, tmp_path):
    """The index is written twice; the second one answers."""
    texts = ["Old book", "a book, a BOOK", "", None, "naïve story", "story story book"]
    reviews = spark.createDataFrame([(i, "p", t) for i, t in enumerate(texts)], "row_id long, asin string, reviewText string")
    search.write_index(reviews.where("row_id = 0"), str(tmp_path))
    assert [r.row_id for r in search.search(spark, str(tmp_path), ["Book book"]).collect()] == [0]
    search.write_index(reviews, str(tmp_path))
    found = search.search(spark, str(tmp_path), ["story", "book old", "nothing", "!"])
    got = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r.rank):
        got[r.search].append(r.row_id)
    assert got == {"story": [5, 4], "book old": [0, 1, 5]}
    assert "PushedFilters: [In(word" in found._jdf.queryExecution().executedPlan().toString()


def test_words_are_counted_without_a_shuffle(spark):
    texts = {1: "b a B c-a b", 2: "", 3: None, 4: "--", 5: "one"}
    reviews = spark.createDataFrame([(i, "p", t) for i, t in texts.items()], "row_id long, asin string, reviewText string")
    counts = search.word_counts(reviews)
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    got = sorted(map(tuple, counts.select("row_id", "word", "tf", "length").collect()))
    assert got == [(1, "a", 2, 6), (1, "b", 3, 6), (1, "c", 1, 6), (5, "one", 1, 1)]
    assert sorted(r.row_id for r in counts.where("first").collect()) == [1, 5]
