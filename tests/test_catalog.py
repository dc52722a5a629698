"""The product catalog and the figures on product pages, against plain versions."""

import itertools
import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlens.operators import catalog as operators
from reviewlens.plans import catalog
from reviewlens.sources import versions
from reviewlens.sources.schemas import META_LINES, METADATA
from reviewlens.sources.tables import read_metadata, read_reviews


def rows(df):
    return sorted(json.dumps(r.asDict(recursive=True), sort_keys=True) for r in df.collect())


def product(asin, **values):
    return tuple({"asin": asin, **values}.get(name) for name in METADATA.fieldNames())


def test_refresh_replaces_delivered_products(spark, tmp_path):
    stored = spark.createDataFrame(
        [product("A", title="old", price=1.0), product("A", title="older"), product("B", title="b"), product("B", title="b"), product("a")],
        METADATA,
    )
    lines = ["{'asin': 'A', 'title': 'first'}", " ", "{'asin': 'A', 'price': 2, 'salesRank': {'Books': 3}}", "{'asin': 'C'", "{'title': 'x'}",
             "{'asin': 'D', 'unknown': 1}", ""]
    delivery = spark.createDataFrame(list(enumerate(lines)), META_LINES)
    merged, rejects = catalog.refresh_catalog(spark, stored, delivery, str(tmp_path / "shop"))
    want = [product("A", price=2.0, salesRank={"Books": 3}), product("B", title="b"), product("B", title="b"), product("a"), product("D")]
    assert rows(merged) == rows(spark.createDataFrame(want, METADATA))
    assert sorted(r.line_no for r in rejects.collect()) == [3, 4]

    again, _ = catalog.refresh_catalog(spark, merged, delivery, str(tmp_path / "shop"))
    assert rows(again) == rows(merged)
    assert versions.current_path(spark, str(tmp_path / "shop/catalog")) in again.inputFiles()[0]


def test_a_stopped_run_leaves_the_old_version(spark, tmp_path):
    table = str(tmp_path / "table")
    assert versions.current_path(spark, table) is None
    first = versions.publish(spark.range(3), table)

    def fail(batches):
        yield from batches
        raise ValueError("stopped midway")

    with pytest.raises(Exception, match="stopped midway"):
        versions.publish(spark.read.parquet(first).mapInArrow(fail, "id long"), table)
    assert versions.current_path(spark, table) == first and spark.read.parquet(first).count() == 3
    assert versions.publish(spark.read.parquet(first).where("id > 0"), table) == versions.current_path(spark, table) != first


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_product_pages(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    reviews, seen = defaultdict(list), set()
    for r in sorted(read_reviews(spark, folder).collect(), key=lambda r: r.row_id):
        if (values := tuple(r[c] for c in r.__fields__ if c != "row_id")) not in seen:
            seen.add(values)
            reviews[r.asin].append(r)
    meta = defaultdict(set)
    for m in read_metadata(spark, folder).collect():
        meta[m.asin].add(repr((m.title, m.price, m.imUrl)))
    pages = catalog.product_page_table(spark, folder).collect()
    assert len(pages) == len(meta)
    for page in pages:
        own = reviews.get(page.asin, [])
        rated = [r.overall for r in own if r.overall is not None]
        assert repr((page.title, page.price, page.imUrl)) in meta[page.asin]
        assert page.reviews == len(own) and page.star_counts == dict(Counter(rated))
        assert page.avg_rating == (pytest.approx(sum(rated) / len(rated)) if rated else None)
        own.sort(key=lambda r: (r.unixReviewTime is not None, r.unixReviewTime or 0, r.row_id), reverse=True)
        assert [tuple(r) for r in page.latest_reviews] == [
            (r.row_id, r.overall, r.reviewerName, r.summary, r.reviewText) for r in own[:10]
        ]
