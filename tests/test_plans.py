"""Plan shape: the column-expression jobs stay in the JVM, filters reach the
scan, and the TF-IDF query tokenises the reviews once."""

import pytest

from reviewlens.plans import correlation, terms

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        correlation.avg_review_length,
        correlation.price_length_correlation,
        correlation.price_length_correlation_nonnull,
        correlation.corr,
        terms.term_counts,
        terms.term_frequency,
        terms.inverse_document_frequency,
        terms.top_k,
    ],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_pruned_and_pushed_scan(spark, sf0001):
    plan = correlation.price_length_correlation(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(asin)" in plan
    assert "ReadSchema: struct<asin:string,reviewText:string>" in plan
    assert "ReadSchema: struct<asin:string,price:double>" in plan


def final_plan_lines(plan: str) -> list[str]:
    """Plan lines without the "Initial Plan" parts of adaptive plans."""
    out, skip_deeper_than = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-|"))
        if skip_deeper_than is not None:
            if depth > skip_deeper_than:
                continue
            skip_deeper_than = None
        if "== Initial Plan ==" in line:
            skip_deeper_than = line.index("== Initial Plan ==") - 3
            continue
        out.append(line)
    return out


@pytest.mark.parametrize(
    "job",
    [
        terms.top_k,
        terms.exact_tfidf,
        terms.top_terms_per_product,
        terms.top_terms_by_idf,
        terms.join_multi_key,
        terms.window_partition_count,
        terms.corpus_statistics,
    ],
)
def test_tfidf_tokenises_once(spark, sf0001, job):
    df = job(spark, sf0001)
    df.collect()
    lines = final_plan_lines(df._jdf.queryExecution().executedPlan().toString())
    # Jobs over stored counts have tokenised before this plan.
    assert sum("Generate explode" in line for line in lines) == (job is terms.corpus_statistics)
