"""Reports without reference SQL, checked against independent computations."""

from __future__ import annotations
from linkrank.operators.rank import dump_page_ranks
from linkrank.plans.sketches import approx_top_pages


def test_approx_top_pages_within_bounds(spark, small_tables):
    dump = spark.read.parquet(f"{small_tables}/dump_lines.parquet")
    exact = sorted(((r.rank, r.title) for r in dump_page_ranks(dump).collect()),
                   key=lambda x: (-x[0], x[1]))
    exact_rank = {t: r for r, t in exact}
    best = {t for _, t in exact[:100]}
    got = approx_top_pages(spark, small_tables).collect()
    assert len(got) == min(100, len(exact))
    assert all(abs(r.rank - exact_rank[r.title]) <= 0.01 * exact_rank[r.title] for r in got)
    assert sum(r.title in best for r in got) >= 95
