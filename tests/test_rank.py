"""Rank rounds against hand-computed graphs, a brute-force ranker, and restart laws."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from conftest import assert_same_rows, dump_frame
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.operators.extract import records
from linkrank.operators.rank import (
    RankGraph,
    dump_page_ranks,
    fixed_plan,
    page_ranks,
    rank_dump_lines,
    run_rounds,
)
from linkrank.plans.pipeline import run_rank_job
from linkrank.session import job_folder


def ranks(spark, lines, rounds, files=None):
    frame = dump_frame(spark, list(zip(files, lines)) if files else lines)
    return {r.title: r.rank for r in dump_page_ranks(frame, rounds).collect()}


def close(got, want, tol=1e-9):
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < tol, (k, got[k], v)


# Hand-written dumps, made up for the test; expected ranks are exact fractions.
PLAIN = ["<title>A</title><text>[[B]] [[C]]</text>", "<title>B</title><text>[[C]]</text>",
         "<title>C</title><text>[[A]]</text>", "<title>D</title><text>[[C]]</text>"]


def test_plain_graph(spark):
    close(ranks(spark, PLAIN, 1), {"A": 0.3625, "B": 0.25625, "C": 0.68125, "D": 0.15})
    close(ranks(spark, PLAIN, 2), {"A": 0.7290625, "B": 0.3040625, "C": 0.649375, "D": 0.15})
    close(ranks(spark, PLAIN, 10), {"A": 1.255662605066, "B": 0.664392139072,
                                    "C": 1.339322042839, "D": 0.15}, 1e-11)


def test_repeated_self_missing_and_labelled_links(spark):
    lines = ["<title>A</title><text>[[B]] [[B]] [[A]] [[Missing]]</text>",
             "<title>B</title><text>[[C]] [[A|label]]</text>",
             "<title>C</title><text></text>", "<title>D</title><text></text>"]
    close(ranks(spark, lines, 1), {"A": 0.203125, "B": 0.25625, "C": 0.25625, "D": 0.15})
    close(ranks(spark, lines, 10), {"A": 0.190476201652, "B": 0.230952403304,
                                    "C": 0.248154806608, "D": 0.15}, 1e-11)


def test_repeated_titles_merge_after_round_one(spark):
    lines = ["<title>A</title><text>[[B]]</text>",
             "<title>A</title><text>[[B]] [[C]] [[C]]</text>",
             "<title>B</title><text>[[A]]</text>", "<title>C</title><text>[[A]]</text>"]
    close(ranks(spark, lines, 1), {"A": 0.575, "B": 0.433333333333, "C": 0.291666666667}, 1e-11)
    close(ranks(spark, lines, 2), {"A": 0.76625, "B": 0.394375, "C": 0.394375})
    close(ranks(spark, lines, 10), {"A": 1.270566449889, "B": 0.667842370715,
                                    "C": 0.667842370715}, 1e-11)


def test_untitled_lines_count_towards_n(spark):
    lines = ["<mediawiki>", "<title>A</title><text>[[B]]</text>", "", "[[A]]",
             "<title>B</title><text>[[A]]</text>", "</mediawiki>"]
    close(ranks(spark, lines, 1), {"A": 0.32, "B": 0.32})
    close(ranks(spark, lines, 10), {"A": 0.842500476527, "B": 0.842500476527}, 1e-11)


def test_first_file_rule(spark):
    lines = ["<title>A</title><text>[[B]]</text>", "<title>B</title><text>[[C]]</text>",
             "<title>C</title><text>[[D]]</text>", "<title>D</title><text>[[A]]</text>"]
    files = ["dumps/a.xml", "dumps/b.xml", "dumps/b.xml", "mirror/b.xml"]
    frame = dump_frame(spark, list(zip(files, lines)))
    all_files = run_rank_job(spark, frame, job_folder(spark, "t-lines"), rounds=10)
    first = run_rank_job(spark, frame, job_folder(spark, "t-first"), rounds=10,
                         n_mode="first_file")
    assert all(abs(r.rank - 0.852344196744) < 1e-11 for r in all_files.collect())
    assert all(abs(r.rank - 1.0) < 1e-12 for r in first.collect())


def test_no_titled_line_gives_no_rows(spark):
    assert ranks(spark, ["", "[[A]]", "<TITLE>X</TITLE>"], 10) == {}


def brute_force(lines, rounds, damping=0.85):
    """Straightforward per-record ranking in plain Python, the specification."""
    import re
    recs = []
    for line in lines:
        m = re.search(r"<title>(.+?)</title>", line)
        if not m:
            continue
        links = [x.strip("".join(chr(c) for c in range(33)))
                 for x in re.findall(r"\[\[(.*?)\]\]", line)]
        recs.append((m.group(1), [x for x in links if x]))
    n = sum(1 for line in lines if line != "")
    titles = {t for t, _ in recs}
    rank = {t: 0.0 for t in titles}
    mass = defaultdict(float)
    for t, links in recs:
        for x in links:
            mass[x] += (1.0 / n) / len(links)
    base = 1 - damping
    rank = {t: base + damping * mass[t] for t in titles}
    out = defaultdict(list)
    for t, links in recs:
        out[t].extend(links)
    for _ in range(rounds - 1):
        mass = defaultdict(float)
        for t, links in out.items():
            for x in links:
                mass[x] += rank[t] / len(links)
        rank = {t: base + damping * mass[t] for t in titles}
    return rank


names = st.sampled_from(["A", "B", "C", "D", "E", " A", "a"])
page = st.tuples(names, st.lists(st.sampled_from(["A", "B", "C", "D", "X", " B ", ""]),
                                 max_size=5))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(page, st.sampled_from(["", " ", "[[A]]"])), min_size=1, max_size=8))
def test_matches_brute_force_on_random_dumps(spark, pages):
    lines = [p if isinstance(p, str) else
             f"<title>{p[0]}</title>" + "".join(f"[[{x}]]" for x in p[1]) for p in pages]
    got = ranks(spark, lines, 3)
    close(got, brute_force(lines, 3), 1e-12)


def test_ten_steps_equal_three_then_seven(spark, tiny_tables):
    dump = spark.read.parquet(f"{tiny_tables}/dump_lines.parquet")
    graph, ten = rank_dump_lines(dump, 10)
    _, three = rank_dump_lines(dump, 3)
    resumed = run_rounds(graph, three, 7)
    assert_same_rows(graph.titled(resumed).collect(), graph.titled(ten).collect(), 1e-12)


def test_every_rank_at_least_base_and_titles_exact(spark, tiny_tables):
    dump = spark.read.parquet(f"{tiny_tables}/dump_lines.parquet")
    got = dump_page_ranks(dump).collect()
    titles = {r.title for r in records(dump).collect()}
    assert {r.title for r in got} == titles
    assert min(r.rank for r in got) >= 0.15


def test_records_entry_equals_dump_entry(spark, tiny_tables):
    dump = spark.read.parquet(f"{tiny_tables}/dump_lines.parquet")
    n = dump.where("line <> ''").count()
    assert_same_rows(page_ranks(records(dump), n).collect(), dump_page_ranks(dump).collect())


def test_saved_graph_rounds_split_anywhere(spark, tiny_tables):
    saved = spark.read.parquet(f"{tiny_tables}/saved_graph.parquet").fillna({"rank": 0.15})
    graph = RankGraph.from_records(saved.selectExpr("title", "coalesce(links, array()) AS links"))
    start = graph.ranks_of(saved)
    six = run_rounds(graph, start, 6)
    three_three = run_rounds(graph, run_rounds(graph, start, 3), 3)
    assert_same_rows(graph.titled(six).collect(), graph.titled(three_three).collect(), 1e-12)
    assert Counter(r.title for r in graph.titled(six).collect()) == Counter(
        r.title for r in saved.collect())


def test_until_converged_matches_brute_force(spark, tiny_tables):
    from linkrank.operators.rank import rank_until_converged

    dump = spark.read.parquet(f"{tiny_tables}/dump_lines.parquet")
    lines = [r.line for r in dump.collect()]
    previous, k = brute_force(lines, 1), 1
    while k < 200:
        current = brute_force(lines, k + 1)
        k += 1
        if max(abs(current[t] - previous[t]) for t in current) <= 1e-6:
            break
        previous = current
    got = rank_until_converged(dump).collect()
    assert {r.rounds for r in got} == {k}
    close({r.title: r.rank for r in got}, current, 1e-9)


def test_until_converged_stores_changes_and_moves_only_sums(spark, tiny_tables, monkeypatch):
    from linkrank.operators.rank import rank_until_converged
    from linkrank.sources.rounds import RoundTables

    seen, write = [], RoundTables.write

    def shuffles(plan):
        below = plan.children()
        return (plan.nodeName() == "Exchange") + sum(shuffles(below.apply(i)) for i in range(below.size()))

    def watched(tables, k, ranks):
        seen.append((ranks.columns, shuffles(ranks._jdf.queryExecution().executedPlan())))
        return write(tables, k, ranks)

    monkeypatch.setattr(RoundTables, "write", watched)
    rank_until_converged(spark.read.parquet(f"{tiny_tables}/dump_lines.parquet"), max_rounds=3)
    assert seen[1:] == [(["id", "rank", "moved"], 1)] * 2


def test_pipeline_resumes_from_the_last_written_round(spark, tiny_tables):
    import glob
    import os

    from linkrank.session import local_path

    dump = spark.read.parquet(f"{tiny_tables}/dump_lines.parquet")
    stopped = job_folder(spark, "t-stopped")
    run_rank_job(spark, dump, stopped, rounds=4)
    resumed = run_rank_job(spark, dump, stopped, rounds=10).collect()
    fresh = run_rank_job(spark, dump, job_folder(spark, "t-fresh"), rounds=10).collect()
    assert_same_rows(resumed, fresh, rel=1e-12)
    rounds_left = {int(name.split("=")[1]) for name in
                   os.listdir(os.path.join(local_path(stopped), "rounds"))}
    # Round 4 came from the earlier run and stays; this run keeps only its last.
    assert rounds_left == {4, 10}
    text = "".join(open(f, encoding="utf-8").read() for f in
                   sorted(glob.glob(os.path.join(local_path(stopped), "ranking", "part-*"))))
    assert [line.split("\t")[0] for line in text.splitlines()] == [r.title for r in fresh]


def test_a_stored_round_is_read_in_place(spark):
    from linkrank.sources.rounds import RoundTables

    lines = [f"<title>P{k}</title>[[P{k * 7 % 40}]][[P{k * 3 % 40}]]" for k in range(40)]
    graph = RankGraph.from_records(records(dump_frame(spark, lines)))
    folder = job_folder(spark, "t-rounds")
    tables = RoundTables(spark, folder, graph.partitions)
    with fixed_plan(spark):
        first = tables.write(1, graph.seed_round(40))
        again = RoundTables(spark, folder, graph.partitions)
        assert again.last(10) == 1
        assert sorted(again.read(1).collect()) == sorted(first.collect())
        for ranks in (first, again.read(1)):
            plan = graph.step(ranks)._jdf.queryExecution().executedPlan().toString()
            # Only the sums by target move; the cached edges were partitioned before.
            assert plan.count("ENSURE_REQUIREMENTS") == 1 and "Bucketed: true" in plan, plan
    tables.write(2, graph.step(first))
    tables.write(3, graph.step(first))
    assert [tables.last(k) for k in (1, 2, 3)] == [0, 2, 3]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("linkrank")]
    graph.release()


def test_a_rewritten_dump_is_refused(spark):
    source, folder = job_folder(spark, "t-dump"), job_folder(spark, "t-job")
    dump_frame(spark, ["<title>A</title>[[B]]"]).coalesce(1).write.parquet(source)
    run_rank_job(spark, spark.read.parquet(source), folder, rounds=1)
    run_rank_job(spark, spark.read.parquet(source), folder, rounds=1)
    name = next(f for f in os.listdir(source.removeprefix("file:")) if f.startswith("part-"))
    os.utime(os.path.join(source.removeprefix("file:"), name), (1, 1))
    with pytest.raises(ValueError):
        run_rank_job(spark, spark.read.parquet(source), folder, rounds=1)


def test_a_job_folder_refuses_other_settings(spark):
    dump = dump_frame(spark, ["<title>A</title>[[B]]", "<title>B</title>[[A]]"])
    folder = job_folder(spark, "t-settings")
    run_rank_job(spark, dump, folder, rounds=2)
    other = dump_frame(spark, ["<title>A</title>"])
    for changed in (dict(dump=dump, damping=0.6), dict(dump=dump, n_mode="first_file"), dict(dump=other)):
        with pytest.raises(ValueError):
            run_rank_job(spark, folder=folder, rounds=2, **changed)


def test_ranking_leaves_no_table_cached(spark):
    dump = dump_frame(spark, ["<title>A</title>[[B]]", "<title>B</title>[[A]]"])
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for _ in range(2):
        dump_page_ranks(dump, 3).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before


def test_salted_heavy_sources_rank_the_same(spark, tiny_tables):
    """Forcing every page with more than two targets to be salted changes nothing."""
    dump = spark.read.parquet(f"{tiny_tables}/dump_lines.parquet")
    plain, n = RankGraph.from_dump(dump)
    salted, _ = RankGraph.from_dump(dump, heavy_fanout=2)
    assert plain.heavy is None and salted.heavy is not None
    assert salted.heavy.count() > 0

    def ten_rounds(graph):
        return graph.titled(run_rounds(graph, graph.seed_round(n), 9, first_round=2)).collect()

    assert_same_rows(ten_rounds(salted), ten_rounds(plain), rel=1e-12)


def test_partition_count_changes_nothing_but_rounding(spark, tiny_tables):
    dump = spark.read.parquet(f"{tiny_tables}/dump_lines.parquet")
    results = []
    for parts in (3, 11):
        graph, n = RankGraph.from_dump(dump, partitions=parts)
        ranks = run_rounds(graph, graph.seed_round(n), 9, first_round=2)
        results.append(graph.titled(ranks).collect())
    assert_same_rows(results[0], results[1], rel=1e-12)


def test_a_round_shuffles_only_the_partial_sums(spark, tiny_tables, capsys):
    from linkrank.operators.rank import checkpointed, fixed_plan

    dump = spark.read.parquet(f"{tiny_tables}/dump_lines.parquet")
    graph, n = RankGraph.from_dump(dump)
    with fixed_plan(spark):
        ranks = checkpointed(graph.seed_round(n))
        capsys.readouterr()
        graph.step(ranks).explain()
    plan = capsys.readouterr().out
    # The cached tables' one-time repartitions are REPARTITION_BY_NUM; what the
    # round itself adds to meet its joins and sums is marked ENSURE_REQUIREMENTS.
    added = [line for line in plan.splitlines() if "ENSURE_REQUIREMENTS" in line]
    assert len(added) == 1 and "hashpartitioning(dst_id" in added[0], plan
    assert "EvalPython" not in plan
