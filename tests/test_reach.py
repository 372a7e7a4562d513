"""Closeness, click distances, islands and joined pages against plain Python on the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from conftest import assert_same_rows, dump_frame

from linkrank.operators.extract import records
from linkrank.operators.joining import one_page_per_line
from linkrank.operators.reach import click_distances, most_linked_page, page_islands, related_pages
from linkrank.sources.tables import dump_lines


@pytest.fixture(scope="module", params=["sf0.001", "odd", "chain"])
def wiki(request, spark, data_dir):
    """Records, and each page's links in plain Python."""
    if request.param == "chain":
        lines = [f"<title>p{k:02}</title>[[p{k + 1:02}]]" for k in range(30)] + ["<title>alone</title>[[none]]"]
        recs = records(dump_frame(spark, lines))
    else:
        recs = records(dump_lines(spark, f"{data_dir}/{request.param}"))
    links = defaultdict(list)
    for row in recs.collect():
        links[row.title] += row.links
    return recs, links


def start_of(links):
    seen = Counter(t for targets in links.values() for t in targets if t in links)
    return min(links, key=lambda t: (-seen[t], t.encode()))


def test_related_pages(wiki):
    recs, links = wiki
    start = start_of(links)
    assert most_linked_page(recs) == start
    ranks = {start: 1.0}
    for _ in range(10):
        new = defaultdict(float, {start: 0.15})
        for title, rank in ranks.items():
            for target in links[title]:
                if target in links:
                    new[target] += 0.85 * rank / len(links[title])
        ranks = new
    assert_same_rows(related_pages(recs, start).collect(), list(ranks.items()))


def test_click_distances(wiki):
    recs, links = wiki
    start = start_of(links)
    clicks, level = {start: 0}, [start]
    while level:
        level = {t for s in level for t in links[s] if t in links and t not in clicks}
        clicks |= dict.fromkeys(level, max(clicks.values()) + 1)
    assert dict(map(tuple, click_distances(recs, start).collect())) == {t: clicks.get(t) for t in links}


def test_page_islands(wiki):
    recs, links = wiki
    near = defaultdict(set)
    for s, targets in links.items():
        for t in targets:
            if t in links:
                near[s].add(t)
                near[t].add(s)
    want, seen = set(), set()
    for title in links:
        if title not in seen:
            island, todo = {title}, [title]
            while todo:
                fresh = near[todo.pop()] - island
                island |= fresh
                todo += fresh
            seen |= island
            want |= {(t, min(island, key=str.encode), len(island)) for t in island}
    assert set(map(tuple, page_islands(recs).collect())) == want


def test_no_pages_give_no_rows(spark):
    recs = records(dump_frame(spark, ["no title"]))
    assert most_linked_page(recs) is None
    for result in (related_pages(recs, None), click_distances(recs, None), page_islands(recs)):
        assert result.count() == 0


def joined(rows):
    """Pages of whole files as single texts, found with one expression."""
    files = defaultdict(dict)
    for path, offset, line in rows:
        files[path][offset] = line
    for path, lines in files.items():
        text, starts = "", []
        for offset, line in sorted(lines.items()):
            starts.append((len(text), offset))
            text += line + " "
        for page in re.finditer(r"<page>(?:(?!<page>).)*?</page>", text[:-1], re.S):
            yield path, max(s for s in starts if s[0] <= page.start())[1], page[0]


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_pages_over_several_lines(spark, stretch):
    lines = ["<page>a</page><page>b", "", "c</page> x <page>d", "e<page>f", "g", "</page></page><page>h</page>",
             "</page>", "<page>never", "closed", ("dumps/b.xml", "k</page>"), ("dumps/b.xml", "<page>"),
             ("dumps/b.xml", "</page>")]
    frame = dump_frame(spark, lines)
    want = sorted(joined(frame.collect()))
    assert len(want) == 5
    assert sorted(map(tuple, one_page_per_line(frame.union(frame), stretch).collect())) == want
