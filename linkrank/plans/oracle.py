"""Reference SQL for the dump queries, in DuckDB's dialect.

These statements state what the Spark jobs compute, in a second engine, over
the same tables registered as views under their own names.  The tests run
them with DuckDB and compare.  They are specifications, not part of any job.
"""

from __future__ import annotations

# Records of a dump: one row per titled line, links trimmed of U+0000-U+0020
# and without blanks.  RE2's "." matches everything but a line feed, which a
# dump line never contains.
RECORDS_SQL = r"""
SELECT regexp_extract(line, '<title>(.+?)</title>', 1) AS title,
       [t FOR t IN [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                    FOR x IN regexp_extract_all(line, '\[\[(.*?)\]\]', 1)] IF t <> ''] AS links
FROM dump_lines
WHERE regexp_matches(line, '<title>(.+?)</title>')
"""


def rank_rounds_sql(rounds: int, damping: str = "0.85", base: str = "0.15",
                     lines: str = "dump_lines", n_sql: str | None = None,
                     prefix: str = "") -> str:
    """Unrolled rounds as a chain of CTEs ending in r{rounds}.

    ``lines`` is a relation with a ``line`` column; ``n_sql`` overrides N, the
    count of its non-empty lines; ``prefix`` adds CTEs in front.
    """
    n_sql = n_sql or f"(SELECT count(*) FROM {lines} WHERE line <> '')"
    records = RECORDS_SQL.replace("FROM dump_lines", f"FROM {lines}")
    parts = [
        f"recs AS MATERIALIZED ({records})",
        "e0 AS (SELECT title AS src, unnest(links) AS dst, len(links) AS record_degree FROM recs)",
        "e AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS out_degree FROM e0)",
        "v AS MATERIALIZED (SELECT DISTINCT title FROM recs)",
        f"r0 AS (SELECT title, 1::DOUBLE / {n_sql} AS rank FROM v)",
    ]
    for k in range(1, rounds + 1):
        degree = "record_degree" if k == 1 else "out_degree"
        parts.append(
            f"r{k} AS (SELECT title, {base}::DOUBLE + coalesce(mass, 0) * {damping}::DOUBLE AS rank "
            f"FROM v LEFT JOIN (SELECT dst, sum(rank / {degree}) AS mass "
            f"FROM e JOIN r{k - 1} ON src = title GROUP BY dst) ON dst = title)"
        )
    return "WITH " + prefix + ",\n".join(parts) + "\n"


def saved_rounds_sql(first: int, last: int) -> str:
    """Rounds ``first``..``last`` over saved_graph, starting from its stored ranks."""
    parts = [
        "g AS (SELECT title, rank, coalesce(links, []) AS links FROM saved_graph)",
        "e AS MATERIALIZED (SELECT title AS src, unnest(links) AS dst, len(links) AS out_degree "
        "FROM g)",
        "v AS (SELECT title FROM g)",
        f"r{first - 1} AS (SELECT title, rank FROM g)",
    ]
    for k in range(first, last + 1):
        parts.append(
            f"r{k} AS (SELECT title, 0.15::DOUBLE + coalesce(mass, 0) * 0.85::DOUBLE AS rank "
            f"FROM v LEFT JOIN (SELECT dst, sum(rank / out_degree) AS mass "
            f"FROM e JOIN r{k - 1} ON src = title GROUP BY dst) ON dst = title)"
        )
    return "WITH " + ",\n".join(parts) + "\n"


# Every page's rank after ten rounds: (title, rank).
PAGE_RANKS_SQL = rank_rounds_sql(10) + "SELECT title, rank FROM r10"


def _with_records(select: str) -> str:
    return f"WITH recs AS ({RECORDS_SQL}),\nocc AS (SELECT title AS src, unnest(links) AS dst FROM recs)\n{select}"


# Every page's rank after ten rounds with damping 0.6 (base 0.4).
RANK_WITH_DAMPING_SQL = rank_rounds_sql(10, "0.6", "0.4") + "SELECT title, rank FROM r10"

# The whole ranking, highest first.
RANK_DUMP_SQL = PAGE_RANKS_SQL + " ORDER BY rank DESC, title"

# The hundred best pages after ten rounds, with positions.
TOP_RANKED_PAGES_SQL = (
    rank_rounds_sql(10)
    + "SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS INTEGER) AS position, "
    "title, rank FROM r10 ORDER BY rank DESC, title LIMIT 100"
)

# Link targets that are not pages.
WANTED_PAGES_SQL = _with_records("""
SELECT dst AS target, count(*) AS occurrences, count(DISTINCT src) AS linking_pages
FROM occ WHERE dst NOT IN (SELECT title FROM recs) GROUP BY dst""")

# Titles none of whose records has a link.
DANGLING_PAGES_SQL = _with_records("""
SELECT title, count(*) AS n_records FROM recs GROUP BY title HAVING sum(len(links)) = 0""")

# Titles no link points at.
ORPHAN_PAGES_SQL = _with_records("""
SELECT title, sum(len(links))::BIGINT AS out_degree FROM recs
WHERE title NOT IN (SELECT dst FROM occ) GROUP BY title""")

# Titles that link to themselves.
SELF_LINKING_PAGES_SQL = _with_records("""
SELECT title, sum(len(list_filter(links, lambda x: x = title)))::BIGINT AS self_links,
       sum(len(links))::BIGINT AS out_degree
FROM recs GROUP BY title HAVING sum(len(list_filter(links, lambda x: x = title))) > 0""")

# Pages per out-degree.
OUT_DEGREE_HISTOGRAM_SQL = _with_records("""
SELECT out_degree, count(*) AS pages FROM
  (SELECT title, sum(len(links))::BIGINT AS out_degree FROM recs GROUP BY title)
GROUP BY out_degree""")

# Records and out-degree per title.
OUT_DEGREES_SQL = _with_records("""
SELECT title, count(*) AS n_records, sum(len(links))::BIGINT AS out_degree
FROM recs GROUP BY title""")

# In-links and distinct linking titles per page.
IN_DEGREES_SQL = _with_records("""
SELECT v.title, coalesce(i.in_links, 0) AS in_links, coalesce(i.in_sources, 0) AS in_sources
FROM (SELECT DISTINCT title FROM recs) v
LEFT JOIN (SELECT dst, count(*) AS in_links, count(DISTINCT src) AS in_sources
           FROM occ GROUP BY dst) i ON i.dst = v.title""")

# The hundred most linked targets.
MOST_LINKED_TARGETS_SQL = _with_records("""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, target) AS INTEGER) AS position,
       target, occurrences, target IN (SELECT title FROM recs) AS is_page
FROM (SELECT dst AS target, count(*) AS occurrences FROM occ GROUP BY dst)
ORDER BY occurrences DESC, target LIMIT 100""")

# Links carrying a state tag.
UNENCODABLE_TARGETS_SQL = _with_records("""
SELECT src AS title, dst AS link, count(*) AS occurrences FROM occ
WHERE contains(dst, '<pr>') OR contains(dst, '</l>') GROUP BY src, dst""")

# Per-record link occurrences with the record's degree.
LINK_EDGES_SQL = f"""
SELECT title AS src, unnest(links) AS dst, len(links)::INTEGER AS record_degree
FROM ({RECORDS_SQL})"""

# Non-empty line counts per file base name.
COUNT_DUMP_LINES_SQL = """
SELECT regexp_extract(file_path, '([^/]*)$', 1) AS file_name, count(*) AS n_lines
FROM dump_lines WHERE line <> '' GROUP BY 1"""

# N over all files and under the first-file rule.
CORPUS_SIZE_SQL = f"""
WITH c AS ({COUNT_DUMP_LINES_SQL})
SELECT coalesce(sum(n_lines), 0)::BIGINT AS n_lines,
       coalesce(arg_min(n_lines, file_name), 0)::BIGINT AS n_first_file FROM c"""

# File positions read more than once.
DUPLICATE_DUMP_ROWS_SQL = """
SELECT file_path, line_offset, count(*) AS copies FROM dump_lines
GROUP BY file_path, line_offset HAVING count(*) > 1"""

# Lines, records and links per full path.
LINE_COUNTS_BY_PATH_SQL = r"""
SELECT file_path,
       count(*) FILTER (WHERE line <> '') AS n_lines,
       count(*) FILTER (WHERE regexp_matches(line, '<title>(.+?)</title>')) AS n_records,
       coalesce(sum(CASE WHEN regexp_matches(line, '<title>(.+?)</title>') THEN
         len([t FOR t IN [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              FOR x IN regexp_extract_all(line, '\[\[(.*?)\]\]', 1)] IF t <> '']) END), 0)::BIGINT
         AS n_links
FROM dump_lines GROUP BY file_path"""

# One-row health report of the link graph.
CORPUS_SUMMARY_SQL = r"""
WITH recs AS (""" + RECORDS_SQL + r"""),
occ AS (SELECT title AS src, unnest(links) AS dst FROM recs),
v AS (SELECT DISTINCT title FROM recs)
SELECT (SELECT count(*) FROM dump_lines) AS n_rows,
       (SELECT count(*) FROM dump_lines WHERE line <> '') AS n_lines,
       (SELECT count(*) FROM dump_lines WHERE line <> ''
          AND NOT regexp_matches(line, '<title>(.+?)</title>')) AS n_untitled,
       (SELECT count(*) FROM recs) AS n_records,
       (SELECT count(*) FROM v) AS n_vertices,
       (SELECT count(*) FROM occ) AS n_links,
       (SELECT count(*) FROM occ WHERE dst NOT IN (SELECT title FROM v)) AS n_missing_links,
       (SELECT count(*) FROM occ WHERE dst = src) AS n_self_links,
       (SELECT count(*) FROM recs WHERE len(links) = 0) AS n_no_link_records"""

# Current version of each edited title.
LATEST_PAGE_EDITS_SQL = """
SELECT title, edit_id, edited_at, deleted, line FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY edited_at DESC, edit_id DESC) AS pick
  FROM (SELECT DISTINCT * FROM page_edits))
WHERE pick = 1"""

# Edits that arrived more than an hour late.
LATE_EDITS_SQL = """
SELECT DISTINCT edit_id, title, edited_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(edited_at)) AS delay_us
FROM page_edits WHERE arrived_at > edited_at + INTERVAL 1 HOUR"""

# Edit activity per title.
PAGE_EDIT_ACTIVITY_SQL = """
SELECT title, count(*) AS edits, count(*) FILTER (WHERE deleted) AS deletions,
       min(edited_at) AS first_edit, max(edited_at) AS last_edit,
       count(*) FILTER (WHERE arrived_at > edited_at + INTERVAL 1 HOUR) AS late
FROM (SELECT DISTINCT * FROM page_edits) GROUP BY title"""

_SAVED = "(SELECT title, rank, coalesce(links, []) AS links FROM saved_graph)"

# One share per link occurrence of the saved graph.
RANK_CONTRIBUTIONS_SQL = f"""
SELECT title AS src, unnest(links) AS dst, rank / len(links) AS contribution FROM {_SAVED}"""

# Mass received per link target.
INBOUND_MASS_SQL = f"""
SELECT dst, sum(contribution) AS mass FROM ({RANK_CONTRIBUTIONS_SQL}) GROUP BY dst"""

# Mass received by existing pages.
LINKS_TO_EXISTING_PAGES_SQL = f"""
SELECT dst AS title, mass FROM ({INBOUND_MASS_SQL}) WHERE dst IN (SELECT title FROM saved_graph)"""

# Mass and next rank of every saved page.
ATTACH_MASS_SQL = f"""
SELECT g.title, coalesce(m.mass, 0.0) AS mass, 0.15 + 0.85 * coalesce(m.mass, 0.0) AS next_rank
FROM saved_graph g LEFT JOIN ({INBOUND_MASS_SQL}) m ON m.dst = g.title"""

# Saved pages by rank.
SORT_RANKS_SQL = "SELECT title, rank FROM saved_graph ORDER BY rank DESC, title"


_CLEAN_LINKS = r"""[t FOR t IN [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                    FOR x IN regexp_extract_all(line, '\[\[(.*?)\]\]', 1)] IF t <> '']"""
_HAS_TITLE = "regexp_matches(line, '<title>(.+?)</title>')"
_TITLE = "regexp_extract(line, '<title>(.+?)</title>', 1)"

# Lines that are not empty.
NON_EMPTY_LINES_SQL = "SELECT file_path, line_offset, line FROM dump_lines WHERE line <> ''"

# The title of every titled line.
EXTRACT_TITLES_SQL = f"""
SELECT file_path, line_offset, {_TITLE} AS title FROM dump_lines WHERE {_HAS_TITLE}"""

# Raw link bodies of every titled line.
EXTRACT_LINKS_SQL = rf"""
SELECT file_path, line_offset, {_TITLE} AS title,
       regexp_extract_all(line, '\[\[(.*?)\]\]', 1) AS raw_links
FROM dump_lines WHERE {_HAS_TITLE}"""

# Non-empty lines without a title, with their non-blank links.
UNTITLED_LINES_SQL = f"""
SELECT file_path, line_offset, line, len({_CLEAN_LINKS})::INTEGER AS lost_links
FROM dump_lines WHERE line <> '' AND NOT {_HAS_TITLE}"""

# Lines tagged with their file base name.
INGEST_DUMP_SQL = "SELECT regexp_extract(file_path, '([^/]*)$', 1) AS file_name, line FROM dump_lines"

# Records seeded with 1/N.
BUILD_LINK_GRAPH_SQL = f"""
SELECT title, 1::DOUBLE / (SELECT count(*) FROM dump_lines WHERE line <> '') AS rank, links
FROM ({RECORDS_SQL})"""

# Repeated titles collapsed, links sorted.
MERGE_PAGES_SQL = f"""
SELECT title, count(*) AS n_records, list_sort(flatten(list(links))) AS links
FROM ({RECORDS_SQL}) GROUP BY title"""

# Titles on several lines.
REPEATED_TITLES_SQL = f"""
SELECT {_TITLE} AS title, count(*) AS n_records, count(DISTINCT file_path) AS n_paths,
       count(DISTINCT line) AS n_distinct_lines
FROM dump_lines WHERE {_HAS_TITLE} GROUP BY 1 HAVING count(*) > 1"""

# Links that resolve to a page after removing label, section, padding, colon or case.
NEAR_MISS_LINKS_SQL = _with_records(r"""
, v AS (SELECT DISTINCT title FROM recs),
m AS (SELECT dst AS target, count(*) AS occurrences FROM occ
      WHERE dst NOT IN (SELECT title FROM v) GROUP BY dst),
c AS (SELECT target, occurrences,
             regexp_replace(regexp_replace(regexp_extract(target, '^([^|#]*)', 1),
                            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^:', '') AS c FROM m)
SELECT target, CASE WHEN c IN (SELECT title FROM v) THEN c
                    ELSE upper(left(c, 1)) || substr(c, 2) END AS resolved_title, occurrences
FROM c WHERE c IN (SELECT title FROM v) OR upper(left(c, 1)) || substr(c, 2) IN (SELECT title FROM v)
""").replace("occ AS (SELECT title AS src, unnest(links) AS dst FROM recs)\n\n,",
             "occ AS (SELECT title AS src, unnest(links) AS dst FROM recs)\n,")

_STATE_RANK = "regexp_extract(state, '<pr>(.+?)</pr>', 1)"

# Tagged state decoded into typed columns.
DECODE_GRAPH_SQL = f"""
SELECT title, CAST({_STATE_RANK} AS DOUBLE) AS rank,
       regexp_extract_all(state, '<l>(.+?)</l>', 1) AS links
FROM rank_state WHERE state <> ''"""

# Tagged state rows a rank job cannot read.
RANK_STATE_ERRORS_SQL = rf"""
SELECT title, state, CASE WHEN NOT regexp_matches(state, '<pr>(.+?)</pr>') THEN 'no rank'
                          ELSE 'bad rank' END AS reason
FROM rank_state WHERE state <> '' AND (NOT regexp_matches(state, '<pr>(.+?)</pr>') OR NOT
  regexp_full_match({_STATE_RANK}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))"""

# Every tagged record by rank.
SORT_SAVED_STATE_SQL = f"""
SELECT title, CAST({_STATE_RANK} AS DOUBLE) AS rank FROM rank_state WHERE state <> ''
ORDER BY rank DESC, title"""

# One round over tagged state.
RANK_ROUND_SQL = f"""
WITH recs AS ({DECODE_GRAPH_SQL}),
m AS (SELECT dst, sum(rank / deg) AS mass FROM
      (SELECT rank, len(links) AS deg, unnest(links) AS dst FROM recs) GROUP BY dst)
SELECT t.title, 0.15 + 0.85 * coalesce(m.mass, 0.0) AS rank, t.links
FROM (SELECT title, list_sort(flatten(list(links))) AS links FROM recs GROUP BY title) t
LEFT JOIN m ON m.dst = t.title"""

# Saved graph continued to round 10, by rank.
RESUME_RANKING_SQL = saved_rounds_sql(5, 10) + "SELECT title, rank FROM r10 ORDER BY rank DESC, title"

# Saved graph after ten more rounds, with its links.
RANK_SAVED_GRAPH_SQL = saved_rounds_sql(1, 10) + "SELECT title, r10.rank, g.links FROM r10 JOIN g USING (title)"

# The saved graph read back.
SAVE_GRAPH_STATE_SQL = "SELECT title, rank, coalesce(links, []) AS links FROM saved_graph"

# Ranks after each of ten rounds.
RANK_TRAJECTORY_SQL = rank_rounds_sql(10) + "SELECT v.title, [" + ", ".join(
    f"r{k}.rank" for k in range(1, 11)) + "] AS ranks FROM v " + " ".join(
    f"JOIN r{k} ON r{k}.title = v.title" for k in range(1, 11))

# Ranking with N from the first file base name.
_FIRST_FILE_N = ("(SELECT count(*) FROM dump_lines WHERE line <> '' AND "
                 "regexp_extract(file_path, '([^/]*)$', 1) = (SELECT min(regexp_extract(file_path, "
                 "'([^/]*)$', 1)) FROM dump_lines WHERE line <> ''))")
RANK_DUMP_FIRST_FILE_SQL = (rank_rounds_sql(10, n_sql=_FIRST_FILE_N)
                            + "SELECT title, rank FROM r10 ORDER BY rank DESC, title")

# The dump with the edit feed applied.
APPLY_PAGE_EDITS_SQL = f"""
WITH latest AS ({LATEST_PAGE_EDITS_SQL}),
dl AS (SELECT line, {_TITLE} AS t FROM dump_lines)
SELECT line, false AS from_edit FROM dl WHERE t = '' OR t NOT IN (SELECT title FROM latest)
UNION ALL
SELECT line, true AS from_edit FROM latest WHERE NOT deleted"""

# Ranking after the edit feed is applied.
RANK_AFTER_EDITS_SQL = rank_rounds_sql(
    10, lines="applied", prefix=f"applied AS MATERIALIZED ({APPLY_PAGE_EDITS_SQL}),\n"
) + "SELECT title, rank FROM r10"

# On-time, first deliveries of the feed.
_ON_TIME = """(SELECT DISTINCT * FROM page_edits
              WHERE NOT (arrived_at > edited_at + INTERVAL 1 HOUR))"""

# Current page versions from on-time edits.
STREAM_LATEST_EDITS_SQL = LATEST_PAGE_EDITS_SQL.replace(
    "(SELECT DISTINCT * FROM page_edits)", _ON_TIME)

# On-time edits per hour of edit time.
STREAM_EDITS_PER_HOUR_SQL = f"""
SELECT to_timestamp(floor(epoch(edited_at) / 3600) * 3600) AS window_start, count(*) AS edits,
       count(*) FILTER (WHERE deleted) AS deletions, count(DISTINCT title) AS pages
FROM {_ON_TIME} GROUP BY 1"""

# Link occurrences of every live, titled edit.
STREAM_EDIT_LINKS_SQL = f"""
SELECT edit_id, src, links[i] AS dst, i::INTEGER AS position FROM (
  SELECT edit_id, {_TITLE} AS src, {_CLEAN_LINKS} AS links
  FROM (SELECT DISTINCT * FROM page_edits) WHERE NOT deleted AND {_HAS_TITLE}),
  LATERAL (SELECT unnest(generate_series(1, len(links))) AS i)"""


# The ten best pages of every namespace (number from the page's <ns> tag).
TOP_PAGES_BY_NAMESPACE_SQL = rank_rounds_sql(10) + f""",
pages AS (SELECT {_TITLE} AS title,
                 min(CAST(nullif(regexp_extract(line, '<ns>(-?[0-9]+)</ns>', 1), '') AS INTEGER)) AS ns
          FROM dump_lines WHERE {_HAS_TITLE} GROUP BY 1),
prefixes AS (SELECT ns, prefix, count(*) AS n FROM
             (SELECT ns, regexp_extract(title, '^([^:]*):', 1) AS prefix FROM pages WHERE ns <> 0)
             WHERE prefix <> '' GROUP BY ns, prefix),
names AS (SELECT ns, arg_max(prefix, (n, prefix)) AS namespace FROM prefixes GROUP BY ns),
ranked AS (SELECT r10.title, r10.rank, pages.ns,
                  row_number() OVER (PARTITION BY pages.ns ORDER BY r10.rank DESC, r10.title) AS position
           FROM r10 JOIN pages ON pages.title = r10.title)
SELECT ranked.ns, CASE WHEN ranked.ns = 0 THEN '' ELSE names.namespace END AS namespace,
       CAST(position AS INTEGER) AS position, title, rank
FROM ranked LEFT JOIN names ON names.ns = ranked.ns WHERE position <= 10"""


EXPLAIN_RANKS_SQL = """
WITH e AS (SELECT title AS source, rank, len(links) AS n_links, unnest(links) AS target FROM saved_graph),
given AS (SELECT target, source, any_value(rank) * count(*) / any_value(n_links) AS share FROM e
          WHERE target IN (SELECT title FROM saved_graph) GROUP BY target, source)
SELECT target AS title,
       row_number() OVER (PARTITION BY target ORDER BY round(share, 9) DESC, source) AS position, source, share
FROM given QUALIFY position <= 10
"""

CATEGORY_RANKS_SQL = r"""
WITH c AS (SELECT DISTINCT title, rank, regexp_replace(regexp_extract(link, '^([^|#]*)', 1),
                  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category
           FROM (SELECT title, rank, unnest(links) AS link FROM saved_graph) WHERE starts_with(link, 'Category:'))
SELECT category, count(*) AS n_pages, sum(rank) AS total_rank,
       first(title ORDER BY rank DESC, title) AS top_title, max(rank) AS top_rank
FROM c GROUP BY category
"""

# Links of a page's versions, oldest first; version 0 is the dump's.
EDIT_LINK_CHANGES_SQL = rf"""
WITH edits AS MATERIALIZED (SELECT DISTINCT * FROM page_edits),
steps AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY edited_at, edit_id) AS k FROM edits),
dump_version AS (SELECT DISTINCT title, 0 AS k, unnest(links) AS target FROM ({RECORDS_SQL})),
edit_version AS (SELECT DISTINCT s.title, s.k, unnest(r.links) AS target
                 FROM steps s, LATERAL ({RECORDS_SQL.replace("FROM dump_lines", "FROM (SELECT s.line AS line)")}) r
                 WHERE NOT s.deleted),
v AS MATERIALIZED (SELECT * FROM dump_version UNION ALL SELECT * FROM edit_version)
SELECT s.edit_id, s.title, v.target, 'added' AS change FROM steps s JOIN v USING (title, k)
WHERE NOT EXISTS (SELECT 1 FROM v b WHERE b.title = s.title AND b.k = s.k - 1 AND b.target = v.target)
UNION ALL
SELECT s.edit_id, s.title, v.target, 'removed' FROM steps s JOIN v ON v.title = s.title AND v.k = s.k - 1
WHERE NOT EXISTS (SELECT 1 FROM v b WHERE b.title = s.title AND b.k = s.k AND b.target = v.target)
"""


def oracle_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "top_ranked_pages": TOP_RANKED_PAGES_SQL,
        "rank_dump": RANK_DUMP_SQL,
        "rank_with_damping": RANK_WITH_DAMPING_SQL,
        "wanted_pages": WANTED_PAGES_SQL,
        "dangling_pages": DANGLING_PAGES_SQL,
        "orphan_pages": ORPHAN_PAGES_SQL,
        "self_linking_pages": SELF_LINKING_PAGES_SQL,
        "out_degree_histogram": OUT_DEGREE_HISTOGRAM_SQL,
        "out_degrees": OUT_DEGREES_SQL,
        "in_degrees": IN_DEGREES_SQL,
        "most_linked_targets": MOST_LINKED_TARGETS_SQL,
        "unencodable_targets": UNENCODABLE_TARGETS_SQL,
        "merge_pages": MERGE_PAGES_SQL,
        "repeated_titles": REPEATED_TITLES_SQL,
        "near_miss_links": NEAR_MISS_LINKS_SQL,
        "rank_trajectory": RANK_TRAJECTORY_SQL,
        "rank_dump_first_file": RANK_DUMP_FIRST_FILE_SQL,
        "top_pages_by_namespace": TOP_PAGES_BY_NAMESPACE_SQL,
        "explain_ranks": EXPLAIN_RANKS_SQL,
        "category_ranks": CATEGORY_RANKS_SQL,
    }
