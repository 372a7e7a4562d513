"""Column expressions for one-page-per-line wiki dump text.

Everything here is a plain Spark column expression, so it runs inside
whole-stage code generation with no Python in the executors.  The patterns
are Java regular expressions, which is what Spark evaluates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A page title: the leftmost, shortest text of one or more characters between
# lower-case title tags.  Not trimmed and not entity-decoded.
TITLE_PATTERN = r"<title>(.+?)</title>"

# A wiki link body: the shortest text, possibly empty, between "[[" and the
# next "]]".  Nested links therefore come out cut at the first "]]".
LINK_PATTERN = r"\[\[(.*?)\]\]"

# Code points U+0000 to U+0020, the characters Java's String.trim() removes.
# Spark's own trim() removes only spaces, so link cleaning trims these.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/', or the whole path if it has none."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def title_of(line: Column | str) -> Column:
    """The page title of a dump line, or null when the line has none."""
    return F.nullif(F.regexp_extract(_col(line), TITLE_PATTERN, 1), F.lit(""))


def raw_links(line: Column | str) -> Column:
    """Every [[...]] body of a line, left to right, unchanged (blanks kept)."""
    return F.regexp_extract_all(_col(line), F.lit(LINK_PATTERN), 1)


def trim_link(target: Column | str) -> Column:
    """Remove code points U+0000 to U+0020 from both ends of a link target."""
    return F.btrim(_col(target), F.lit(CONTROL_AND_SPACE))


def clean_link_list(links: Column | str) -> Column:
    """Trim every link target and drop the ones left empty; order and repeats stay."""
    return F.filter(F.transform(_col(links), trim_link), lambda x: x != F.lit(""))


def links_of(line: Column | str) -> Column:
    """The cleaned link targets of a dump line: trimmed, non-blank, in order.

    Bodies are trimmed after matching: a pattern that trims as well takes cubic time on
    an unclosed link followed by a long run of spaces.
    """
    return clean_link_list(raw_links(line))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
