"""Reading dump text files: several paths and globs, compression by extension."""

from __future__ import annotations

import bz2
import gzip
import os

from linkrank.session import job_folder, local_path
from linkrank.sources.dump import read_dump


def test_reads_globs_folders_and_compressed_files(spark):
    root = local_path(job_folder(spark, "test-files"))
    # Small dump files made up for the test.
    files = {
        "dumps/x/a.xml.bz2": ["<title>A</title>[[B]]", "", "  "],
        "dumps/y/b.xml.gz": ["<title>B</title>"],
        "mirror/a.xml.bz2": ["<title>A</title>[[B]]"],
    }
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        opener = bz2.open if name.endswith(".bz2") else gzip.open
        with opener(path, "wt", encoding="utf-8") as out:
            out.write("".join(line + "\n" for line in lines))
    got = sorted(tuple(r) for r in read_dump(spark, [f"{root}/dumps/*", f"{root}/mirror"])
                 .collect())
    want = sorted((os.path.basename(n), line) for n, ls in files.items() for line in ls)
    assert got == want


def test_a_dump_is_parsed_in_several_splits_a_core(spark, tmp_path):
    from linkrank.plans.pipeline import parse_dump

    # One dump file made up for the test.
    (tmp_path / "a.xml").write_text("".join(f"<title>{n}</title>[[{n + 1}]]\n" for n in range(50000)))
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, "1k")
    try:
        lines = parse_dump(spark, read_dump(spark, str(tmp_path / "a.xml")), job_folder(spark, "test-splits"))
    finally:
        spark.conf.set(cost, before)
    assert lines.count() == 50000
    assert len(lines.inputFiles()) > 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
