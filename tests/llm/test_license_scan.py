"""License texts in other spellings."""

from __future__ import annotations

import time
from pathlib import Path

from estatelens.llm import license_texts
from estatelens.llm.license_scan import scan_licenses
from estatelens.llm.license_texts import BSD_2, MIT


def test_variants(spark, documents, no_documents):
    rows = [
        (1, "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + MIT.lower().replace("\n", "\n\n")),
        (2, None),
        (3, ""),
        (4, "text\n  released under the MIT licence\nmore\nLicensed under CC BY 4.0"),
        (5, BSD_2.replace("HOLDER", "OWNER")),
        (6, MIT + " But not for us."),
        (6, MIT),
    ]
    docs = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id long, text string, name string")
    found = sorted((x.doc_id, x.license or "", x.notices) for x in scan_licenses(spark, docs).collect())
    assert found == [
        (1, "MIT", []), (2, "", []), (3, "", []), (4, "", ["CC-BY-4.0", "MIT"]), (5, "BSD-2-Clause", []), (6, "", []), (6, "MIT", []),
    ]
    assert scan_licenses(spark, documents).count() == documents.count()
    assert scan_licenses(spark, no_documents).count() == 0


def test_full_texts_and_file_headers(spark):
    apache, gpl = ((Path(license_texts.__file__).parent / "licenses" / x).read_text() for x in ("Apache-2.0.txt", "GPL-3.txt"))
    header = apache[apache.index("   Licensed under the Apache") :]
    gnu = gpl[gpl.index("    This program is free software") : gpl.index("    This program is distributed")]
    rows = [
        (1, apache[: apache.index("   APPENDIX")]),
        (2, gpl.replace("https:", "http:")),
        (3, "# Copyright 2020 A. Person\n#\n" + "".join(f"# {x.strip()}\n" for x in header.splitlines()) + "\nimport os\n"),
        (4, f"/*\n * Tool\n *\n{gnu}\n */\nint main;"),
    ]
    found = {x.doc_id: (x.license, x.notices) for x in scan_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1][0] == "Apache-2.0" and found[2][0] == "GPL-3.0-only"
    assert found[3] == (None, ["Apache-2.0"]) and found[4] == (None, ["GPL-3.0-or-later"])


def test_other_scripts_and_long_texts(spark):
    def scan(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        start = time.perf_counter()
        return [x.license for x in scan_licenses(spark, docs).orderBy("doc_id").collect()], time.perf_counter() - start

    japanese = "これは小説の一部です。\n"
    assert scan([f"{japanese}Copyright (c) 2020 A. Person\n{MIT}", f"Copyright (c) 2020 A. Person\n{MIT}"])[0] == [None, "MIT"]
    for line in ("漢字かな交じりの行\n", "\n", " * \n"):
        scan([line * 1000])
        _, short = scan([line * 10_000])
        _, long = scan([line * 100_000])
        assert long < 30 * max(short, 0.5)
