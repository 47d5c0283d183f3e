"""Licences and revisits on small made-up folders and captures."""

from __future__ import annotations

import textwrap
from datetime import datetime, timedelta

from loam.llm.license_texts import known_texts
from loam.llm.licenses import scan_licenses
from loam.llm.revisits import resolve_revisits


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/x.py", "text"), ("a/b/COPYING", "Released under the MIT License."),
        ("a/b/c/y.py", "text\nLicensed under CC BY-NC 4.0.\nmore"), ("a/b/c/z.py", None), ("a/b/w.py", "driving licenses are issued here and there by many offices"),
        (None, "Released under the MIT License."), ("a/x.py", "text"),
    ]
    table = spark.createDataFrame([(p, t, "clash") for p, t in files], "path string, text string, license_id string")
    rows = sorted(((r["path"] or "", r["license_id"], r["basis"], r["license_directory"]) for r in scan_licenses(table).collect()))
    assert rows == [
        ("", None, "none", None), ("LICENSE", "Apache-2.0", "own", None), ("a/b/COPYING", "MIT", "own", None),
        ("a/b/c/y.py", "CC-BY-NC-4.0", "own", None), ("a/b/c/z.py", "MIT", "inherited", "a/b"), ("a/b/w.py", "MIT", "inherited", "a/b"),
        ("a/x.py", "Apache-2.0", "inherited", ""), ("a/x.py", "Apache-2.0", "inherited", "")]
    assert scan_licenses(table.where("false")).count() == 0


def test_licences_in_all_spellings_of_files(spark):
    """Notices, titles and whole texts of every known licence, wrapped, commented, and in small letters."""
    def commented(text, sign):
        return "\n".join(f"{sign} {line}" for line in ["Copyright 2021 Ana Roe", "", *textwrap.wrap(text, 60), ""]) + "\n\nimport os\nprint(1)"

    files = []
    for k, (license_id, text) in enumerate(known_texts()):
        files += [(f"{license_id}/{k}/a.py", commented(text, "#")), (f"{license_id}/{k}/b.c", commented(text, " *")),
                  (f"{license_id}/{k}/LICENSE", "Copyright (c) 2021 Ana Roe\n\n" + "\n".join(textwrap.wrap(text, 70)).lower().replace("cc0", "CC0"))]
    files += [
        ("GPL-3.0/COPYING", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n"
                            " Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is not allowed."),
        ("none/1", "The licence to drive was lost.\nThe shop has a license to sell wine until 2030."), ("none/2", "SPDX-License-Identifier: Zlib"),
        ("none/3", "permission " * 3000),
    ]
    found = {r.path: r.license_id for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: i for p, i in found.items() if (i or "none") != p.split("/")[0]} == {}


def test_revisits_find_the_latest_earlier_response(spark):
    start = datetime(2024, 1, 1)
    at = lambda hours: start + timedelta(hours=hours)
    rows = [
        (1, "http://Ex.com:80/a/?b=2&a=1#x", at(0), "response", {"ETag": '"1"', "Server": "s", "Date": "d1"}),
        (2, "https://ex.com/a?a=1&b=2&utm_source=n", at(0.5), "revisit", {"etag": 'W/"1"', "date": "d2", "Server": "other"}),
        (3, "http://ex.com/a?a=1&b=2", at(30), "response", {"ETag": '"2"'}),
        (4, "http://ex.com/a?a=1&b=2", at(90), "revisit", {"ETag": '"1"'}),
        (5, "http://ex.com/a?a=1&b=2", at(91), "revisit", {"ETag": '"2"', "etag": '"2"'}),
        (6, "http://ex.com/other", at(1), "revisit", None), (7, None, at(1), "revisit", {}), (8, "http://ex.com/a?a=1&b=2", None, "revisit", {}),
        (9, "http://ex.com/a?a=1&b=2", at(92), "revisit", None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>")
    found = {r["record_id"]: r for r in resolve_revisits(table).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in found.items()} == {
        2: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 3), 6: ("missing", None), 7: ("missing", None),
        8: ("missing", None), 9: ("unverified", None)}
    assert found[2]["headers"] == {"etag": 'W/"1"', "date": "d2", "server": "s"}
    assert resolve_revisits(table.where("false")).count() == 0
