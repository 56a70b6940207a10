import textwrap

from tests.llm.corpus import documents, odd_rows, prose
from tripwise.llm.license_scan import NOTICES, scan_licenses


def test_finds_notices_and_leaves_other_text_alone(spark):
    families = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows = odd_rows() + [(i, prose(i, 200), "s") for i in range(300)]
    rows += [(1000 + i, f"{prose(i, 40).strip()}\n{text}\n{prose(i + 1, 20)}", "s") for i, (_, text) in enumerate(families)]
    rows += [(2000 + i, f"Alle Rechte. {text.upper()} {prose(i, 5).split()[0]}", "s") for i, (_, text) in enumerate(families)]
    rows += [(3000, "The license plate of the car is under the general version of the work.", "s"),
             (3001, "You may use this software to modify the public terms and conditions of any kind.", "s")]
    got = scan_licenses(spark, documents(spark, rows)).collect()
    found = {r["doc_id"]: r["family"] for r in got}
    assert found == {k + i: name for k in (1000, 2000) for i, (name, _) in enumerate(families)}
    lines = {r["doc_id"]: (r["paragraph"], r["notice"]) for r in got}
    for i, t, _ in rows:
        if i in lines:
            assert t.split("\n")[lines[i][0]] == lines[i][1]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""


def test_finds_wrapped_notices_and_other_versions(spark):
    rows = [(i, prose(i, 200), "s") for i in range(300)]
    want = {}
    for name, notice in (("MIT", MIT), ("GPL", GPL), ("BSD", BSD)):
        for mark in ("", "# ", " * ", "// ", "-- ", "% "):
            for width in (70, 80):
                lines = textwrap.wrap(notice, width, initial_indent=mark, subsequent_indent=mark)
                want[1000 + len(want)] = (name, 2)
                rows.append((999 + len(want), "\n".join(["import os", mark, *lines, mark, "x = 1"]), "s"))
    for name, notice in (("CC-BY-NC", "Licensed under CC BY-NC 3.0"), ("CC-BY", "Licensed under CC BY 2.5."),
                         ("GPL", "This work is licensed under the GNU General Public License, version 2."),
                         ("MPL-1.1", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.")):
        want[1000 + len(want)] = (name, 1)
        rows.append((999 + len(want), f"Intro\n{notice}\n{prose(len(want), 30)}", "s"))
    rows.append((2000, "Licensed under CC BY 4.0.\nLicensed under CC BY 4.0.\nLicensed under the MIT License.", "s"))
    got = scan_licenses(spark, documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["family"], r["paragraph"]) for r in got if r["doc_id"] < 2000} == want
    assert [(r["paragraph"], r["family"]) for r in got if r["doc_id"] == 2000] == [(0, "CC-BY"), (1, "CC-BY"), (2, "MIT")]


def test_empty_table(spark):
    assert scan_licenses(spark, documents(spark, [])).count() == 0
