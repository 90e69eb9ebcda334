import numpy as np
import pytest

from brasa.llm import licenses


def test_planted_notices_are_found(spark):
    rng = np.random.default_rng(1)
    draw = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 500, n))
    rows, want = [(900, None, "x"), (901, "", "x"), (902, "license", "x"), (903, draw(3000), "x")], set()
    for i in range(200):
        name, notice = licenses.TEMPLATES[i % len(licenses.TEMPLATES)]
        rows.append((i, f"{draw(int(rng.integers(0, 60)))}\n{notice.upper() if i % 3 else notice}\n{draw(int(rng.integers(0, 60)))}", "x"))
        want.add((i, name))
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()} == want
    assert licenses.find_licenses(docs.limit(0)).count() == 0


KNOWN = licenses.Templates(licenses.TEMPLATES)
MIT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\ndocumentation files (the \"Software\"), to deal"
GPL = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n{}THIS SOFTWARE IS PROVIDED BY THE AUTHOR"
CLAUSE = "3. Neither the name of the author nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"


@pytest.mark.parametrize(
    ("notice", "names"),
    [
        ("Copyright 2020 Somebody. All rights reserved.", {"LicenseRef-All-Rights-Reserved"}),
        ("Released under the terms of the MIT License.", {"MIT"}),
        ("Distributed under the MIT license", {"MIT"}),
        (MIT, {"MIT"}),
        (GPL.format("", 3), {"GPL-3.0"}),
        (GPL.format("", 2), {"GPL-2.0"}),
        (GPL.format("Lesser ", 3), {"LGPL-3.0"}),
        (GPL.format("Affero ", 3), {"AGPL-3.0"}),
        (BSD.format(""), {"BSD-2-Clause"}),
        (BSD.format(CLAUSE), {"BSD-3-Clause"}),
        ("SPDX-License-Identifier: (ISC OR GPL-2.0-or-later WITH Classpath-exception-2.0)", {"ISC", "GPL-2.0"}),
        ("SPDX-License-Identifier: Zlib", {"Zlib"}),
        ("Licensed under CC BY 3.0.", set()),
        ("Few people have read the MIT License to its end.", set()),
    ],
)
@pytest.mark.parametrize("mark", ["", " * ", "# ", "//"])
def test_wrapped_and_reworded_notices(notice, names, mark):
    text = "\n".join(mark + line for line in ["some words before", *notice.split("\n"), "and some after"])
    words = licenses.find_words(*licenses.row_bytes(licenses.pa.array(["", text])))
    assert {(row, name) for row, name, _, _ in KNOWN.find(words)} == {(1, name) for name in names}
