"""Notices are found where they stand, and only there."""

import itertools
import random

from rowsmith.llm.decontamination import words_of
from rowsmith.llm.license_scan import COVERAGE, find_licenses, license_report, longest_increasing, patience
from rowsmith.llm.license_texts import NOTICES


def test_alignment_is_increasing_and_long():
    rng = random.Random(1)
    for _ in range(200):
        seconds = rng.sample(range(9), 7)
        pairs = list(enumerate(seconds))
        best = max(n for n in range(8) for c in itertools.combinations(seconds, n) if list(c) == sorted(c))
        run = longest_increasing(pairs)
        assert len(run) == best and run == sorted(run) and [b for _, b in run] == sorted(b for _, b in run)
    a, b = b"x the quick brown fox jumps y".split(), b"the very quick brown fox z jumps".split()
    assert [a[i] for i, _ in patience(a, b)] == [b[j] for _, j in patience(a, b)] == b"the quick brown fox jumps".split()


def test_documents_with_notices(spark, sf_dir):
    # These five sentences are the only notices in the test documents.
    lines = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-all-rights-reserved",
    }
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    want = {d.doc_id: sorted(n for line, n in lines.items() for _ in range((d.text or "").count(line))) for d in docs}
    got = {r.doc_id: sorted(x.license for x in r.licenses) for r in license_report(spark, sf_dir).collect()}
    assert got == want and any(want.values())


def test_versions_and_relatives_are_told_apart(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        gnu.format("General Public License", 2): ["GPL-2.0-or-later"],
        gnu.format("General Public License", 3): ["GPL-3.0-or-later"],
        gnu.format("General Public License", 7): [],
        gnu.format("Lesser General Public License", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("Affero General Public License", 3): ["AGPL-3.0-or-later"],
        "This project is licensed under the Mozilla Public License, version 2.0.": ["MPL-2.0"],
        "It is licensed under the BSD 3-Clause License, see there.": ["BSD-3-Clause"],
        "Photos are licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
        "Photos are licensed under CC BY 9.0.": [],
        "All human rights are reserved for people.": [],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc: [x.license for x in r.licenses] for r in find_licenses(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def test_changed_texts_and_odd_rows(spark):
    mit = next(t for n, t in NOTICES if n == "MIT" and len(t) > 100)
    changed = mit.replace("Software", "Program", 3).replace("AUTHORS", "FOO PROJECT")
    rows = [(1, "intro words " * 50 + changed + " the end of it" * 40), (2, None), (3, ""), (4, "You need a driving license under the law."), (5, "Released under the MIT License. x\nReleased under the MIT License."), (None, "Licensed under the Zebra License.")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, licenses int")
    got = {r.doc: [x.license for x in r.licenses] for r in find_licenses(docs).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["MIT", "MIT"], None: []}
    assert find_licenses(docs.limit(0)).count() == 0


def test_a_plain_alignment_accepts_the_same_notices():
    # Gaps without a word that is unique in both stay open, so patience may align a few words less.
    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        return row[-1]

    rng = random.Random(4)
    for _, notice in NOTICES:
        words = words_of(notice)
        for _ in range(3):
            # A copy of the notice with a tenth of its words changed, dropped or followed by another.
            changed = [v for w in words for v in rng.choices(([w], [b"zebra"], [], [w, b"zebra"]), (27, 1, 1, 1))[0]]
            found, most = len(patience(changed, words)), common(changed, words)
            assert found <= most and (found >= COVERAGE * len(words)) == (most >= COVERAGE * len(words))


def test_notices_as_people_write_them_and_mere_mentions(spark):
    # All sentences are made up for this test.
    notices = {
        "SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "SPDX-License-Identifier: 0BSD": ["0BSD"],
        "SPDX-License-Identifier: CC0-1.0": ["CC0-1.0"],
        "The tool is released under the Apache 2.0 license.": ["Apache-2.0"],
        "Code: licensed under Apache v2.": ["Apache-2.0"],
        "Licensed under the GPLv3": ["GPL-3.0"],
        "Licensed under the GPLv2 or later.": ["GPL-2.0-or-later"],
        "It is distributed under the GNU GPL version 2 only.": ["GPL-2.0-only"],
        "This work is licensed under the GNU General Public License, version 3 or later.": ["GPL-3.0-or-later"],
        "You may share it under the terms of the GNU LGPL version 2.1.": ["LGPL-2.1"],
        "The server is available under the AGPL v3.": ["AGPL-3.0"],
        "Creative Commons Attribution-ShareAlike 4.0 License": ["CC-BY-SA-4.0"],
        "Photos\nCreative Commons Attribution 3.0 Unported\nby a friend": ["CC-BY-3.0"],
        "Text is available under CC BY-SA 4.0, as always.": ["CC-BY-SA-4.0"],
        "Licensed under the Apache License, Version 2.0 or MIT license": ["Apache-2.0", "MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "It is dual-licensed under MIT and GPL v2.": ["MIT", "GPL-2.0"],
        "This project is under the MIT License.": ["MIT"],
        "License :: OSI Approved :: MIT License": ["MIT"],
        "MIT License\n\nCopyright by someone": ["MIT"],
        "Released under the 3-clause BSD license.": ["BSD-3-Clause"],
        "Published under the New BSD License.": ["BSD-3-Clause"],
        "Provided under the Simplified BSD License.": ["BSD-2-Clause"],
        "Licensed under MPL 2.0.": ["MPL-2.0"],
        "Subject to the terms of the Mozilla Public License 1.1.": ["MPL-1.1"],
        "Offered under the Eclipse Public License 2.0": ["EPL-2.0"],
        "Distributed under the Boost Software License 1.0": ["BSL-1.0"],
        "Code is released under MIT/X11 License, docs under CC BY 4.0.": ["MIT", "CC-BY-4.0"],
        "Licensed under the ISC license": ["ISC"],
    }
    mentions = """The MIT License is short.
We compared GPLv3 with Apache 2.0.
Er kam mit dem Rad.
mit
The team is under MIT supervision.
Questions about the GNU General Public License version 3 are common.
Many companies avoid the AGPL v3 in their products.
Lawyers explained Creative Commons Attribution 4.0 to the class.
Is the Apache License, Version 2.0 compatible with GPLv2?
The Mozilla Public License 2.0 was published in 2012.
She prefers the BSD 3-Clause License over others.
A talk on CC0 and open data
He wrote his thesis at MIT and Harvard.
An Apache helicopter flew under the bridge.
The Apache 2.4 server is fast.
An eclipse of the sun is visible in 2.0 hours.
You need a driving license under the law.
The boost in software sales came in version 1.0.
Zlib is a library that packs data.
ISC is the name of a conference.
The GPL 2 text has seventeen pages or so.
Is this licensed under anything?
It was released under pressure.
The film was released under the title Mit Liebe.
Read the artistic license 2.0 debate in full.
Both GPLv2 and GPLv3 were written by lawyers.
The LGPL 2.1 differs from the LGPL 3.0.
Attribution is a matter of good manners.
Licensed under the GPL 2.9.
The common rules apply to creative people 4.0 times as often.
Our driver has a license and MIT License experience.""".split("\n")
    texts = [*notices, *mentions]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc]: [x.license for x in r.licenses] for r in find_licenses(docs).collect()}
    assert got == notices | dict.fromkeys(mentions, [])
    assert len(notices) > 30 and len(mentions) > 30
