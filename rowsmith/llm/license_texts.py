"""Public licence notices and texts, by SPDX name, as they are commonly written."""

NOTICES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, '
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
        "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        "GNU General Public License for more details.",
    ),
]

#: Words that tell licences apart, besides all words with a digit: a notice must
#: have those of its template.
TELLING = set(
    "apache mit bsd isc gnu general lesser library affero mozilla eclipse boost zlib unlicense artistic later only "
    "endorse advertising cc commons attribution noncommercial noderivatives sharealike by nc nd sa".split()
)

_WARRANTY = (
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the"
)
for _id, _name, _versions in (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
):
    for _v in _versions:
        _short = _v.removesuffix(".0")
        _grant = f"is free software; you can redistribute it and/or modify it under the terms of the {_name}"
        NOTICES += [
            (f"{_id}-{_v}", f"Licensed under the {_name}, version {_short}."),
            (f"{_id}-{_v}", f"Licensed under the {_name} v{_v}."),
            (f"{_id}-{_v}", f"{_name} Version {_short}, Copyright (C) Free Software Foundation, Inc."),
            (f"{_id}-{_v}-only", f"{_grant} version {_short} as published by the Free Software Foundation."),
            (f"{_id}-{_v}-only", f"{_grant} as published by the Free Software Foundation; version {_short} of the License."),
            (
                f"{_id}-{_v}-or-later",
                f"{_grant} as published by the Free Software Foundation; either version {_short} of the License, or (at "
                f"your option) any later version. This program {_WARRANTY} {_name} for more details.",
            ),
            (
                f"{_id}-{_v}-or-later",
                f"{_grant} as published by the Free Software Foundation; either version {_short} of the License, or (at "
                "your option) any later version.",
            ),
        ]

for _code, _name in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _kind = {"4.0": "International", "3.0": "Unported"}.get(_v, "Generic")
        NOTICES += [
            (f"CC-{_code}-{_v}", f"This work is licensed under a Creative Commons {_name} {_v} {_kind} License."),
            (f"CC-{_code}-{_v}", f"Licensed under CC {_code} {_v}."),
        ]

_BSD = (
    "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_ENDORSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
NOTICES += [
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("BSD-2-Clause", f"{_BSD} {_AS_IS}"),
    ("BSD-3-Clause", f"{_BSD} {_ENDORSE} {_AS_IS}"),
    ("BSD-4-Clause", f"{_BSD} {_ADVERTISING} {_ENDORSE} {_AS_IS}"),
    *((f"BSD-{n}-Clause", f"Licensed under the BSD {n}-Clause License.") for n in (2, 3, 4)),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ISC}."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    *((f"MPL-{v}", f"Licensed under the Mozilla Public License, version {v}.") for v in ("1.1", "2.0")),
    *((f"EPL-{v}", f"made available under the terms of the Eclipse Public License v{v}") for v in ("1.0", "2.0")),
    *((f"EPL-{v}", f"made available under the terms of the Eclipse Public License {v}") for v in ("1.0", "2.0")),
    *((f"EPL-{v}", f"Licensed under the Eclipse Public License, version {v}.") for v in ("1.0", "2.0")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide.",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
]

#: Names by which licences are called, as ``(SPDX name, name)``. Case and marks don't count.
NAMES: list[tuple[str, str]] = [
    *((name, name) for name in dict.fromkeys(name for name, _ in NOTICES) if not name.startswith("LicenseRef-")),
    *(("MIT", name) for name in ("MIT License", "MIT licence", "MIT/X11 License", "Expat License")),
    *((f"BSD-{n}-Clause", f"{n}-Clause BSD") for n in (2, 3, 4)),
    *((f"BSD-{n}-Clause", f"BSD {n}-Clause License") for n in (2, 3, 4)),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "New BSD License"),
    ("BSD-3-Clause", "Modified BSD License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib"),
    ("Zlib", "zlib License"),
    ("CC0-1.0", "CC0"),
    ("CC0-1.0", "Creative Commons Zero"),
]
for _id, _called, _versions in (
    ("Apache", ("Apache", "Apache License", "Apache Software License"), ("1.1", "2.0")),
    ("GPL", ("GPL", "GNU GPL", "GNU General Public License"), ("1.0", "2.0", "3.0")),
    ("LGPL", ("LGPL", "GNU LGPL", "GNU Lesser General Public License"), ("2.1", "3.0")),
    ("AGPL", ("AGPL", "GNU AGPL", "GNU Affero General Public License"), ("3.0",)),
    ("MPL", ("MPL", "Mozilla Public License"), ("1.1", "2.0")),
    ("EPL", ("EPL", "Eclipse Public License"), ("1.0", "2.0")),
    ("BSL", ("Boost Software License",), ("1.0",)),
    ("Artistic", ("Artistic License",), ("2.0",)),
):
    for _v in _versions:
        _numbers = [f"{_name}{_mark}{_n}" for _name in _called for _mark in (" ", " v", "v", " version ") for _n in (_v, _v.removesuffix(".0"))]
        NAMES += [(f"{_id}-{_v}", _name) for _name in _numbers]
        if _id.endswith("GPL"):
            NAMES += [(f"{_id}-{_v}-only", f"{_name} only") for _name in _numbers]
            NAMES += [
                (f"{_id}-{_v}-or-later", f"{_name} or {_later}")
                for _name in _numbers
                for _later in ("later", "newer", "any later version", "at your option any later version")
            ]
for _name in ("Attribution", "Attribution-ShareAlike", "Attribution-NoDerivatives", "Attribution-NonCommercial",
              "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-NoDerivatives"):
    _code = "-".join({"Attribution": "BY", "ShareAlike": "SA", "NoDerivatives": "ND", "NonCommercial": "NC"}[_part] for _part in _name.split("-"))
    NAMES += [(f"CC-{_code}-{_v}", f"Creative Commons {_name} {_v}") for _v in ("1.0", "2.0", "2.5", "3.0", "4.0")]

#: Words before a name that put a text under the licence, rather than talk about it.
GRANTS = [
    *(f"{_verb} under" for _verb in "licensed relicensed released distributed redistributed available published provided offered shared is are".split()),
    "SPDX-License-Identifier",
    "License :: OSI Approved",
]
