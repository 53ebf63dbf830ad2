"""Text templates for common licences: one-line notices, standard headers and short full texts."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a licence. ``license`` is its SPDX identifier."""

    license: str
    category: str
    text: str


# Creative Commons licence type -> (category, *full names).
CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (
        "restricted",
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
}
# GNU licence identifier -> (kind, version).
GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# SPDX identifier -> (category, *names used in notices).
LICENSES = {
    "MIT": ("permissive", "the MIT License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "ISC": ("permissive", "the ISC License"),
    "CC0-1.0": ("public_domain", "CC0 1.0"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License 2.0"),
}
LICENSES |= {
    name: (
        "copyleft",
        f"the GNU {kind} Public License, version {version}",
        f"the {name}",
    )
    for name, (kind, version) in GNU.items()
}
LICENSES |= {
    f"CC-{kind}-{version}": (
        category,
        f"CC {kind} {version}",
        *(f"a Creative Commons {name} {version}" for name in names),
    )
    for kind, (category, *names) in CREATIVE_COMMONS.items()
    for version in ("2.0", "3.0", "4.0")
}
NOTICE_PREFIXES = ("Licensed under", "Released under", "Under the terms of")

# Normalised words that distinguish licences with nearly identical text.
DISCRIMINATIVE_WORDS = frozenset(
    "affero agpl alike apache bsd cc commercial commons derivatives derivs endorse gnu gpl isc lesser lgpl mit mozilla "
    "mpl nc nd sa unlicense".split()
)
VERSIONS = frozenset("1 1.1 2 2.1 2.5 3 4".split())

# The published texts and standard headers, without their copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_CONDITIONS}\n\n{BSD_NO_ENDORSEMENT}\n\n{BSD_DISCLAIMER}",
    "Apache-2.0": APACHE_HEADER,
    **{
        name: GNU_HEADER.format(kind=kind, version=version)
        for name, (kind, version) in GNU.items()
    },
    "MPL-2.0": MPL_HEADER,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def build_standard_templates() -> list[LicenseTemplate]:
    templates = [
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."
        )
    ]
    for identifier, (category, *names) in LICENSES.items():
        notices = [f"{prefix} {name}." for prefix in NOTICE_PREFIXES for name in names]
        texts = (
            *notices,
            f"SPDX-License-Identifier: {identifier}",
            LICENSE_TEXTS.get(identifier),
        )
        templates += [
            LicenseTemplate(identifier, category, text) for text in texts if text
        ]
    return templates
