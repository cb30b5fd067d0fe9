"""Templates for common license texts and notices, labelled with SPDX identifiers where available."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

# Templates are serialized with every task, so cap their total size.
MAX_TEMPLATE_WORDS = 1_000_000


class Template(NamedTuple):
    """Reference text for fuzzy matching of one form of a license, ignoring case and punctuation.

    A passage must contain all `cues` to match. If it lacks any of the `names`, or the first number after the first
    name is not `version`, it is treated as a variant that may be a different license. Each cue and name must appear
    as a contiguous phrase. Any other word may differ.
    """

    license: str
    form: str
    text: str
    cues: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    version: str | None = None


def read_templates(df: DataFrame) -> list[Template]:
    """Load templates from a DataFrame of `Template` fields. `cues`, `names` and `version` may be missing or null."""
    templates_df = df.select(*(name for name in Template._fields if name in df.columns))
    if (
        templates_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    ) > 16 * MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates may have at most {MAX_TEMPLATE_WORDS} words in all"
        )
    records = (
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in templates_df.collect()
    )
    return sorted(
        (Template(**fields) for fields in records), key=lambda template: template[:3]
    )


# Full texts of the short permissive licenses, and standard file headers of the long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution. {more_clauses} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""

_ADVERTISING = """
All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the copyright holder."""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_OLD_MOZILLA_HEADER = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at https://www.mozilla.org/MPL/
Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either
express or implied. See the License for the specific language governing rights and limitations under the License."""

_DOCUMENTATION_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the {name}, Version {version}
or any later version published by the Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and
no Back-Cover Texts."""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# (SPDX identifier, name, title suffix following the name and version in the full text, file header)
_LONG_LICENSES = (
    ("Apache-2.0", "Apache License", "January 2004", _APACHE_HEADER),
    ("MPL-1.1", "Mozilla Public License", "1. Definitions", _OLD_MOZILLA_HEADER),
    ("MPL-2.0", "Mozilla Public License", "1. Definitions", _MOZILLA_HEADER),
    ("GPL-1.0", "GNU General Public License", "February 1989", _GNU_HEADER),
    ("GPL-2.0", "GNU General Public License", "June 1991", _GNU_HEADER),
    ("GPL-3.0", "GNU General Public License", "29 June 2007", _GNU_HEADER),
    ("LGPL-2.0", "GNU Library General Public License", "June 1991", _GNU_HEADER),
    ("LGPL-2.1", "GNU Lesser General Public License", "February 1999", _GNU_HEADER),
    ("LGPL-3.0", "GNU Lesser General Public License", "29 June 2007", _GNU_HEADER),
    ("AGPL-3.0", "GNU Affero General Public License", "19 November 2007", _GNU_HEADER),
    (
        "GFDL-1.2",
        "GNU Free Documentation License",
        "November 2002",
        _DOCUMENTATION_HEADER,
    ),
    (
        "GFDL-1.3",
        "GNU Free Documentation License",
        "3 November 2008",
        _DOCUMENTATION_HEADER,
    ),
)

# (SPDX identifier, name, full text, phrases that distinguish it from similar licenses)
_SHORT_LICENSES = (
    ("MIT", "MIT License", _MIT, ("free of charge", "substantial portions")),
    ("ISC", "ISC License", _ISC, ("with or without fee", "appear in all copies")),
    (
        "BSD-2-Clause",
        "BSD 2-Clause",
        _BSD.format(more_clauses=""),
        ("with the distribution. This software",),
    ),
    (
        "BSD-3-Clause",
        "BSD 3-Clause",
        _BSD.format(more_clauses=f"3. {_NO_ENDORSEMENT}"),
        ("endorse or promote",),
    ),
    (
        "BSD-4-Clause",
        "BSD 4-Clause",
        _BSD.format(more_clauses=f"3. {_ADVERTISING} 4. {_NO_ENDORSEMENT}"),
        ("advertising materials", "endorse or promote"),
    ),
)

# Creative Commons license types (abbreviation to full name) and versions.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _build_notice_templates(
    key: str, wording: str, cue: str, name: str, version: str | None = None
) -> list[Template]:
    """Build the "licensed under" and "released under" notice templates for a license."""
    texts = (f"{verb} under {wording}" for verb in ("licensed", "released"))
    return [
        Template(key, "notice", text, ("under", cue), (name,), version)
        for text in texts
    ]


def _build_tag_template(key: str) -> Template:
    label = "SPDX-License-Identifier"
    return Template(key, "tag", f"{label}: {key}", (label,), (f"{label}: {key}",))


def _build_templates() -> Iterator[Template]:
    for key, name, text, phrases in _SHORT_LICENSES:
        yield Template(key, "text", text, names=phrases)
        yield from (
            *_build_notice_templates(
                key, f"the {name.removesuffix(' License')} License", name, name
            ),
            _build_tag_template(key),
        )
    for key, name, title_suffix, header in _LONG_LICENSES:
        version = key.partition("-")[2]
        yield Template(
            key,
            "header",
            header.format(name=name, version=version),
            (),
            (name,),
            version,
        )
        yield Template(
            key,
            "title",
            f"{name} Version {version}, {title_suffix}",
            (name, title_suffix),
            (name,),
            version,
        )
        yield from (
            *_build_notice_templates(
                key, f"the {name}, Version {version}", name, name, version
            ),
            _build_tag_template(key),
        )
    for version, jurisdiction in _CREATIVE_COMMONS_VERSIONS.items():
        for abbreviation, terms in _CREATIVE_COMMONS_TERMS.items():
            key = f"CC-{abbreviation}-{version}"
            short_name = f"CC {abbreviation} {version}"
            name = f"Creative Commons {terms if version == '4.0' else terms.replace('Derivatives', 'Derivs')} {version}"
            yield from _build_notice_templates(
                key, f"a {name} {jurisdiction} License", "Creative Commons", name
            )
            yield from (
                *_build_notice_templates(key, short_name, "CC BY", short_name),
                _build_tag_template(key),
            )
    yield Template(
        "CC0-1.0",
        "title",
        "Creative Commons Legal Code CC0 1.0 Universal",
        ("Code CC0",),
        ("CC0 1.0",),
    )
    yield from (
        *_build_notice_templates("CC0-1.0", "CC0 1.0 Universal", "CC0 1.0", "CC0 1.0"),
        _build_tag_template("CC0-1.0"),
    )
    yield Template(
        "LicenseRef-All-Rights-Reserved",
        "notice",
        "All rights reserved",
        ("All rights reserved",),
    )


TEMPLATES = tuple(_build_templates())
