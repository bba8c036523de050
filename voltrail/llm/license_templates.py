"""Texts, headers and notices of common licences, labelled with their SPDX identifiers."""

from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Limit the total size because templates are collected to the driver and their index is broadcast.
MAX_TEMPLATE_BYTES = 16 << 20


class Template(NamedTuple):
    """A licence template. `form` indicates a full text, standard header, notice or SPDX tag."""

    license: str
    form: str
    text: str


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

UNLICENSE_HEADER = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# Identifier, name and version of the GNU licences.
GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

# Creative Commons licence codes, full names of their elements, and versions.
CC_CODES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_ELEMENT_NAMES = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
CC_VERSIONS = ["3.0", "4.0"]


def get_standard_templates() -> list[Template]:
    """Return the built-in licence texts, headers, SPDX tags and notices such as "under the MIT License"."""
    templates = [
        Template("MIT", "text", MIT),
        Template("ISC", "text", ISC),
        Template("BSD-2-Clause", "text", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
        Template(
            "BSD-3-Clause",
            "text",
            f"{BSD_CONDITIONS} {BSD_NO_ENDORSEMENT} {BSD_DISCLAIMER}",
        ),
        Template("Unlicense", "header", UNLICENSE_HEADER),
        Template("Apache-2.0", "header", APACHE_HEADER),
        Template("MPL-2.0", "header", MPL_HEADER),
        Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"),
    ]
    license_names = [
        ("MIT", "the MIT License"),
        ("ISC", "the ISC License"),
        ("BSD-2-Clause", "the BSD 2-Clause License"),
        ("BSD-3-Clause", "the BSD 3-Clause License"),
        ("Apache-2.0", "the Apache License, Version 2.0"),
        ("Apache-2.0", "the Apache License 2.0"),
        ("MPL-2.0", "the Mozilla Public License 2.0"),
        ("CC0-1.0", "CC0 1.0"),
    ]
    for spdx_id, name, version in GNU_LICENSES:
        templates.append(
            Template(spdx_id, "header", GNU_HEADER.format(name=name, version=version))
        )
        license_names += [
            (spdx_id, f"the {name}, version {version}"),
            (spdx_id, f"the {name} v{version}"),
        ]
    for code in CC_CODES:
        full_name = "-".join(CC_ELEMENT_NAMES[element] for element in code.split("-"))
        for version in CC_VERSIONS:
            variants = (
                f"CC {code}",
                f"a Creative Commons {full_name}",
                f"the Creative Commons {full_name}",
            )
            license_names += [
                (f"CC-{code}-{version}", f"{variant} {version}") for variant in variants
            ]

    templates += [
        Template(spdx_id, "notice", f"under {name}") for spdx_id, name in license_names
    ]
    tags = {
        spdx_id: f"SPDX-License-Identifier: {spdx_id}" for spdx_id, _ in license_names
    }
    return templates + [Template(spdx_id, "tag", tag) for spdx_id, tag in tags.items()]


def read_templates(spark: SparkSession, folder: str) -> list[Template]:
    """Read full texts from a folder of `<identifier>.txt` files, such as the SPDX licence list, sorted by identifier.

    Raises `ValueError` if the total file size exceeds `MAX_TEMPLATE_BYTES`.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    if files_df.agg(F.zeroifnull(F.sum("length"))).first()[0] > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"{folder} holds more than {MAX_TEMPLATE_BYTES} bytes of templates"
        )
    return sorted(
        Template(
            PurePosixPath(path).name.removesuffix(".txt"),
            "text",
            content.decode(errors="replace"),
        )
        for path, content in files_df.select("path", "content").collect()
    )
