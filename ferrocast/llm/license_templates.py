"""Notice and full-text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

# An "all rights reserved" notice. Many licensed files also contain one, so any licence grant takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# A licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

# Format strings for one-line licence notices.
_NOTICE_PHRASES = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
)

_LICENSE_NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC0-1.0": "CC0 1.0 Universal Public Domain Dedication",
    "EPL-2.0": "Eclipse Public License 2.0",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
}

# GNU licences as (SPDX identifier, name, version).
_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# The Creative Commons conditions, and the combinations and versions in use.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("3.0", "4.0")

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
    EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

# Standard headers, and the grant clauses of the short licences.
STANDARD_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    ),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
    SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
    above copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means.""",
    **{
        spdx: _GNU_HEADER.format(name=name, version=version)
        for spdx, name, version in _GNU_LICENSES
    },
}


def _format_cc_title(combination: str, version: str) -> str:
    return (
        "-".join(_CC_CONDITIONS[condition] for condition in combination.split("-"))
        + f" {version}"
    )


def _iter_license_names() -> Iterator[tuple[str, str]]:
    yield from _LICENSE_NAMES.items()
    yield from (
        (spdx, f"{name}, version {version}") for spdx, name, version in _GNU_LICENSES
    )
    for combination in _CC_COMBINATIONS:
        for version in _CC_VERSIONS:
            yield f"CC-{combination}-{version}", f"CC {combination} {version}"
            yield f"CC-{combination}-{version}", f"Creative Commons {_format_cc_title(combination, version)} License"


def load_license_texts() -> dict[str, str]:
    """Load the full licence texts bundled with the package."""
    paths = sorted(Path(__file__).with_name("license_texts").glob("*.txt"))
    return {path.stem: path.read_text("utf-8") for path in paths}


def _derive_missing_texts(texts: dict[str, str]) -> Iterator[tuple[str, str]]:
    """Yield fallbacks for licences with no bundled text by replacing the title in texts from the same family.

    Related licences differ by only a few clauses, so without these fallbacks a non-commercial licence
    would be misclassified as a commercial one.
    """
    families = [
        {
            spdx: name
            for spdx, name, _ in _GNU_LICENSES
            if spdx in ("AGPL-3.0", "GPL-3.0")
        },
        *(
            {
                f"CC-{combination}-{version}": _format_cc_title(combination, version)
                for combination in _CC_COMBINATIONS
            }
            for version in _CC_VERSIONS
        ),
    ]
    for titles in families:
        for spdx in sorted(titles.keys() - texts.keys()):
            for related_spdx in sorted(titles.keys() & texts.keys()):
                yield spdx, texts[related_spdx].replace(
                    titles[related_spdx], titles[spdx]
                )


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (SPDX identifier, text) pairs. A licence can have several templates."""
    names = list(_iter_license_names())
    texts = load_license_texts()
    identifiers = sorted({*dict(names), *STANDARD_TEXTS})
    return [
        *texts.items(),
        *_derive_missing_texts(texts),
        *STANDARD_TEXTS.items(),
        *(
            (spdx, phrase.format(name))
            for spdx, name in names
            for phrase in _NOTICE_PHRASES
        ),
        *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in identifiers),
        (ALL_RIGHTS_RESERVED, "All rights reserved"),
    ]
