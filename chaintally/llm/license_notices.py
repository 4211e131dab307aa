"""Templates for common license notices, labeled with their SPDX identifiers."""

from collections.abc import Iterator

# GNU licenses: abbreviation -> (full name, versions).
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
# Creative Commons licenses (abbreviation -> full name) and their versions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("3.0", "4.0")

# Short notices and distinctive excerpts from license texts and standard headers.
_NOTICE_TEXTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License",
        "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}


def _generate_notices() -> Iterator[tuple[str, str]]:
    for spdx_id, texts in _NOTICE_TEXTS.items():
        for text in texts:
            yield spdx_id, text
    for abbreviation, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            spdx_id = f"{abbreviation}-{float(version)}"
            yield spdx_id, f"licensed under the {name}, version {version}"
            terms = f"terms of the {name} as published by the Free Software Foundation"
            yield spdx_id, f"{terms}, either version {version} of the License"
    for abbreviation, name in _CC_LICENSES.items():
        for version in _CC_VERSIONS:
            yield f"CC-{abbreviation}-{version}", f"Licensed under CC {abbreviation} {version}"
            yield f"CC-{abbreviation}-{version}", f"Creative Commons {name} {version}"


NOTICES = tuple(_generate_notices())
