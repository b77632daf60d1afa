"""Text templates for detecting common licenses, labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# License names as they appear in notices, e.g. "released under the MIT License".
_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Creative Commons templates are generated for every combination of these terms and versions.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# A distinctive sentence from each license's text or standard header.
_LICENSE_EXCERPTS = {
    "Apache-2.0": "Unless required by applicable law or agreed to in writing, software distributed under the License is"
    ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
    " or promote products derived from this software without specific prior written permission.",
    "GPL-2.0": "You can redistribute it and/or modify it under the terms of the GNU General Public License as published"
    " by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-3.0": "You can redistribute it and/or modify it under the terms of the GNU General Public License as published"
    " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    ' associated documentation files (the "Software"), to deal in the Software without restriction',
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"under {name}")
        for spdx_id, names in _NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-{version}", f"{name} {version}")
        for short_name, full_name in _CREATIVE_COMMONS_TERMS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
    ),
    *(LicenseTemplate(spdx_id, text) for spdx_id, text in _LICENSE_EXCERPTS.items()),
)
