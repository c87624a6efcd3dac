"""Notice templates for common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license identifier and one variant of its notice text."""

    license: str
    wording: str


# License names used in short notices such as "Released under the MIT License."
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPL v2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPL v3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
}
# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# The name and version used in each GNU license's standard notice.
_GNU = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# The standard notices, and the grants and conditions of the short licenses.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {} Public License as published by the Free Software Foundation, either version
    {} of the License, or (at your option) any later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"""{_BSD} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}


def common_templates() -> list[Template]:
    """Return templates for the full notices, short notices and SPDX tags of common open licenses."""
    names = _LICENSE_NAMES | {
        f"CC-{short}-{version}": [
            f"CC {short} {version}",
            f"a Creative Commons {long} {version}",
        ]
        for short, long in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    }
    return [
        *(Template(license, wording) for license, wording in _LICENSE_TEXTS.items()),
        *(
            Template(license, _GNU_NOTICE.format(*name))
            for license, name in _GNU.items()
        ),
        *(
            Template(license, f"under {name}")
            for license in names
            for name in names[license]
        ),
        *(
            Template(license, f"SPDX-License-Identifier: {license}")
            for license in names
        ),
    ]
