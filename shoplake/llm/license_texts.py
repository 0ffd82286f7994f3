"""Wordings that show a licence: customary notices, standard headers, titles
and passages of the full texts.

A full text is found by passages of its own, so an excerpt that holds one of
them is found too.  Passages are short (at most 24 words), as the scan looks
for words that a text cannot do without.
"""

from __future__ import annotations

# Identifier, name within "GNU ... License", version, date in the title, short names.
GNU = [
    ("GPL-1.0", "General Public", "1", "February 1989", ["GPL"]),
    ("GPL-2.0", "General Public", "2", "June 1991", ["GPL"]),
    ("GPL-3.0", "General Public", "3", "29 June 2007", ["GPL"]),
    ("LGPL-2.0", "Library General Public", "2", "June 1991", ["LGPL"]),
    ("LGPL-2.1", "Lesser General Public", "2.1", "February 1999", ["LGPL"]),
    ("LGPL-3.0", "Lesser General Public", "3", "29 June 2007", ["LGPL"]),
    ("AGPL-3.0", "Affero General Public", "3", "19 November 2007", ["AGPL"]),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

WORDINGS: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "under the Apache License 2.0",
        "under the Apache 2.0 License",
        "Apache License Version 2.0, January 2004",
    ],
    "Apache-1.1": ["under the Apache License, Version 1.1", "The Apache Software License, Version 1.1"],
    "MIT": [
        "Released under the MIT License.",
        "under the MIT License",
        "under the terms of the MIT License",
        "under an MIT-style license",
        "The MIT License (MIT) Copyright",
        "MIT License Copyright (c)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ],
    "ISC": [
        "under the ISC License",
        "distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice",
    ],
    "0BSD": ["distribute this software for any purpose with or without fee is hereby granted. The software is provided \"as is\""],
    "Zlib": [
        "under the zlib License",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "under the Unlicense"],
    "BSD": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "under the BSD License",
        "under a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-2-Clause": [
        "under the BSD 2-Clause License",
        "under the 2-Clause BSD License",
        "under the Simplified BSD License",
        "other materials provided with the distribution. This software is provided by",
    ],
    "BSD-3-Clause": [
        "under the BSD 3-Clause License",
        "under the 3-Clause BSD License",
        "under the New BSD License",
        "other materials provided with the distribution. Neither the name of",
        "other materials provided with the distribution. 3. Neither the name of",
    ],
    "BSD-4-Clause": ["All advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "GPL": [
        "under the GNU General Public License",
        "under the terms of the GNU General Public License",
        "under the GNU GPL",
        "under the GPL",
    ],
    "LGPL": ["under the GNU Lesser General Public License", "under the terms of the GNU Lesser General Public License", "under the LGPL"],
    "AGPL": ["under the GNU Affero General Public License", "under the terms of the GNU Affero General Public License", "under the AGPL"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "under the Mozilla Public License 2.0",
        "under the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Mozilla Public License Version 1.1 1. Definitions",
    ],
    "EPL-1.0": ["under the terms of the Eclipse Public License v1.0", "Eclipse Public License - v 1.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License 2.0", "under the terms of the Eclipse Public License v. 2.0",
                "Eclipse Public License - v 2.0"],
    "Artistic-2.0": ["under the Artistic License 2.0", "The Artistic License 2.0 Copyright"],
    "CC0-1.0": [
        "Creative Commons CC0 1.0 Universal",
        "CC0 1.0 Universal Public Domain Dedication",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
}

for _id, _name, _version, _date, _short in GNU:
    WORDINGS[_id] = [
        f"This work is licensed under the GNU {_name} License, version {_version}.",
        f"under the GNU {_name} License, version {_version}",
        f"under the GNU {_name} License v{_version}",
        f"under the terms of the GNU {_name} License, version {_version}",
        f"under the terms of version {_version} of the GNU {_name} License",
        f"GNU {_name} License as published by the Free Software Foundation, either version {_version} of the License",
        f"GNU {_name} License as published by the Free Software Foundation, version {_version}",
        f"GNU {_name} License version {_version} as published by the Free Software Foundation",
        f"GNU {_name} License Version {_version}, {_date}",
        *[f"under the {g}{s}{v}{_version}" for s in _short for g in ("", "GNU ") for v in ("v", " v", " version ", " ")],
    ]

for _code, _name in CREATIVE_COMMONS.items():
    for _version, _scope in CREATIVE_COMMONS_VERSIONS.items():
        WORDINGS[f"CC-{_code}-{_version}"] = [
            f"Licensed under CC {_code} {_version}.",
            f"under a CC {_code} {_version} license",
            f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License.",
            f"Creative Commons {_name} {_version} {_scope}",
            f"creativecommons.org/licenses/{_code}/{_version}",
        ]

for _id, _texts in WORDINGS.items():
    _texts.append(f"SPDX-License-Identifier: {_id}")
