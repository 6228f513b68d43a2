"""Templates for common licences: one-line notices and each licence's distinguishing paragraph."""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_CREATIVE_COMMONS = "a Creative Commons {} 4.0 International License"

# Licence names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", _CREATIVE_COMMONS.format("Attribution")],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        _CREATIVE_COMMONS.format("Attribution-ShareAlike"),
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        _CREATIVE_COMMONS.format("Attribution-NonCommercial"),
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        _CREATIVE_COMMONS.format("Attribution-NoDerivatives"),
    ],
    "Unlicense": ["the Unlicense"],
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation, either version {} of the License, or"
    " (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain the above"
    " copyright notice, this list of conditions and the following disclaimer. Redistributions in binary"
    " form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission."
)

# Grant clauses from the licence texts and their standard file headers.
_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction,'
        " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
        " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
        " furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
        " fee is hereby granted, provided that the above copyright notice and this permission notice appear"
        " in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} {_NO_ENDORSEMENT}",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of"
        " the MPL was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_GRANTS.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, f"{prefix} {name}")
        for spdx in _LICENSE_NAMES
        for name in _LICENSE_NAMES[spdx]
        for prefix in _NOTICE_PREFIXES
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
