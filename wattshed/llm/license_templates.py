"""Text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

# Many open licences also contain "All rights reserved", so this applies only when no other licence matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names used for each licence in one-line notices.
_LICENSE_ALIASES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "AGPL 3"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 Public Domain Dedication"],
    "GPL-2.0": ["GNU General Public License version 2", "GPL 2"],
    "GPL-3.0": ["GNU General Public License version 3", "GPL 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "LGPL 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense"],
}

# Grant clauses and standard file headers of the licences.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. {} This software is provided by the copyright holders and "
    "contributors as is and any express or implied warranties, including, but not limited to, the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed."
)
_LICENSE_NOTICES = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT.format(""),
    "BSD-3-Clause": _BSD_GRANT.format(
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *[
        (license_id, alias)
        for license_id, aliases in _LICENSE_ALIASES.items()
        for alias in aliases
    ],
    *[
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_ALIASES
    ],
    *_LICENSE_NOTICES.items(),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)

# Prefilter for candidate passages: every notice of the licences above matches this pattern.
NOTICE_PATTERN = (
    r"(?i)licen[sc]|rights reserved|public domain|permission|redistribut|creative commons"
    r"|cc[ -]by|cc0|gpl|mpl[ -]2|apache[ -]2"
)

# Words that are common in notices and do not help distinguish licences.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "available",
    "code",
    "content",
    "distributed",
    "file",
    "identifier",
    "is",
    "it",
    "licensed",
    "of",
    "project",
    "published",
    "released",
    "spdx",
    "terms",
    "the",
    "this",
    "under",
    "v",
    "version",
    "work",
)
