"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template text and the license it identifies.

    Without ``keys``, the template is a phrase that must match word for word. With ``keys``, it is a notice that allows
    fuzzy matches, provided the keys (passages that distinguish it from similar notices) are intact. ``base`` flags the
    phrases that reports count separately. The text and each key must have at least three words.
    """

    label: str
    text: str
    keys: tuple[str, ...] = ()
    base: bool = False


# Maps each label to its identifier in the public SPDX license list.
_SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "bsd-4-clause": "BSD-4-Clause",
    "cc0": "CC0-1.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}

# Names of common public licenses, the openings of their standard notices, and the clauses that distinguish variants.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License", base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", base=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; version 2",
    ),
    LicenseTemplate("gpl-2", "version 2 of the GNU General Public License"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, version 3",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {spdx_id}")
        for label, spdx_id in _SPDX_IDENTIFIERS.items()
    ),
    LicenseTemplate(
        "agpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version",
        keys=("GNU Affero General",),
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        keys=("the Apache License",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright notice",
        keys=("source and binary",),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        keys=("endorse or promote",),
    ),
    LicenseTemplate(
        "bsd-4-clause",
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by the",
        keys=("advertising materials mentioning",),
    ),
    LicenseTemplate(
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
        keys=("GNU General Public", "either version 2"),
    ),
    LicenseTemplate(
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        keys=("GNU General Public", "either version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        keys=("or without fee",),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        keys=("free of charge",),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        keys=("Mozilla Public License",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        keys=("the public domain",),
    ),
)
