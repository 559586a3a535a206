"""Text of common license notices, used as training data for the license classifier."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

# Notice sentences with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
)

# Name variants for each license family.
LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the AGPL", "the AGPLv3"),
    "Apache": ("the Apache License, Version 2.0", "the Apache License", "Apache-2.0"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-SA": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike License"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GPL",
        "the GPLv2",
        "the GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the LGPL", "the LGPLv3"),
    "MIT": ("the MIT License", "the MIT Licence", "an MIT-style license"),
    "MPL": ("the Mozilla Public License", "the MPL"),
    "public-domain": ("CC0", "CC0 1.0 Universal", "the Unlicense"),
}

# Boilerplate paragraphs and SPDX identifier lines for each license family.
LICENSE_PARAGRAPHS = {
    "AGPL": ("SPDX-License-Identifier: AGPL-3.0",),
    "Apache": (
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "BSD": (
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "GPL": (
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "SPDX-License-Identifier: LGPL-3.0",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "MIT": (
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction.",
    ),
    "MPL": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Licenses outside the listed families, used as training examples for the unknown class.
OTHER_LICENSE_NAMES = (
    "the Academic Free License",
    "the Artistic License, version 2",
    "the Boost Software License",
    "the Common Development and Distribution License",
    "a commercial license",
    "the Eclipse Public License, Version 2.0",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "the Open Database License",
    "the Open Government Licence",
    "the SIL Open Font License",
    "the zlib License",
)

# Hard negatives: synthetic sentences that share vocabulary with license notices.
NON_LICENSE_SENTENCES = (
    "All seats are reserved, and human rights are on the agenda.",
    "Free software is distributed at the public library.",
    "He studied at MIT before he wrote a program about the Apache people.",
    "Her driving license is subject to the following conditions.",
    "Permission was granted for the creative use of the commons.",
    "The band released a new version of this work.",
    "The general public may use the content of any file.",
    "The source code and documentation are available, as noted.",
    "The village is governed by a council under the terms of its charter.",
    "They are licensed to practise in an international court.",
)


@dataclass(frozen=True)
class LicenseCatalogue:
    """Training texts: ``templates`` per license family, notices per ``other`` license, ``generic``
    notice wording with no license name, and ``ordinary`` prose as negative examples."""

    templates: Mapping[str, Sequence[str]]
    other: Mapping[str, Sequence[str]]
    generic: Sequence[str]
    ordinary: Sequence[str]


def generate_notices(names: Iterable[str]) -> list[str]:
    """Format every notice template with every license name."""
    return [template.format(name) for name in names for template in NOTICE_TEMPLATES]


COMMON_LICENSES = LicenseCatalogue(
    templates={
        family: [
            *generate_notices(LICENSE_NAMES.get(family, ())),
            *LICENSE_PARAGRAPHS.get(family, ()),
        ]
        for family in sorted(LICENSE_NAMES.keys() | LICENSE_PARAGRAPHS.keys())
    },
    other={name: generate_notices([name]) for name in OTHER_LICENSE_NAMES},
    generic=generate_notices([""]),
    ordinary=NON_LICENSE_SENTENCES,
)
