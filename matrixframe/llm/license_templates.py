"""Labelled training data for the license classifier: names and standard wording of common public licenses."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The names, SPDX identifiers and standard sentences of one license family."""

    names: tuple[str, ...]
    tags: tuple[str, ...]
    sentences: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        """Return all example paragraphs that declare a license of this family."""
        notices = [
            template.format(name)
            for name in self.names
            for template in NOTICE_TEMPLATES
        ]
        return [
            *notices,
            *(f"SPDX-License-Identifier: {tag}" for tag in self.tags),
            *self.sentences,
        ]


# Common phrasings of a license notice, with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "This work is licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "Available under a {}",
)

LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Use of this source code is governed by a BSD-style license",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache License, Version 2.0", "Apache 2.0 License"),
        ("Apache-2.0",),
        (
            "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
            "License",
            "Licensed to the Apache Software Foundation under one or more contributor license agreements",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPLv2",
            "GPLv3",
        ),
        ("GPL-2.0-only", "GPL-3.0-or-later"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Lesser General Public License, version 3",
            "GNU LGPL",
            "LGPLv3",
        ),
        ("LGPL-2.1-only", "LGPL-3.0-or-later"),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "AGPL": LicenseFamily(
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
            "GNU AGPL",
            "AGPLv3",
        ),
        ("AGPL-3.0-only", "AGPL-3.0-or-later"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "Creative Commons Attribution 4.0 International License",
            "Creative Commons Attribution License",
            "CC BY 4.0",
        ),
        ("CC-BY-3.0", "CC-BY-4.0"),
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "Creative Commons Attribution-ShareAlike 4.0 International License",
            "CC BY-SA 4.0",
        ),
        ("CC-BY-SA-3.0", "CC-BY-SA-4.0"),
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "Creative Commons Attribution-NoDerivatives 4.0 International License",
            "CC BY-ND 4.0",
        ),
        ("CC-BY-ND-3.0", "CC-BY-ND-4.0"),
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "Creative Commons Attribution-NonCommercial 4.0 International License",
            "Creative Commons Attribution-NonCommercial-ShareAlike License",
            "Creative Commons Attribution-NonCommercial-NoDerivatives License",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
        ),
        ("CC-BY-NC-3.0", "CC-BY-NC-4.0"),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0 Universal", "CC0", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (),
        (
            "All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without the prior written permission of the publisher",
        ),
    ),
}

# Training examples for the unknown class: sentences that use license vocabulary but declare none of the families.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car",
    "The restaurant is licensed to sell wine under state law",
    "The prisoner was released under the terms of an amnesty",
    "The album was released under a different name",
    "They studied computer science at MIT",
    "The Apache web server version 2.0 is available for download",
    "The museum is open to the general public free of charge",
    "GNU tools and BSD systems are popular free software",
    "Mozilla published a new version of its browser",
    "The House of Commons debated creative industries and international rights",
    "All seats are reserved, and all rights of way remain",
    "Licensed under a custom agreement; see the license file for its terms",
    *LicenseFamily(
        (
            "Business Source License 1.1",
            "Eclipse Public License",
            "Boost Software License",
        ),
        (),
    ).templates(),
    "SPDX-License-Identifier: Zlib",
    "Which license should I choose for my source code",
    "Permission to build was granted by the council",
    "Please cc me on the confidential file",
    "The public may register a domain for any purpose",
    "Attribution of the painting is disputed",
)

# Text that commonly appears next to a license notice, regardless of family.
CONTEXT_SENTENCES = (
    "Copyright (c) 2020 The Authors.",
    "See the LICENSE file for details.",
    "This software and its documentation are",
    "Unless noted otherwise, the text of this page is",
    "version 1.0 2.0 3.0 or any later version",
)

# An n-gram made up only of these common words carries no signal.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)
