"""Licence notice templates used to generate training examples for the licence classifier."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

# Labels for text with no licence notice and for a notice outside the known licence families.
NONE, UNKNOWN = "none", "unknown"


@dataclass(frozen=True)
class LicenseFamily:
    """The names, standard notice and licence sentences, and SPDX identifiers of a licence family."""

    names: tuple[str, ...]
    sentences: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()

    @property
    def templates(self) -> list[str]:
        """Phrases that confirm this family. A paragraph must contain at least one."""
        return [
            *self.names,
            *self.sentences,
            *(f"SPDX-License-Identifier: {code}" for code in self.identifiers),
        ]


def _build_creative_commons_family(code: str, title: str) -> LicenseFamily:
    versions = ("4.0", "3.0", "2.0")
    return LicenseFamily(
        (
            *(f"CC {code} {version}" for version in versions),
            f"CC {code} license",
            f"Creative Commons {title} 4.0 International License",
            f"Creative Commons {title} 3.0 Unported License",
            f"Creative Commons {title} License",
        ),
        tuple(
            f"https://creativecommons.org/licenses/{code.lower()}/{version}/"
            for version in versions
        ),
        tuple(f"CC-{code}-{version}" for version in versions),
    )


def _build_gnu_family(
    code: str, title: str, versions: tuple[str, ...]
) -> LicenseFamily:
    return LicenseFamily(
        (
            f"GNU {title}",
            f"GNU {code}",
            f"{code} license",
            *(f"GNU {title}, version {version}" for version in versions),
            *(f"{code}v{version}" for version in versions),
            *(f"{code} {version}" for version in versions),
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the"
            f" GNU {title} as published by the Free Software Foundation",
            f"You should have received a copy of the GNU {title} along with this program.",
        ),
        tuple(
            f"{code}-{float(version)}-{scope}"
            for version in versions
            for scope in ("only", "or-later")
        ),
    )


LICENSE_FAMILIES: Mapping[str, LicenseFamily] = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "MIT/X11 License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial"
            " portions of the Software.",
            "License: MIT",
        ),
        ("MIT", "MIT-0"),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache License",
            "Apache 2.0",
        ),
        (
            "You may not use this file except in compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
        ("Apache-2.0", "Apache-1.1"),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD 3-Clause License",
            "BSD 2-Clause License",
            "New BSD License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
            " following disclaimer.",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
    ),
    "MPL": LicenseFamily(
        (
            "Mozilla Public License",
            "Mozilla Public License, version 2.0",
            "MPL 2.0",
            "MPL license",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
        ("MPL-2.0", "MPL-1.1"),
    ),
    "GPL": _build_gnu_family("GPL", "General Public License", ("2", "3")),
    "LGPL": _build_gnu_family("LGPL", "Lesser General Public License", ("2.1", "3")),
    "AGPL": _build_gnu_family("AGPL", "Affero General Public License", ("3",)),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _build_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0 Universal", "CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
        ("CC0-1.0", "Unlicense"),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "All rights reserved worldwide.",
            "Proprietary and confidential. All rights reserved.",
            "Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
        ),
    ),
}

# Licences outside the families above, used as training examples for the unknown class.
OTHER_LICENSES = (
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License 1.1",
    "CeCILL license",
    "Common Development and Distribution License",
    "Eclipse Public License, version 2.0",
    "Educational Community License, Version 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "ISC License",
    "LaTeX Project Public License",
    "Microsoft Public License",
    "Open Database License",
    "Open Government Licence v3.0",
    "PHP License, version 3",
    "PostgreSQL License",
    "Ruby License",
    "SIL Open Font License",
    "Server Side Public License",
    "Vim license",
    "zlib License",
)

# Common licence declarations, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "This project is published under the {}. See the LICENSE file for details.",
    "Use of this source code is governed by the {}.",
    "You may use, copy and share it under {}.",
    "License: {}",
)

# Copyright statements that often precede a notice.
COPYRIGHT_PREFIXES = ("", "Copyright (c) 2019 The Authors. ", "© 2024 Example Ltd. ")

# Synthetic negative examples that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "She lost her driving license on the way to the public library.",
    "The Apache lived in the south-west of the continent.",
    "He studied at MIT and was released from the team in 2004.",
    "A gnu is a large antelope that the general public rarely sees.",
    "All seats are reserved, and passengers have rights under the law.",
    "The bar is licensed to sell wine to any person over 18.",
    "Version 2.0 of the program was released under great pressure.",
    "This work is available in the public reading room, free of charge.",
    "The creative team met on the commons to share the project files.",
    "Use the source of the river as a domain for the following terms.",
    "You should have received a copy of the letter with this form.",
    "Mozilla published a new version of its software.",
)


def generate_labelled_notices(
    families: Mapping[str, LicenseFamily],
) -> Iterator[tuple[str, str, str]]:
    """Yield (label, paragraph, group) training examples, where group is the key for the holdout split.

    Examples of the unknown class are grouped by licence, because that class must generalize to unseen licences.
    """
    for label, family in families.items():
        notices = [
            template.format(name)
            for name in family.names
            for template in NOTICE_TEMPLATES
        ]
        for notice in notices:
            yield label, COPYRIGHT_PREFIXES[
                len(notice) % len(COPYRIGHT_PREFIXES)
            ] + notice, notice
        for notice in family.templates:
            yield from (
                (label, prefix + notice, prefix and prefix + notice)
                for prefix in COPYRIGHT_PREFIXES
            )
    for name in OTHER_LICENSES:
        for notice in (template.format(name) for template in NOTICE_TEMPLATES):
            yield UNKNOWN, COPYRIGHT_PREFIXES[
                len(notice) % len(COPYRIGHT_PREFIXES)
            ] + notice, name
    yield from (
        (NONE, prefix + sentence, "")
        for sentence in ("", *HARD_NEGATIVES)
        for prefix in COPYRIGHT_PREFIXES
    )
