"""Templates for public license texts and common license names, keyed by SPDX identifier."""

import re
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a ``license`` and its ``category``.

    A passage matches only if it contains the exact word sequence in ``key_phrase``.
    """

    license: str
    category: str
    text: str
    key_phrase: str = ""


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Aliases used for each license in notices.
_LICENSE_NAMES = {
    ("CC0-1.0", "public_domain"): ["CC0 1.0", "Creative Commons Zero"],
    ("Unlicense", "public_domain"): ["Unlicense"],
    ("MIT", "permissive"): ["MIT License"],
    ("ISC", "permissive"): ["ISC License"],
    ("BSD-2-Clause", "permissive"): ["BSD 2-Clause License", "Simplified BSD License"],
    ("BSD-3-Clause", "permissive"): ["BSD 3-Clause License", "New BSD License"],
    ("Apache-2.0", "permissive"): [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0",
    ],
    ("BSL-1.0", "permissive"): ["Boost Software License, Version 1.0"],
    ("Zlib", "permissive"): ["zlib License"],
    ("MPL-2.0", "copyleft"): [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0",
    ],
    ("EPL-2.0", "copyleft"): ["Eclipse Public License 2.0"],
}
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
}
_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_COMMONS_TITLES = {
    "3.0": "Legal Code {name} 3.0 Unported",
    "4.0": "Creative Commons {name} 4.0 International Public License",
}
_COMMONS_LICENSES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# License grant clauses and the standard notices recommended by the license stewards.
_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""
_LICENSE_TEXTS = {
    ("MIT", "permissive"): """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ("ISC", "permissive"): """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ("BSD-2-Clause", "permissive"): _BSD_CLAUSES,
    ("BSD-3-Clause", "permissive"): _BSD_CLAUSES + _BSD_THIRD_CLAUSE,
    (
        "Apache-2.0",
        "permissive",
    ): """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    (
        "MPL-2.0",
        "copyleft",
    ): """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    ("Unlicense", "public_domain"): """
        This is free and unencumbered software released into the public domain.""",
    ("LicenseRef-All-Rights-Reserved", "proprietary"): "All rights reserved.",
}

# These licenses are nearly identical to variants that grant different rights, such as the Affero
# and NonCommercial licenses. The key phrases disambiguate them.
_KEY_PHRASES = {
    "MIT": "shall be included in all copies",
    "ISC": "appear in all copies",
    "GPL-3.0": "refers to version 3 of the GNU General Public License",
    "CC-BY-3.0": "Section 4(b), as requested. If You create an Adaptation",
    "CC-BY-SA-3.0": "title of this License: Attribution, ShareAlike",
    "CC-BY-4.0": "Attribution 4.0 International Public License",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International Public License",
}
_APPENDIX = re.compile(
    r"(?<=END OF TERMS AND CONDITIONS)|^(?:#+ )?Exhibit A - |^ADDENDUM: ", re.M
)


def build_standard_templates() -> list[Template]:
    """Build templates from the clauses above and each license's SPDX tag, notices and full text."""
    license_names = dict(_LICENSE_NAMES)
    templates = [Template(*license, text) for license, text in _LICENSE_TEXTS.items()]
    for abbrev, (name, versions) in _GNU_LICENSES.items():
        license_names[abbrev, "copyleft"] = [name]
        for version in versions:
            license, short_ver = (
                f"{abbrev}-{version}",
                "copyleft",
            ), version.removesuffix(".0")
            aliases = [
                f"{name}, version {short_ver}",
                f"{name} v{version}",
                f"{abbrev}v{short_ver}",
            ]
            license_names[license] = aliases
            templates.append(
                Template(*license, _GNU_NOTICE.format(name=name, version=short_ver))
            )
    for abbrev, category in _COMMONS_LICENSES.items():
        name = "-".join(_COMMONS_TERMS[term] for term in abbrev.split("-"))
        for version, title in _COMMONS_TITLES.items():
            aliases = [f"CC {abbrev} {version}", f"Creative Commons {name} {version}"]
            license = f"CC-{abbrev}-{version}", category
            license_names[license] = aliases
            templates.append(
                Template(*license, title.format(name=name), f"{name} {version}")
            )
    for license, aliases in license_names.items():
        templates.append(Template(*license, f"SPDX-License-Identifier: {license[0]}"))
        for prefix in ("under", "under a", "under the", "terms of the"):
            templates += [Template(*license, f"{prefix} {name}") for name in aliases]
        templates += _load_full_text_templates(*license)
    return templates


def _load_full_text_templates(spdx_id: str, category: str) -> list[Template]:
    """Load templates from the license's file in ``license_texts``, if it exists.

    Includes a variant without the appendix, which is often omitted.
    """
    path = files(__package__) / "license_texts" / f"{spdx_id}.txt"
    if not path.is_file():
        return []
    full_text = path.read_text(encoding="utf-8")
    variants = dict.fromkeys([full_text, _APPENDIX.split(full_text)[0]])
    return [
        Template(spdx_id, category, text, _KEY_PHRASES.get(spdx_id, ""))
        for text in variants
    ]
