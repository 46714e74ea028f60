"""Default licence text and notice templates for licence detection."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

# Licence categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


@dataclasses.dataclass(frozen=True)
class LicenseTemplate:
    """A licence text or notice. A passage must contain every word in ``name`` to match.

    Short notices differ mainly in the licence name, so similarity alone cannot distinguish them.
    """

    license: str
    category: str
    text: str
    name: str = ""


# Common phrases that precede the licence name in a notice.
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")

# Creative Commons licence variants: abbreviation, full name and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# GNU licences: SPDX identifier, title and version.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Published grants and conditions. Disclaimers are omitted because many licences share the same one.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {title} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""


def standard_templates() -> list[LicenseTemplate]:
    """Return common licence texts, plus a notice for each combination of prefix and licence name."""
    templates = [
        LicenseTemplate("MIT", "permissive", _MIT),
        LicenseTemplate("ISC", "permissive", _ISC),
        LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
        LicenseTemplate(
            "BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"
        ),
        LicenseTemplate("Apache-2.0", "permissive", _APACHE, "Apache"),
        LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA, "Mozilla"),
        LicenseTemplate("Unlicense", "public_domain", _UNLICENSE),
        LicenseTemplate(
            "All-Rights-Reserved",
            "reserved",
            "All rights reserved",
            "All rights reserved",
        ),
    ]
    for license_id, title, version in _GNU:
        header = _GNU_HEADER.format(title=title, version=version)
        templates.append(
            LicenseTemplate(license_id, "copyleft", header, f"{title} {version}")
        )
    for license_id, category, name in _iter_license_names():
        notices = [
            f"{subject} {verb} {name}" for subject in _SUBJECTS for verb in _VERBS
        ]
        bare_name = name.removeprefix("the ").removeprefix("a ")
        templates += [
            LicenseTemplate(license_id, category, text, bare_name) for text in notices
        ]
        spdx_tag = f"SPDX-License-Identifier: {license_id}"
        templates.append(LicenseTemplate(license_id, category, spdx_tag, license_id))
    return list(dict.fromkeys(templates))


def _iter_license_names() -> Iterator[tuple[str, str, str]]:
    """Yield (SPDX identifier, category, name) for each licence name used in notices."""
    yield "MIT", "permissive", "the MIT License"
    yield "ISC", "permissive", "the ISC License"
    yield "BSD-2-Clause", "permissive", "the BSD 2-Clause License"
    yield "BSD-3-Clause", "permissive", "the BSD 3-Clause License"
    yield "Apache-2.0", "permissive", "the Apache License, Version 2.0"
    yield "Apache-2.0", "permissive", "the Apache 2.0 License"
    yield "MPL-2.0", "copyleft", "the Mozilla Public License 2.0"
    yield "Unlicense", "public_domain", "the Unlicense"
    yield "CC0-1.0", "public_domain", "CC0 1.0"
    for license_id, title, version in _GNU:
        yield license_id, "copyleft", f"the {title}, version {version}"
        yield license_id, "copyleft", f"the {license_id.partition('-')[0]}v{version}"
    for abbreviation, full_name, category in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            yield f"CC-{abbreviation}-{version}", category, f"CC {abbreviation} {version}"
            yield f"CC-{abbreviation}-{version}", category, f"a Creative Commons {full_name} {version}"
