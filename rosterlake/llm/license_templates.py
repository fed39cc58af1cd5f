"""Text templates for common public licences, keyed by SPDX identifier.

Each entry contains the short notices used to reference the licence and, where available, its
standard header or the opening of its text.
"""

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
distribution. {third_clause} This software is provided by the copyright holders and contributors
"as is" and any express or implied warranties, including, but not limited to, the implied warranties
of merchantability and fitness for a particular purpose are disclaimed."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""


def _build_notices(*names: str) -> tuple[str, ...]:
    return tuple(
        f"{verb} under {name}" for name in names for verb in ("Licensed", "Released")
    )


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    title = f"{name}, version {version}"
    return (
        _GNU.format(name=name, version=version),
        title,
        *_build_notices(f"the {title}"),
    )


def _creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return _build_notices(
        f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"
    )


_LICENSE_TEXTS = {
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "3"),
    "Apache-2.0": (
        _APACHE,
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        *_build_notices("the Apache License, Version 2.0"),
    ),
    "BSD-2-Clause": (
        _BSD.format(third_clause=""),
        *_build_notices("the BSD 2-Clause License"),
    ),
    "BSD-3-Clause": (
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        *_build_notices("the BSD 3-Clause License"),
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "CC0 1.0 Universal Public Domain Dedication",
        *_build_notices("CC0 1.0"),
    ),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3"),
    "ISC": (_ISC, *_build_notices("the ISC License")),
    "LGPL-2.1": _gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("GNU Lesser General Public License", "3"),
    "MIT": (_MIT, "The MIT License", *_build_notices("the MIT License")),
    "MPL-2.0": (_MPL, "Mozilla Public License Version 2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-Reserved": ("All rights reserved.",),
}
TEMPLATES = {
    spdx_id: (*texts, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id, texts in _LICENSE_TEXTS.items()
}
