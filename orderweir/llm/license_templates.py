"""Standard notices and opening text of common public licenses, keyed by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
The software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the software or the use or other dealings in the software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {name} for more details.
"""


def _license_name_notices(*names: str) -> tuple[str, ...]:
    templates = ("{}", "This work is licensed under the {}", "Released under the {}")
    return tuple(template.format(name) for name in names for template in templates)


def _gnu_templates(variant: str, version: str) -> tuple[str, ...]:
    name = f"GNU {variant} Public License"
    return (
        _GNU.format(name=name, version=version),
        *_license_name_notices(f"{name}, version {version}"),
    )


def _creative_commons_templates(code: str, terms: str) -> tuple[str, ...]:
    return _license_name_notices(
        f"CC {code} 4.0", f"Creative Commons {terms} 4.0 International License"
    )


_LICENSE_TEXTS = {
    "AGPL-3.0": _gnu_templates("Affero General", "3"),
    "Apache-2.0": (_APACHE, *_license_name_notices("Apache License, Version 2.0")),
    "BSD-2-Clause": (
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
        *_license_name_notices("BSD 2-Clause License"),
    ),
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        *_license_name_notices("BSD 3-Clause License"),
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
    "CC0-1.0": _license_name_notices("CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": _gnu_templates("General", "2"),
    "GPL-3.0": _gnu_templates("General", "3"),
    "ISC": (_ISC, *_license_name_notices("ISC License")),
    "LGPL-2.1": _gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General", "3"),
    "MIT": (_MIT, *_license_name_notices("MIT License")),
    "MPL-2.0": (
        _MOZILLA,
        *_license_name_notices("Mozilla Public License, version 2.0"),
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = {
    **{
        spdx_id: (*texts, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, texts in _LICENSE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: ("All rights reserved.", "Copyright (c) All rights reserved."),
}
