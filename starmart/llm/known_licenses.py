"""The default licence catalogue: full texts of short licences and common one-line notices.

`read_catalogue` adds long licences from a directory of published texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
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
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the
author be liable for any special, direct, indirect, or consequential damages or any damages
whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence
or other tortious action, arising out of or in connection with the use or performance of this
software.
"""
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
The software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the software or the use or other dealings in the software.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "as is" basis, without warranties or conditions of any kind, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

# Published licence texts and their standard headers, keyed by SPDX identifier.
LICENSE_TEXTS = {
    "0BSD": [_ISC_GRANT + _ISC_DISCLAIMER],
    "Apache-2.0": [_APACHE_NOTICE + _APACHE_DISCLAIMER, _APACHE_NOTICE],
    "BSD-2-Clause": [_BSD_TERMS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER],
    "GPL-2.0-or-later": [_GNU_NOTICE.format(2)],
    "GPL-3.0-or-later": [_GNU_NOTICE.format(3)],
    "ISC": [_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER],
    "MIT": [_MIT_GRANT + _MIT_TERMS, _MIT_GRANT],
    "MPL-2.0": [_MOZILLA_NOTICE],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# The (name, version) used for each licence in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause", ""),
    "AGPL-3.0": ("GNU Affero General Public", "3"),
    "Apache-2.0": ("Apache", "2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", ""),
    "BSD-3-Clause": ("BSD 3-Clause", ""),
    "CC0-1.0": ("Creative Commons Zero", "1.0"),
    "CC-BY-4.0": ("Creative Commons Attribution", "4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial", "4.0"),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "4.0",
    ),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike", "4.0"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives", "4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike", "4.0"),
    "GPL-2.0": ("GNU General Public", "2"),
    "GPL-3.0": ("GNU General Public", "3"),
    "ISC": ("ISC", ""),
    "LGPL-2.1": ("GNU Lesser General Public", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public", "3"),
    "MIT": ("MIT", ""),
    "MPL-2.0": ("Mozilla Public", "2.0"),
}

# A one-line notice consists of one phrase from each group, followed by a licence name.
NOTICE_WORDS = (
    ("", "This work is", "This project is", "This software is"),
    ("licensed", "released", "distributed"),
    ("under", "under a", "under the", "under the terms of the"),
)


def known_licenses() -> Iterator[tuple[str, str]]:
    """Yield an ``(identifier, text)`` pair for each known licence text and notice variant."""
    for identifier, texts in LICENSE_TEXTS.items():
        title = f"{LICENSE_NAMES.get(identifier, [identifier])[0]} License"
        titles = ("", title, f"The {title}", f"The {title} ({identifier})")
        yield from (
            (identifier, f"{title}\n{text}") for title, text in product(titles, texts)
        )
    for identifier, (name, version) in LICENSE_NAMES.items():
        aliases = {identifier, f"{name} {version} License", f"{name} License {version}"}
        if version:
            aliases |= {
                f"{name} License, version {version}",
                f"{name} License v{version}",
            }
        if identifier.startswith("CC-"):
            aliases.add(f"{name} {version} International License")
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        yield from (
            (identifier, " ".join(words)) for words in product(*NOTICE_WORDS, aliases)
        )
