"""Texts of known licenses and the notices that name them.

The whole texts are in ``known_licenses``, one file for each SPDX id, except
two that stand here.  Each is known in the forms it usually has: with and
without a heading, numbers before its conditions, or the appendix that tells
how to apply it."""

from __future__ import annotations

import re
from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and \
associated documentation files (the "Software"), to deal in the Software without restriction, including without \
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the \
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of \
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO \
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE \
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF \
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS \
IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is \
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING \
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, \
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, \
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE \
USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Headings put above short licenses.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "(The MIT License)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License",
                     "Simplified BSD License", "BSD License", "The BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License",
                     "BSD License", "The BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "BSL-1.0": ["Boost Software License"],
}
#: What notices call the licenses.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    **{f"{short}-{n}.{minor}": [f"GNU {name} General Public License{by}{n}{dot}".replace("  ", " ")
                                for by in (", version ", " version ", " v")
                                for dot in ([f".{minor}"] if minor else ["", ".0"])]
       + [f"{short} v{n}{f'.{minor}' if minor else ''}", f"{short}v{n}{f'.{minor}' if minor else ''}"]
       for short, name, n, minor in [("GPL", "", 2, 0), ("GPL", "", 3, 0), ("LGPL", "Lesser", 2, 1),
                                     ("LGPL", "Lesser", 3, 0), ("AGPL", "Affero", 3, 0)]},
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
}
NOTICES = ["Licensed under the {}", "Released under the {}", "Distributed under the {}", "This work is licensed under the {}",
           "This project is licensed under the {}", "This software is licensed under the {}"]


def whole_texts() -> dict[str, str]:
    """The whole text of each license by SPDX id."""
    found = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files(__package__) / "known_licenses").iterdir()
             if f.name.endswith(".txt")}
    return {"MIT": MIT, "ISC": ISC} | found


def usual_forms(license: str, text: str) -> list[str]:
    """``text`` as it is found in works under the license."""
    forms = [text, re.sub(r"(?m)^\s*Copyright \[yyyy\].*$", "", text),
             re.split(r"(?mi)^.*how to apply (?:these terms|the apache license).*$", text)[0]]
    if license in HEADINGS:
        forms = [text, re.sub(r"(?m)^\s*[0-9]\.\s", "", text)]
        forms += [f"{heading}\n\n{form}" for heading in HEADINGS[license] for form in forms]
    return list(dict.fromkeys(forms))


def known_texts() -> list[tuple[str, str]]:
    """License and text of all whole licenses and notices, in every form."""
    whole = [(license, form) for license, text in whole_texts().items() for form in usual_forms(license, text)]
    notices = [(license, notice.format(name)) for license, names in NAMES.items() for name in names for notice in NOTICES]
    ids = [(license, f"SPDX-License-Identifier: {license}{suffix}") for license in [*NAMES, *whole_texts()]
           for suffix in (["", "-only", "-or-later"] if "GPL" in license else [""])]
    return whole + LICENSES + list(dict.fromkeys(notices + ids))


#: Notices with a wording of their own.
LICENSES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
]
