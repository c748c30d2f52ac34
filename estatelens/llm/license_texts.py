"""License texts and notices that scans look for, by SPDX identifier.

Long texts are files in the folder ``licenses``.
"""

from __future__ import annotations

from pathlib import Path

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial"}


def full_text(name: str) -> list[str]:
    """A license from its file, with and without what follows its terms."""
    text = (Path(__file__).parent / "licenses" / f"{name}.txt").read_text(encoding="utf-8")
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    return [text, terms + end, terms] if end else [text]


def gnu_notices(license_name: str, version: str, later: bool) -> list[str]:
    """The notices that the GNU licenses give for the head of a file."""
    texts = []
    for work in ("program", "library", "file", "software"):
        start = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {license_name}"
        if later:
            texts.append(f"{start} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
        else:
            texts += [
                f"{start} as published by the Free Software Foundation; version {version} of the License.",
                f"{start} as published by the Free Software Foundation, version {version}.",
                f"{start} version {version} as published by the Free Software Foundation.",
            ]
    return texts


def creative_commons_notices(code: str) -> list[str]:
    """Short and usual notices of a Creative Commons license, version 4.0."""
    name, link = f"Creative Commons {CREATIVE_COMMONS[code]} 4.0 International License", f"http://creativecommons.org/licenses/{code.lower()}/4.0/"
    visit = f"To view a copy of this license, visit {link}"
    texts = [f"Licensed under CC {code} 4.0."]
    for start in (f"This work is licensed under a {name}.", f"This work is licensed under the {name}."):
        texts += [start, f"{start} {visit}", f"{start} {visit} or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."]
    return texts


APACHE_NOTICE = 'Licensed under the Apache License, Version 2.0 (the "License");'
APACHE_USE = f"{APACHE_NOTICE} you may not use this file except in compliance with the License."
MPL_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
MPL_COPY = "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
GPL, LGPL = "GNU General Public License", "GNU Lesser General Public License"

KNOWN_LICENSES = {
    "MIT": [MIT, "MIT License\n" + MIT, "The MIT License (MIT)\n" + MIT, "Released under the MIT License.", "Licensed under the MIT License."],
    "ISC": [ISC, "ISC License\n" + ISC],
    "0BSD": [ISC.replace(", provided that the above copyright notice and this permission notice appear in all copies", "")],
    "BSD-2-Clause": [BSD_2, "BSD 2-Clause License\n" + BSD_2],
    "BSD-3-Clause": [
        title + BSD_2.replace("\nTHIS SOFTWARE", f"\n{NO_ENDORSEMENT}\nTHIS SOFTWARE") for title in ("", "BSD 3-Clause License\n")
    ],
    "Apache-2.0": [
        *full_text("Apache-2.0"),
        "Licensed under the Apache License, Version 2.0.",
        APACHE_NOTICE,
        APACHE_USE,
        f"{APACHE_USE} You may obtain a copy of the License at",
        f"{APACHE_USE} You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0-only": [*full_text("GPL-2"), *gnu_notices(GPL, "2", later=False)],
    "GPL-2.0-or-later": gnu_notices(GPL, "2", later=True),
    "GPL-3.0-only": [
        *full_text("GPL-3"),
        "This work is licensed under the GNU General Public License, version 3.",
        *gnu_notices(GPL, "3", later=False),
    ],
    "GPL-3.0-or-later": gnu_notices(GPL, "3", later=True),
    "LGPL-2.1-only": [*full_text("LGPL-2.1"), *gnu_notices(LGPL, "2.1", later=False)],
    "LGPL-2.1-or-later": gnu_notices(LGPL, "2.1", later=True),
    "LGPL-3.0-only": [*full_text("LGPL-3"), *gnu_notices(LGPL, "3", later=False)],
    "LGPL-3.0-or-later": gnu_notices(LGPL, "3", later=True),
    "MPL-2.0": [*full_text("MPL-2.0"), MPL_NOTICE, f"{MPL_NOTICE} {MPL_COPY}"],
    "CC0-1.0": full_text("CC0-1.0"),
    **{f"CC-{code}-4.0": creative_commons_notices(code) for code in CREATIVE_COMMONS},
}
