"""Templates for common licence texts and notices, in SPDX licence list markup.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and may be nested.
``<<var;name=holder;words=1-12>>`` matches any 1 to 12 words. Case and punctuation are ignored.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence template: its unique name, the label assigned to matching text, and its markup."""

    name: str
    label: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _wildcard(name: str, min_words: int, max_words: int) -> str:
    return f"<<var;name={name};words={min_words}-{max_words}>>"


KEY_PHRASES = (
    Template("cc-by-phrase", "cc-by", "CC BY"),
    Template("gpl-phrase", "gpl", "General Public License"),
    Template("reserved-phrase", "reserved", "All rights reserved"),
)

_NOTICE_PREFIX = (
    f"under {_optional('the terms of')} {_optional('the')} {_optional('a')}"
)
_VERSION = _optional("version")
_PUBLISHER = _optional(
    f"as published by the Free Software Foundation; {_optional('either')}"
)

# Licence names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "mit": ["MIT License"],
    "isc": ["ISC License"],
    "apache-2.0": [f"Apache {_optional('License')} {_VERSION} 2.0"],
    "bsd-2-clause": ["BSD 2-Clause", "2-Clause BSD"],
    "bsd-3-clause": ["BSD 3-Clause", "3-Clause BSD"],
    "mpl-2.0": [f"Mozilla Public License {_VERSION} {_optional('v.')} 2.0"],
    "gpl-2.0": [f"GNU General Public License {_PUBLISHER} version 2"],
    "gpl-3.0": [f"GNU General Public License {_PUBLISHER} version 3"],
    "lgpl-2.1": [f"GNU Lesser General Public License {_PUBLISHER} version 2.1"],
    "lgpl-3.0": [f"GNU Lesser General Public License {_PUBLISHER} version 3"],
    "agpl-3.0": [f"GNU Affero General Public License {_PUBLISHER} version 3"],
    "cc0-1.0": ["CC0"],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-sa-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "cc-by-nd-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "cc-by-nc-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "cc-by-nc-sa-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
}

NOTICES = (
    *[
        Template(f"{label}-notice-{index}", label, f"{_NOTICE_PREFIX} {name}")
        for label, names in _LICENSE_NAMES.items()
        for index, name in enumerate(names, 1)
    ],
    *[
        Template(f"{label}-tag", label, f"SPDX-License-Identifier: {label}")
        for label in _LICENSE_NAMES
    ],
)

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of
{_wildcard("work", 1, 12)} (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice
{_optional("(including the next paragraph)")} shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {_wildcard("holder", 1, 12)} BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_wildcard("holder", 2, 12)} ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS.
"""

_BULLET = _wildcard("bullet", 0, 1)
_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_wildcard("holder", 1, 12)} nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_wildcard("holder", 1, 12)} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

LICENSE_TEXTS = (
    Template("mit-text", "mit", _MIT),
    Template("isc-text", "isc", _ISC),
    Template("bsd-2-clause-text", "bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause-text",
        "bsd-3-clause",
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    Template("unlicense-text", "unlicense", _UNLICENSE),
)

TEMPLATES = (*KEY_PHRASES, *NOTICES, *LICENSE_TEXTS)
