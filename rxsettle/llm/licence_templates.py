"""Text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

# A notice that grants no rights. It applies only if the file matches no other licence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""


def _short_notices(*names: str) -> list[str]:
    """Return the common one-line notices for each licence name."""
    templates = (
        "Licensed under the {}",
        "Released under the {}",
        "Distributed under the terms of the {}",
        "This work is licensed under the {}",
        "This project is licensed under the {}",
        "This code is released under the {}",
    )
    return [template.format(name) for name in names for template in templates]


def _gnu_notices(name: str, version: str, date: str) -> list[str]:
    return [
        *_short_notices(f"GNU {name}, version {version}"),
        f"GNU {name} Version {version}, {date}",
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU {name} as published by the Free Software Foundation, either version {version} of
        the License, or (at your option) any later version.""",
    ]


def _creative_commons_notices(code: str, name: str) -> list[str]:
    long_name = f"Creative Commons {name} 4.0 International License"
    return [
        f"Licensed under CC {code} 4.0",
        *_short_notices(f"CC {code} 4.0 License", long_name),
    ]


_LICENCE_TEXTS = {
    "AGPL-3.0": _gnu_notices("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        *_short_notices("Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": [
        *_short_notices("BSD 2-Clause License"),
        _BSD_TERMS + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        *_short_notices("BSD 3-Clause License"),
        _BSD_TERMS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": _short_notices("CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": _gnu_notices("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_notices("General Public License", "3", "29 June 2007"),
    "ISC": [
        *_short_notices("ISC License"),
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "3", "29 June 2007"),
    "MIT": [
        *_short_notices("MIT License"),
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ],
    "MPL-2.0": [
        *_short_notices("Mozilla Public License Version 2.0"),
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# (licence identifier, template text) pairs.
TEMPLATES = (
    *((licence, text) for licence, texts in _LICENCE_TEXTS.items() for text in texts),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in _LICENCE_TEXTS),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
