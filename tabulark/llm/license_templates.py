"""Default templates for license notice detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. Words in ``{braces}`` identify the license and must all match."""

    license: str
    text: str


# License names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU {Affero} General Public License, version {3}"],
    "Apache-2.0": ["the {Apache} License, Version {2}.0", "the {Apache 2}.0 License"],
    "BSD-2-Clause": ["the {BSD 2}-Clause License"],
    "BSD-3-Clause": ["the {BSD 3}-Clause License"],
    "CC-BY-4.0": [
        "{CC BY 4}.0",
        "a Creative Commons {Attribution 4}.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "{CC BY-NC 4}.0",
        "a Creative Commons {Attribution-NonCommercial 4}.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "{CC BY-NC-ND 4}.0",
        "a Creative Commons {Attribution-NonCommercial-NoDerivatives 4}.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "{CC BY-NC-SA 4}.0",
        "a Creative Commons {Attribution-NonCommercial-ShareAlike 4}.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "{CC BY-ND 4}.0",
        "a Creative Commons {Attribution-NoDerivatives 4}.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "{CC BY-SA 4}.0",
        "a Creative Commons {Attribution-ShareAlike 4}.0 International License",
    ],
    "CC0-1.0": ["{CC0} 1.0 Universal"],
    "GPL-2.0": ["the {GNU} General Public License, version {2}"],
    "GPL-3.0": ["the {GNU} General Public License, version {3}"],
    "ISC": ["the {ISC} License"],
    "LGPL-2.1": ["the GNU {Lesser} General Public License, version {2.1}"],
    "LGPL-3.0": ["the GNU {Lesser} General Public License, version {3}"],
    "MIT": ["the {MIT} License"],
    "MPL-2.0": ["the {Mozilla} Public License, version {2}.0"],
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Standard text of the license grants and file headers.
_MIT = """
    Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_APACHE = """
    Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    {endorse} or promote products derived from this software without specific prior written
    permission."""
_GPL = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU %s Public License as published by the Free Software Foundation, either version {%s} of the
    License, or (at your option) any later version."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    {fee} is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""
_MPL = """
    This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0."""
_UNLICENSE = "This is free and {unencumbered} software released into the public domain."

TEMPLATES = (
    Template("MIT", _MIT),
    Template("Apache-2.0", _APACHE),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
    Template("GPL-2.0", _GPL % ("General", 2)),
    Template("GPL-3.0", _GPL % ("General", 3)),
    Template("LGPL-2.1", _GPL % ("{Lesser} General", 2.1)),
    Template("LGPL-3.0", _GPL % ("{Lesser} General", 3)),
    Template("AGPL-3.0", _GPL % ("{Affero} General", 3)),
    Template("ISC", _ISC),
    Template("MPL-2.0", _MPL),
    Template("Unlicense", _UNLICENSE),
    Template("all-rights-reserved", "{All rights reserved}"),
    *(
        Template(name, f"SPDX-License-Identifier: {{{name}}}")
        for name in _LICENSE_NAMES
    ),
    *(
        Template(name, f"{prefix} {variant}")
        for name, variants in _LICENSE_NAMES.items()
        for variant in variants
        for prefix in _NOTICE_PREFIXES
    ),
)
