"""Standard notices and short texts of common public licenses, keyed by SPDX identifier."""

_NO_WARRANTY = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License."""

_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""


def _build_notices(*titles: str) -> tuple[str, ...]:
    prefixes = ("Licensed", "Released", "Distributed", "This work is licensed")
    return tuple(f"{prefix} under {title}." for title in titles for prefix in prefixes)


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    header = f"""
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU {name} Public License as published by the Free Software Foundation, either version
        {version} of the License, or (at your option) any later version."""
    return (
        header,
        *_build_notices(f"the GNU {name} Public License, version {version}"),
    )


def _creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return _build_notices(
        f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"
    )


TEMPLATES = {
    "MIT": (_MIT + _NO_WARRANTY, _MIT, *_build_notices("the MIT License")),
    "ISC": (_ISC, *_build_notices("the ISC License")),
    "BSD-2-Clause": (_BSD_TWO_CLAUSES, *_build_notices("the BSD 2-Clause License")),
    "BSD-3-Clause": (
        _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE,
        *_build_notices("the BSD 3-Clause License"),
    ),
    "Apache-2.0": (_APACHE_HEADER, *_build_notices("the Apache License, Version 2.0")),
    "MPL-2.0": (
        _MOZILLA_HEADER,
        *_build_notices("the Mozilla Public License, version 2.0"),
    ),
    "GPL-2.0": _gnu_templates("General", "2"),
    "GPL-3.0": _gnu_templates("General", "3"),
    "LGPL-2.1": _gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General", "3"),
    "AGPL-3.0": _gnu_templates("Affero General", "3"),
    "Unlicense": (_UNLICENSE,),
    "CC0-1.0": _build_notices("CC0 1.0 Universal"),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
}
