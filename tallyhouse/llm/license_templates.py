"""Text templates for license detection, labelled with SPDX identifiers where available."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License text of at least three words. Phrases in {braces} are required and distinguish similar templates."""

    license: str
    text: str


_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# Official grant clauses and standard notices of common licenses.
_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD
    + """ Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or
        promote} products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Short phrases that refer to a license by name.
_SHORT_NOTICES = {
    "MIT": (
        "under the MIT License",
        "The MIT License (MIT)",
        "under the terms of the {MIT License}",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("under the ISC License",),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0 1.0",),
    "all-rights-reserved": ("All rights reserved",),
}

# GNU licenses as (identifier, name, version as written in the notice).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_NOTICE_FORMATS = (
    "{{{name}, version {version}}}",
    "{{{name} v{version}}}",
    """is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} as published by
    the Free Software Foundation, either {{version {version}}} of the License""",
)

# Creative Commons license variants, mapping abbreviation to full name.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

DEFAULT_TEMPLATES = (
    *(Template(license, text) for license, text in _GRANTS.items()),
    *(
        Template(license, text)
        for license, notices in _SHORT_NOTICES.items()
        for text in notices
    ),
    *(
        Template(license, notice_format.format(name=name, version=version))
        for license, name, version in _GNU_LICENSES
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    *(
        Template(f"CC-{abbreviation}-{version}", f"{{{name} {version}}}")
        for abbreviation, full_name in _CREATIVE_COMMONS_VARIANTS.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
    ),
    *(
        Template(license, f"{{SPDX-License-Identifier: {license}}}")
        for license in (*_GRANTS, *(license for license, _, _ in _GNU_LICENSES))
    ),
)
