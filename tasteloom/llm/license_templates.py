"""Default license notice templates for the license scanner."""

# Standard text of public licenses and their common notices, keyed by SPDX identifier.
SINGLE_LICENSES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0",
    ),
    "GFDL-1.3": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License, Version 1.3",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions",
    ),
}

# Licenses in a family differ by only a word or two. A missing variant would be misclassified as a
# related license with different terms, so each family's notices are generated from its components.
GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CREATIVE_COMMONS_SCOPES = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _build_gnu_notices(title: str, version: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under the {title}, version {version}.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {title} as published by the Free Software Foundation, either version {version} "
        "of the License, or (at your option) any later version.",
    )


def _build_creative_commons_notices(code: str, version: str) -> tuple[str, ...]:
    terms = CREATIVE_COMMONS_TERMS[code]
    scope = CREATIVE_COMMONS_SCOPES[version]
    if version != "4.0":
        terms = terms.replace("NoDerivatives", "NoDerivs")
    return (
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {terms} {version} {scope} License.",
    )


TEMPLATES = {
    **SINGLE_LICENSES,
    **{name: _build_gnu_notices(*parts) for name, parts in GNU_LICENSES.items()},
    **{
        f"CC-{code}-{version}": _build_creative_commons_notices(code, version)
        for code in CREATIVE_COMMONS_TERMS
        for version in CREATIVE_COMMONS_SCOPES
    },
}
