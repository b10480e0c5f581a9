"""Default templates for license detection: full texts, file headers and one-line notices."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a license, labeled with its SPDX identifier if it has one."""

    license: str
    text: str


# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "under the terms of",
)
# License names as they appear in notices. GNU and Creative Commons names are generated below.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "MPL-2.0": (
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "Unlicense": ("the Unlicense",),
    "Zlib": ("the zlib License",),
}
_GNU_LICENSES = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
    "GFDL": ("Free Documentation License", ("1.2", "1.3")),
}
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {title}"
    " as published by the Free Software Foundation, either version {version} of the License, or"
    " (at your option) any later version."
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def read_templates(folder: Path | str) -> list[Template]:
    """Read ``<license>.txt`` templates, such as the SPDX license texts, from a local folder."""
    paths = sorted(Path(folder).glob("*.txt"))
    return [Template(path.stem, path.read_text("utf-8")) for path in paths]


def default_templates() -> list[Template]:
    """Return full texts of short licenses, standard headers of long ones, and one-line notices."""
    names = list(_iter_license_names())
    return [
        *read_templates(Path(__file__).with_name("license_texts")),
        *(
            Template(license_id, _GNU_HEADER.format(title=title, version=version))
            for license_id, title, version in _iter_gnu_versions()
        ),
        *(
            Template(license_id, f"{prefix} {name}")
            for license_id, name in names
            for prefix in _NOTICE_PREFIXES
        ),
        *(
            Template(license_id, f"SPDX-License-Identifier: {license_id}")
            for license_id in dict(names)
        ),
        Template("Public-Domain", "released into the public domain"),
        Template("All-Rights-Reserved", "All rights reserved."),
    ]


def _iter_gnu_versions() -> Iterator[tuple[str, str, str]]:
    for family, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            yield f"{family}-{float(version)}", title, version


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license_id, names in _LICENSE_NAMES.items():
        yield from ((license_id, name) for name in names)
    for family, (title, _) in _GNU_LICENSES.items():
        yield family, f"the GNU {title}"
    for license_id, title, version in _iter_gnu_versions():
        yield license_id, f"the GNU {title}, version {version}"
        yield license_id, f"the GNU {title} v{version}"
    for code in _CC_LICENSES:
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        for name in (
            f"CC {code}",
            f"a Creative Commons {terms}",
            f"the Creative Commons {terms}",
        ):
            for version in _CC_VERSIONS:
                yield f"CC-{code}-{version}", f"{name} {version}"
