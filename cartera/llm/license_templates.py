"""Text templates for detecting common licences by name or standard notice."""

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
LICENSE_KINDS = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)


class License(NamedTuple):
    """A licence's SPDX identifier, its category and the text templates used to detect it."""

    name: str
    kind: str
    templates: tuple[str, ...]


_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the "
    "License, or (at your option) any later version."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)


def _make_gnu_license(spdx_id: str, title: str, version: str) -> License:
    full_name = f"GNU {title} Public License, version {version}"
    return License(spdx_id, "copyleft", (full_name, _GNU_NOTICE.format(title, version)))


def _make_creative_commons_license(terms: str, title: str, kind: str) -> License:
    templates = (f"CC {terms} 4.0", f"Creative Commons {title} 4.0")
    return License(f"CC-{terms}-4.0", kind, templates)


LICENSES = (
    License("CC0-1.0", "public-domain", ("CC0 1.0 Universal",)),
    License(
        "Unlicense",
        "public-domain",
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License(
        "MIT",
        "permissive",
        (
            "under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ),
    ),
    License(
        "Apache-2.0",
        "permissive",
        (
            "Apache License, Version 2.0",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
        ),
    ),
    License("BSD-2-Clause", "permissive", ("BSD 2-Clause License", _BSD_CONDITIONS)),
    License(
        "BSD-3-Clause",
        "permissive",
        (
            "BSD 3-Clause License",
            f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
            "contributors may be used to endorse or promote products derived from this software "
            "without specific prior written permission.",
        ),
    ),
    License(
        "ISC",
        "permissive",
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies.",
        ),
    ),
    License(
        "MPL-2.0",
        "copyleft",
        (
            "Mozilla Public License Version 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    _make_gnu_license("GPL-2.0", "General", "2"),
    _make_gnu_license("GPL-3.0", "General", "3"),
    _make_gnu_license("LGPL-2.1", "Lesser General", "2.1"),
    _make_gnu_license("LGPL-3.0", "Lesser General", "3"),
    _make_gnu_license("AGPL-3.0", "Affero General", "3"),
    _make_creative_commons_license("BY", "Attribution", "permissive"),
    _make_creative_commons_license("BY-SA", "Attribution-ShareAlike", "copyleft"),
    _make_creative_commons_license(
        "BY-NC", "Attribution-NonCommercial", "non-commercial"
    ),
    _make_creative_commons_license(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"
    ),
    _make_creative_commons_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"
    ),
    License("LicenseRef-All-Rights-Reserved", "proprietary", ("All rights reserved",)),
)
