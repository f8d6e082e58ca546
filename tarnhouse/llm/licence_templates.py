"""Notice templates used by the licence scan."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Matches a word in ASCII-lowercased text: a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice template. Key phrases are enclosed in square brackets and must match word for word."""

    label: str
    wording: str

    def __post_init__(self) -> None:
        if all(phrase_id is None for _, phrase_id in self.words()):
            raise ValueError(f"the template for {self.label} has no key phrase")

    def words(self) -> list[tuple[str, int | None]]:
        """Return each word with the index of its key phrase, or ``None`` if it is not part of one."""
        parts = re.split(r"[\[\]]", self.wording.encode().lower().decode())
        return [
            (word, i // 2 if i % 2 else None)
            for i, part in enumerate(parts)
            for word in re.findall(WORD_PATTERN, part)
        ]


# Licences mentioned by name only.
NAME_TEMPLATES = (
    Template("mit", "[MIT License]"),
    Template("apache", "[Apache License]"),
    Template("gpl", "[General Public License]"),
)

# Opening words of the published licence texts, and the notices recommended by the licence stewards.
NOTICE_TEMPLATES = (
    Template("agpl", "under the terms of the GNU [Affero General Public License]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("bsl-1.0", "Distributed under the [Boost Software License, Version 1.0]"),
    Template("cc-by-4.0", "Licensed under [CC BY 4.0]"),
    Template(
        "cc-by-4.0",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by-nc-4.0", "Licensed under [CC BY-NC 4.0]"),
    Template(
        "cc-by-nc-4.0",
        "licensed under a [Creative Commons Attribution-NonCommercial 4.0] International License",
    ),
    Template("cc-by-sa-4.0", "Licensed under [CC BY-SA 4.0]"),
    Template(
        "cc-by-sa-4.0",
        "licensed under a [Creative Commons Attribution-ShareAlike 4.0] International License",
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template("epl-2.0", "under the terms of the [Eclipse Public License 2.0]"),
    Template("gpl-2.0", "licensed under the [GNU General Public License, version 2]"),
    Template(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; either "
        "[version 2] of the License, or (at your option) any later version",
    ),
    Template("gpl-3.0", "licensed under the [GNU General Public License, version 3]"),
    Template(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, either "
        "[version 3] of the License, or (at your option) any later version",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted",
    ),
    Template("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    Template(
        "mit-text",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        '[associated documentation files] (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
