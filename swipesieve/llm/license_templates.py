"""Phrase and notice templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text of at least three words that identifies a license.

    A ``min_similarity`` of 1 requires an exact word match. Lower values allow fuzzy matches, but
    ``must_contain``, if set, must still be present. This distinguishes notices that differ by one word.
    """

    name: str
    label: str
    text: str
    min_similarity: float = 1.0
    must_contain: str = ""


def _phrase(text: str, label: str) -> Template:
    return Template(text, label, text)


def _notice(label: str, text: str, must_contain: str = "") -> Template:
    return Template(f"{label} notice", label, text, 0.8, must_contain)


BASE_PHRASES = (
    _phrase("under the mit license", "mit"),
    _phrase("apache license version 2", "apache-2"),
    _phrase("cc by nc", "cc-by-nc"),
)

# Additional short phrases that identify a document's license terms.
MORE_PHRASES = (
    _phrase("gnu general public license version 2", "gpl-2"),
    _phrase("gnu general public license version 3", "gpl-3"),
    _phrase("gnu lesser general public license", "lgpl"),
    _phrase("gnu affero general public license", "agpl"),
    _phrase("mozilla public license version 2", "mpl-2"),
    _phrase("spdx license identifier mit", "mit"),
    _phrase("spdx license identifier apache 2", "apache-2"),
    _phrase("spdx license identifier bsd", "bsd"),
    _phrase("creative commons attribution noncommercial", "cc-by-nc"),
    _phrase("creative commons attribution sharealike", "cc-by-sa"),
    _phrase("cc by sa", "cc-by-sa"),
    _phrase("cc by nd", "cc-by-nd"),
    _phrase("cc by 4 0", "cc-by"),
    _phrase("cc0 1 0", "cc0"),
    _phrase("all rights reserved", "all-rights-reserved"),
)

# The opening text of the standard notice that each license prescribes.
NOTICES = (
    _notice(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    ),
    _notice(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "apache",
    ),
    _notice(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    ),
    _notice(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    ),
    *(
        _notice(
            f"gpl-{version}",
            f"""This program is free software: you can redistribute it and/or modify it under the terms of the
            GNU General Public License as published by the Free Software Foundation, either version {version} of
            the License, or (at your option) any later version.""",
            f"gnu general public license as published by the free software foundation either version {version}",
        )
        for version in (2, 3)
    ),
    _notice(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
        "mozilla",
    ),
    _notice(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = (*BASE_PHRASES, *MORE_PHRASES, *NOTICES)
