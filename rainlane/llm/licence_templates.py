"""Text templates for detecting common licences."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence notice. A match may differ from ``text`` but must contain every key phrase.

    Without ``key_phrases``, the entire text must match word for word.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def phrase_template(label: str, text: str) -> LicenceTemplate:
    """Create a template that matches ``text`` as an exact phrase."""
    return LicenceTemplate(text, label, text)


# Baseline phrases for the MIT, Apache 2 and CC BY-NC licences.
BASE_PHRASES = (
    phrase_template("mit", "under the mit license"),
    phrase_template("apache-2", "apache license version 2"),
    phrase_template("cc-by-nc", "cc by nc"),
)

# Short licence names and SPDX tags.
SPDX_TAGS = (
    phrase_template("mit", "spdx license identifier mit"),
    phrase_template("apache-2", "spdx license identifier apache 2"),
    phrase_template("gpl-2", "spdx license identifier gpl 2"),
    phrase_template("gpl-3", "spdx license identifier gpl 3"),
    phrase_template("gpl-2", "gnu general public license version 2"),
    phrase_template("gpl-3", "gnu general public license version 3"),
    phrase_template("lgpl", "gnu lesser general public license"),
    phrase_template("agpl", "gnu affero general public license"),
    phrase_template("cc-by", "cc by 4 0"),
    phrase_template("cc-by-sa", "cc by sa"),
    phrase_template("cc-by-nc", "creative commons attribution noncommercial"),
    phrase_template("cc-by-sa", "creative commons attribution sharealike"),
    phrase_template("cc0", "cc0 1 0"),
    phrase_template("all-rights-reserved", "all rights reserved"),
)

_GPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation, either "
    "version {} of the License, or (at your option) any later version."
)

# The opening sentences of the licences' standard notices.
NOTICES = (
    LicenceTemplate(
        "MIT grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "Apache header",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        ("except in compliance with", "apache"),
    ),
    LicenceTemplate(
        "GPL 2 header",
        "gpl-2",
        _GPL_NOTICE.format(2),
        ("gnu general public license", "version 2"),
    ),
    LicenceTemplate(
        "GPL 3 header",
        "gpl-3",
        _GPL_NOTICE.format(3),
        ("gnu general public license", "version 3"),
    ),
    LicenceTemplate(
        "BSD grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("in source and binary forms", "with or without modification"),
    ),
    LicenceTemplate(
        "ISC grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee is hereby granted",),
    ),
    LicenceTemplate(
        "MPL header",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license", "2 0"),
    ),
    LicenceTemplate(
        "Unlicense dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software released into the public domain",),
    ),
)

STANDARD_TEMPLATES = (*BASE_PHRASES, *SPDX_TAGS, *NOTICES)
