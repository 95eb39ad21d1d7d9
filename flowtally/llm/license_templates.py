"""Text templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence text to search for, with the `label` assigned to its matches.

    `min_score` is the minimum fraction of the template that a span must match. `drift` is the
    maximum number of words inserted or deleted at one position. The defaults require an exact
    phrase match.
    """

    label: str
    text: str
    min_score: float = 1.0
    drift: int = 0


def make_notice_template(label: str, text: str) -> LicenseTemplate:
    """Create a fuzzy-match template for a standard notice, as these often have small edits."""
    return LicenseTemplate(label, text, min_score=0.7, drift=6)


# The names of the four most common licences.
COMMON_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# The names of other licences, and of terms that restrict reuse.
OTHER_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# The opening sentences of the standard notices.
NOTICES = (
    make_notice_template(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    make_notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    make_notice_template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    make_notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    make_notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    make_notice_template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    make_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
