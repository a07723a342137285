"""Templates for license scanning: license names and standard license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template that assigns ``label`` to spans with word-level edit similarity to ``text`` >= ``min_similarity``."""

    label: str
    text: str
    min_similarity: float = 0.8


# Names of the four most common licenses, which must match word for word.
COMMON_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", 1.0),
    LicenseTemplate("apache", "Apache License", 1.0),
    LicenseTemplate("cc-by", "CC BY", 1.0),
    LicenseTemplate("mit", "MIT License", 1.0),
)

# Other license names and rights statements, which must also match word for word.
OTHER_NAMES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", 1.0),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("all-rights-reserved", "All rights reserved", 1.0),
)

# The opening text of each license's published notice, fuzzy-matched to tolerate small edits.
NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
    ),
    LicenseTemplate(
        "gnu-notice",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
