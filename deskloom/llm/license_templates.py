"""License notice templates used for scanning, as (label, template) pairs.

Braces mark a key phrase, which must match word for word. The remaining words are optional context
and only contribute to the match score.
"""

# Standalone phrases that match regardless of context.
BASE_TEMPLATES = (
    ("cc-by", "{CC BY}"),
    ("gpl", "{General Public License}"),
    ("reserved", "{All rights reserved}"),
)

# Standard short notices and opening lines of common public licenses.
NOTICE_TEMPLATES = (
    ("agpl", "terms of the GNU {Affero General Public License}"),
    ("agpl", "{SPDX-License-Identifier: AGPL}"),
    ("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    ("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    (
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification",
    ),
    ("bsd", "{SPDX-License-Identifier: BSD}"),
    ("cc-by", "licensed under a {Creative Commons Attribution}"),
    ("cc-by-nc", "under {CC BY-NC} 4.0"),
    ("cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"),
    ("cc-by-nc-nd", "under {CC BY-NC-ND} 4.0"),
    (
        "cc-by-nc-nd",
        "licensed under a {Creative Commons Attribution-NonCommercial-NoDerivatives}",
    ),
    ("cc-by-nc-sa", "under {CC BY-NC-SA} 4.0"),
    (
        "cc-by-nc-sa",
        "licensed under a {Creative Commons Attribution-NonCommercial-ShareAlike}",
    ),
    ("cc-by-nd", "under {CC BY-ND} 4.0"),
    ("cc-by-nd", "licensed under a {Creative Commons Attribution-NoDerivatives}"),
    ("cc-by-sa", "under {CC BY-SA} 4.0"),
    ("cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"),
    ("cc0", "under {CC0 1.0} Universal"),
    ("gpl-2.0", "under the {GNU General Public License}, {version 2}"),
    (
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; {version 2}",
    ),
    ("gpl-2.0", "{SPDX-License-Identifier: GPL-2.0}"),
    ("gpl-3.0", "under the {GNU General Public License}, {version 3}"),
    (
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, {version 3}",
    ),
    ("gpl-3.0", "{SPDX-License-Identifier: GPL-3.0}"),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software {for any purpose}",
    ),
    ("lgpl", "terms of the GNU {Lesser General Public License}"),
    ("lgpl", "{SPDX-License-Identifier: LGPL}"),
    ("mit", "under the {MIT License}"),
    (
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy",
    ),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    ("mpl-2.0", "terms of the {Mozilla Public License}, v. {2.0}"),
    ("mpl-2.0", "{SPDX-License-Identifier: MPL-2.0}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES
