"""Templates for common licenses by SPDX identifier: standard notices, titles, opening clauses and full texts."""

from importlib import resources

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for "
    "more details."
)
_GNU_TITLE = (
    "{name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy "
    "and distribute verbatim copies of this license document, but changing it is not allowed."
)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# Many licensed files also contain this notice, so it applies only when no license is granted.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = (
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} {_NO_ENDORSEMENT}"),
    ("BSD-3-Clause", _NO_ENDORSEMENT),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    *(
        (license_id, template.format(name=name, version=version, date=date))
        for license_id, name, version, date in _GNU_LICENSES
        for template in (
            "This work is licensed under the {name}, version {version}.",
            _GNU_NOTICE,
            _GNU_TITLE,
        )
    ),
    *(
        (f"CC-{terms}-4.0", template)
        for terms, name in _CREATIVE_COMMONS
        for template in (
            f"Licensed under CC {terms} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
    ),
)

# Licenses within the GNU and Creative Commons families differ by only a few clauses, but each has a unique title.
TITLES = (
    *(
        (license_id, f"{name} Version {version}, {date}")
        for license_id, name, version, date in _GNU_LICENSES
    ),
    *(
        (f"CC-{terms}-4.0", f"Creative Commons {name} 4.0 International Public License")
        for terms, name in _CREATIVE_COMMONS
    ),
)


def load_full_texts() -> list[tuple[str, str]]:
    """Return (identifier, text) for each IDENTIFIER.txt file in the `license_texts` folder."""
    files = (resources.files("shoptrail.llm") / "license_texts").iterdir()
    return sorted(
        (file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files
    )
