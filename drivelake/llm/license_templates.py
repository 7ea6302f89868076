"""Full texts, standard headers and short notices of common licences."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from drivelake.llm.tables import literal_table

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
_GNU_HEADER_END = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You "
    "should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at"
)
_APACHE_HEADER_END = (
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
    'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
    "either express or implied. See the License for the specific language governing permissions and limitations "
    "under the License."
)
_MPL_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_MPL_HEADER_END = "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
# Also common in open-source file headers, so it is only a fallback when there is no other evidence.
_RIGHTS_RESERVED = "All rights reserved."
_BSD_NO_ENDORSEMENT_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _build_gnu_notices(name: str, version: str) -> tuple[str, ...]:
    notice = _GNU_NOTICE.format(name=name, version=version)
    header = f"{notice} {_GNU_HEADER_END.format(name=name)}"
    return f"This work is licensed under the {name}, version {version}.", notice, header


def _build_creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"Licensed under a Creative Commons {name} 4.0 International License.",
    )


# Public licence notices, keyed by SPDX identifier.
LICENSE_NOTICES = {
    "AGPL-3.0": _build_gnu_notices("GNU Affero General Public License", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        _APACHE_NOTICE,
        f"{_APACHE_NOTICE} {_APACHE_HEADER_END}",
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_CLAUSES),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CLAUSES} {_BSD_NO_ENDORSEMENT_CLAUSE}",
    ),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "GPL-1.0": _build_gnu_notices("GNU General Public License", "1"),
    "GPL-2.0": _build_gnu_notices("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_notices("GNU General Public License", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": _build_gnu_notices("GNU Library General Public License", "2"),
    "LGPL-2.1": _build_gnu_notices("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_notices("GNU Lesser General Public License", "3"),
    "LicenseRef-Proprietary": (_RIGHTS_RESERVED,),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "MPL-2.0": (_MPL_NOTICE, f"{_MPL_NOTICE} {_MPL_HEADER_END}"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Unlicense",
    ),
}

# These texts are approximations for matching, not verbatim copies. Each takes a base licence, drops the paragraphs
# containing an excluded phrase, replaces the title and appends ``<spdx_id>.clauses.txt``. Without them, each of
# these licences would be misclassified as its base licence.
_SHARE_ALIKE_MARKERS = (
    "BY-SA",
    "License Elements",
    "Additional offer",
    "b. ShareAlike",
    "Adapter's License You apply",
)
_DERIVED_LICENSES = {
    "AGPL-3.0": (
        "GPL-3.0",
        (
            "To protect your rights",
            "For example, if you distribute",
            "For the developers'",
            "Some devices are designed",
            "Finally, every program",
            "Affero",
            "terminal interaction",
            "`show w'",
            "subroutine library",
        ),
        ("GNU General Public License", "GNU Affero General Public License"),
    ),
    "CC-BY-4.0": (
        "CC-BY-SA-4.0",
        _SHARE_ALIKE_MARKERS,
        ("Attribution-ShareAlike", "Attribution"),
    ),
    "CC-BY-NC-4.0": (
        "CC-BY-SA-4.0",
        _SHARE_ALIKE_MARKERS,
        ("Attribution-ShareAlike", "Attribution-NonCommercial"),
    ),
}


def _read_license_text(name: str) -> str:
    return (resources.files(__package__) / "license_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


def _build_full_text(spdx_id: str) -> str:
    if spdx_id not in _DERIVED_LICENSES:
        return _read_license_text(spdx_id)
    base_license, excluded_phrases, title_replacement = _DERIVED_LICENSES[spdx_id]
    paragraphs = [
        " ".join(paragraph.split())
        for paragraph in _read_license_text(base_license).split("\n\n")
    ]
    shared_paragraphs = [
        text.replace(*title_replacement)
        for text in paragraphs
        if not any(phrase in text for phrase in excluded_phrases)
    ]
    return "\n\n".join([*shared_paragraphs, _read_license_text(f"{spdx_id}.clauses")])


def load_common_templates(spark: SparkSession) -> DataFrame:
    """Return each licence's notices, SPDX tag and full text as rows of ``license``, ``text`` and ``is_fallback``."""
    rows = [
        (spdx_id, text, text.strip() == _RIGHTS_RESERVED)
        for spdx_id, notices in LICENSE_NOTICES.items()
        for text in (
            *notices,
            f"SPDX-License-Identifier: {spdx_id}",
            _build_full_text(spdx_id),
        )
    ]
    return literal_table(
        spark, rows, "license STRING, text STRING, is_fallback BOOLEAN"
    )
