"""Default reference notices for license scanning."""

from pyspark.sql import DataFrame, SparkSession

from decoylens.llm.corpus import create_literal_df

# Ordered from least to most restrictive.
CATEGORIES = ["public-domain", "permissive", "copyleft", "restricted", "proprietary"]

# (SPDX id, category, texts), where each text is an official notice or a common declaration.
_NOTICES = [
    ("0BSD", "permissive", ["licensed under the Zero-Clause BSD license"]),
    (
        "Apache-2.0",
        "permissive",
        [
            "under the Apache License, Version 2.0",
            "under the Apache 2.0 license",
            "www.apache.org/licenses/LICENSE-2.0",
        ],
    ),
    (
        "BSD-2-Clause",
        "permissive",
        [
            "under the BSD 2-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ],
    ),
    (
        "BSD-3-Clause",
        "permissive",
        [
            "under the BSD 3-Clause License",
            "nor the names of its contributors may be used to endorse or promote products derived "
            "from this software without specific prior written permission",
        ],
    ),
    ("BSL-1.0", "permissive", ["under the Boost Software License, Version 1.0"]),
    (
        "CC0-1.0",
        "public-domain",
        [
            "CC0 1.0 Universal",
            "under CC0 1.0",
            "creativecommons.org/publicdomain/zero/1.0",
        ],
    ),
    ("EPL-2.0", "copyleft", ["under the terms of the Eclipse Public License 2.0"]),
    (
        "ISC",
        "permissive",
        [
            "under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies",
        ],
    ),
    ("LicenseRef-All-Rights-Reserved", "proprietary", ["All rights reserved"]),
    (
        "MIT",
        "permissive",
        [
            "under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ],
    ),
    (
        "MPL-2.0",
        "copyleft",
        [
            "under the Mozilla Public License 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ],
    ),
    (
        "Unlicense",
        "public-domain",
        ["This is free and unencumbered software released into the public domain"],
    ),
]

# GNU licenses: SPDX id -> (name, version), as worded in the license notice.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Creative Commons licenses: code -> (full name, category).
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}


def standard_notices(spark: SparkSession) -> DataFrame:
    """Return common license notices and SPDX tags as ``license``, ``category`` and ``text``."""
    entries = list(_NOTICES)
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        title = f"GNU {name} Public License"
        header = f"{title} as published by the Free Software Foundation, either version {version}"
        entries.append((spdx_id, "copyleft", [f"{title}, version {version}", header]))
    for code, (name, category) in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            texts = [
                f"CC {code} {version}",
                f"Creative Commons {name} {version}",
                f"creativecommons.org/licenses/{code}/{version}",
            ]
            entries.append((f"CC-{code}-{version}", category, texts))
    rows = [
        {"license": spdx_id, "category": category, "text": text}
        for spdx_id, category, texts in entries
        for text in [*texts, f"SPDX-License-Identifier: {spdx_id}"]
    ]
    return create_literal_df(
        spark, rows, "license string, category string, text string"
    )
