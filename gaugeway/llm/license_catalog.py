"""A default catalog of licence texts, file headers and one-line notices, by SPDX identifier."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    regexp_replace,
    replace,
    struct,
    url_decode,
)

# Aliases that notices use for common licences.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
}
# The conditions that Creative Commons licences add to attribution.
_CREATIVE_COMMONS = {
    "": "",
    "-SA": "-ShareAlike",
    "-ND": "-NoDerivatives",
    "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivatives",
}
# Template fragments for notices such as "This work is licensed under the ...".
_SUBJECTS = ["", "This work is", "This project is", "This software is"]
_VERBS = ["licensed", "released", "distributed"]
_ARTICLES = ["", "a", "the"]


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog (``license``, ``text``). Add rows to recognize more licences."""
    names = _NAMES | {
        f"CC-BY{code}-4.0": [
            f"Creative Commons Attribution{terms} 4.0 International License"
        ]
        for code, terms in _CREATIVE_COMMONS.items()
    }
    texts = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    for file in files(__package__).joinpath("license_texts").iterdir():
        spdx, body = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        titles = [
            "",
            names[spdx][0],
            f"The {names[spdx][0]}",
            f"The {names[spdx][0]} ({spdx})",
        ]
        texts += [(spdx, f"{title}\n{body}") for title in titles]

    def to_dataframe(rows: list[tuple[str, str]]) -> DataFrame:
        pairs = array(*(struct(lit(spdx), lit(text)) for spdx, text in rows))
        return (
            spark.range(1, numPartitions=1)
            .select(inline(pairs))
            .toDF("license", "text")
        )

    prefixes = [
        f"{s} {verb} under {a}" for s in _SUBJECTS for verb in _VERBS for a in _ARTICLES
    ]
    notices = (
        to_dataframe([(spdx, name) for spdx in names for name in [spdx, *names[spdx]]])
        .withColumn(
            "lead", explode(lit([*prefixes, "License:", "SPDX-License-Identifier:"]))
        )
        .select("license", concat_ws(" ", "lead", "text").alias("text"))
    )
    return to_dataframe(texts).union(notices)


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a folder with one file per licence, the layout of the SPDX list.

    Each licence is named after its file, without any ``.txt`` suffix. Union the result with
    ``known_licenses`` to include the one-line notices.
    """
    # The file name is URL-encoded, but a plus sign, as in GPL-2.0+, is literal and needs escaping.
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return spark.read.text(folder, wholetext=True).select(
        regexp_replace(name, r"\.txt$", "").alias("license"), col("value").alias("text")
    )
