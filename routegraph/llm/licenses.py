"""Licences of texts, found by digests of their canonical form.

Canonical texts are in lower case, without copyright statements and punctuation, with
one spelling of words that licences write in several ways, and with single spaces.
A text has a licence when the digest of its whole canonical form is that of a known
text; the same holds for each of its lines and paragraphs, which finds notices
inside documents, also wrapped ones.  The folder ``known_licenses`` holds standard
texts by SPDX identifier.
Everything is a hash join, however many texts are known.

Special cases: a null or empty text, or one with nothing but copyright statements, has
no licence; a text known under several names gets the first; repeated rows get a
result each.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence: one as written, one as meant.
SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("favour", "favor"),
    ("organisation", "organization"),
    ("acknowledgement", "acknowledgment"),
    ("per cent", "percent"),
    ("https ", "http "),
)
#: Where a copyright statement gives way to other text: after a sentence that does not
#: end in an initial or an abbreviation, or where the words of a licence begin.
_AFTER = (
    r"(?<!\b(?:\p{L}|inc|ltd|co|corp|llc|jr|sr|dr|st|al))[.;]\s+(?!https?\b|www\b|all rights reserved)(?=[\p{L}\"'])"
    r"|\s(?=(?:licensed|released|distributed|available) under\b|permission (?:is hereby granted|to use)\b|redistribution and use\b|spdx-license-identifier\b"
    r"|this [\p{L} ]{1,40} (?:is|are) (?:free software|provided|licensed|released|distributed|(?:made )?available)\b)"
)
#: A statement of who holds the copyright, at the start of a line.
COPYRIGHT = (
    r"(?m)^\W*(?:copyright\b|©|\(c\)).*?(?:\d{4}|©|\(c\)).*?(?:[\s.,;]*\ball rights reserved\b[.,;]*)?(?:$|" + _AFTER + r")"
    r"|^\W*all rights reserved\W*$"
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Known texts: SPDX identifier, then a licence or a notice that names it.
KNOWN = (
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: Names that notices give to licences.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    **{
        f"{short}-{version}-only": tuple(
            f"{name}{form}" for name in (f"GNU {long}", f"GNU {short}", short) for form in (f", version {number}", f" v{number}", f"v{number}", f" {version}", f" v{version}")
        )
        for short, long, versions in (("GPL", "General Public License", "2.0 3.0"), ("LGPL", "Lesser General Public License", "2.1 3.0"), ("AGPL", "Affero General Public License", "3.0"))
        for version in versions.split() for number in [version.removesuffix(".0")]
    },
    **{
        f"CC-{short}-{version}": (f"CC {short} {version}", f"CC-{short} {version}", f"Creative Commons {long} {version} {area} License", f"Creative Commons {long} {version} License")
        for short, long in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version, area in (("3.0", "Unported"), ("4.0", "International"))
    },
}
#: Ways to say that something has a licence, before its name.
OPENINGS = ("Licensed under", "Released under", "Distributed under", "Available under", *(
    f"This {thing} is {how} under" for thing in ("work", "project", "software", "program", "library", "package", "code", "file", "document", "article", "text")
    for how in ("licensed", "released", "distributed", "available", "made available")
))
#: The notice that the GNU licences ask for.
_GNU = """This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of all licences and notices known from the start."""
    found = list(KNOWN)
    for path in sorted(Path(__file__).with_name("known_licenses").glob("*.txt")):
        text = path.read_text("utf-8")
        found.append((path.stem, text))
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:  # often copied without the advice on how to apply them
            found += [(path.stem, terms), (path.stem, terms + end)]
        found.append((path.stem, f"SPDX-License-Identifier: {path.stem}"))
    for license, names in NAMES.items():
        found.append((license, f"SPDX-License-Identifier: {license}"))
        for name in names:
            found += [(license, f"{opening} {middle}{name}") for opening in OPENINGS for middle in ("", "the ", "a ", "the terms of the ")]
    for short, name, versions in (("GPL", "General Public License", "2 3"), ("LGPL", "Lesser General Public License", "2.1 3"), ("AGPL", "Affero General Public License", "3")):
        for version in versions.split():
            license = f"{short}-{version if '.' in version else version + '.0'}-or-later"
            found.append((license, f"SPDX-License-Identifier: {license}"))
            found += [(license, _GNU.format(thing=thing, name=name, version=version)) for thing in ("program", "library", "software", "file")]
    return found


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, with an empty one where a paragraph ends; one empty line for null."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for written, meant in SPELLINGS:
        text = F.replace(text, F.lit(written), F.lit(meant))
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def _whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def _passages(lines: Column) -> Column:
    """The distinct lines, and paragraphs that are not the whole text."""
    paragraphs = F.transform(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda part: F.trim(F.translate(part, "\n", " ")))
    return F.filter(F.array_union(lines, F.array_except(paragraphs, F.array(_whole(lines)))), lambda part: part != "")


def known_digests(known: DataFrame) -> DataFrame:
    """Columns ``digest`` and ``license`` of a table with ``license`` and ``text``."""
    form = _whole(canonical_lines(F.col("text")))
    return known.where(form != "").groupBy(F.sha2(form, 256).alias("digest")).agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence of each whole text, and those that its lines name.

    ``known`` has columns ``license`` and ``text`` (default: ``known_texts()``).  Columns:
    ``doc_id``, ``license`` (null if the whole text is no known one) and
    ``notices``, a sorted array of the licences of single lines and paragraphs.
    """
    if known is None:
        digests = F.broadcast(known_digests(docs.sparkSession.createDataFrame(known_texts(), "license string, text string")))
    else:
        digests = known_digests(known)
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("_text"), F.col(text_col).alias("text"))
    lines = own.select("doc_id", "_text", canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), F.sha2(_whole(F.col("lines")), 256).alias("digest"))
    single = F.transform(_passages(F.col("lines")), lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest")))
    looked_up = lines.select("doc_id", "_text", F.inline(F.concat(F.array(whole), single)))
    found = looked_up.join(digests, "digest").groupBy("doc_id", "_text").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    )
    found = found.toDF("_id", "_own", "license", "notices")
    same = own["doc_id"].eqNullSafe(found["_id"]) & (own["_text"] == found["_own"])
    return own.drop("text").join(found, same, "left").select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
