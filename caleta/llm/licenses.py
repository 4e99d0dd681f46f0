"""Licence scan: whole texts looked up by the digest of their canonical form."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short licences and licence notices by SPDX identifier, as commonly published.
KNOWN_LICENSES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "MIT": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    ],
}
# Titles that often stand above the short licences.
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}
BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE {0}S AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {1} OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
# Whole long licences, one file per SPDX identifier.
LICENSE_FILES = Path(__file__).with_name("license_texts")
END_OF_TERMS = re.compile(r"END OF TERMS AND CONDITIONS")
# Words that mean the same, in lower-case text without punctuation.
EQUIVALENT_WORDS = {"licence": "license", "licences": "licenses", "non commercial": "noncommercial", "https": "http",
                    "all rights reserved": ""}
# A notice names a year or has a sign after the word, or stands in a paragraph of its own. Terms that merely wrap
# before the word "copyright" are no notice.
NOTICE_LINE = r"(?im)^[ \t]*(?:copyright[ \t:]*(?:\(c\)|©|[0-9]{4})|©|\(c\)[ \t]*(?:copyright|[0-9]{4}))[^\n]*$"
NOTICE_PARAGRAPH = (r"(?i)(?<=\A|\n[ \t\r]{0,9}\n)[ \t]*copyright[ \t][^\n]*"
                    r"(?:\n[ \t]*(?:copyright|all rights reserved)[^\n]*)*(?=\n[ \t\r]*\n)")


def _plain_digest(text: Column) -> Column:
    words = F.concat(F.lit(" "), F.regexp_replace(F.replace(F.lower(text), F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]+", " "),
                     F.lit(" "))
    for written, meant in EQUIVALENT_WORDS.items():
        words = F.replace(words, F.lit(f" {written} "), F.lit(f" {meant} " if meant else " "))
    return F.sha2(F.trim(F.regexp_replace(words, " +", " ")), 256)


def canonical_digests(text: Column) -> Column:
    """Digests of a text without regard to case, punctuation, line breaks and spelling variants.

    The first is that of the text as it is; a second one, if it has copyright notices, is that of the text without
    them. Texts without any letter or digit have none. A licence that has a notice of its own, run together with its
    terms by new line breaks, is known only if no other notice was added.
    """
    without = F.regexp_replace(F.regexp_replace(text, NOTICE_PARAGRAPH, ""), NOTICE_LINE, "")
    digests = F.when(F.lower(text).rlike("copyright|©|\\(c\\)"), F.array_distinct(F.array(
        _plain_digest(text), _plain_digest(without)))).otherwise(F.array(_plain_digest(text)))
    return F.array_remove(digests, F.sha2(F.lit(""), 256))


def common_licenses() -> dict[str, list[str]]:
    """The known texts, and the full common licences with and without their title and what follows their terms."""
    found = {name: list(texts) for name, texts in KNOWN_LICENSES.items()}
    ends = [BSD_END.format("COPYRIGHT HOLDER", "COPYRIGHT " + holder) for holder in ("HOLDER", "OWNER", "HOLDERS")]
    ends.append(BSD_END.format("REGENT", "REGENTS"))
    names = [BSD_NAMES.format(name) for name in ("the copyright holder", "the University", "the copyright holders")]
    for license_name, middles in (("BSD-2-Clause", [""]), ("BSD-3-Clause", names)):
        numbered = [BSD_START + middle + end for middle in middles for end in ends]
        found[license_name] = numbered + [re.sub(r"(?m)^[1-3]\.", "*", text) for text in numbered]
    for license_name, titles in TITLES.items():
        found[license_name] += [f"{title}\n\n{text}" for title in titles for text in found[license_name]]
    for file in sorted(LICENSE_FILES.glob("*.txt")):
        text = file.read_text("utf-8").strip()
        texts = [text, re.split(r"\n\s*\n", text, maxsplit=1)[1]]
        for whole in list(texts):
            if end := END_OF_TERMS.search(whole):
                texts += [whole[:end.start()], whole[:end.end()]]
        found.setdefault(file.stem, []).extend(texts)
    return found


def known_licenses(spark: SparkSession, licenses: dict[str, list[str]] | None = None) -> DataFrame:
    """``digest`` and ``license`` of every known text."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
            for name, texts in (licenses or common_licenses()).items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows))) \
        .select("license", F.explode(canonical_digests(F.col("text"))).alias("digest")) \
        .groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(documents: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Every document, and every line of one, whose entire text is a known licence.

    Returns ``id_column``, ``line`` (from 1; 0 for the whole document) and ``license``, one row per match. ``known``
    has ``digest`` and ``license``. Null and empty texts match nothing; repeated rows match each for itself.
    """
    known = known_licenses(documents.sparkSession) if known is None else known
    text = F.col(text_column)
    entire = F.array(F.struct(F.lit(0).alias("line"), text.alias("text")))
    lines = F.when(F.contains(text, F.lit("\n")), F.transform(
        F.split(text, "\n"), lambda line, i: F.struct((i + 1).alias("line"), line.alias("text"))))
    matches = documents.select(F.col(id_column), F.explode(F.concat(
        entire, F.coalesce(lines, F.array().cast("array<struct<line:int,text:string>>")))).alias("unit")) \
        .where(F.col("unit.text").rlike(r"[\p{L}\p{N}]")) \
        .select(id_column, "unit.line", canonical_digests(F.col("unit.text")).alias("digests")) \
        .select(id_column, "line", F.get("digests", F.lit(0)).alias("text_digest"), F.posexplode("digests").alias("form", "digest")) \
        .join(known, "digest")
    # A text may match both as it is and without its notices, which is one match.
    times = F.greatest(F.count_if(F.col("form") == 0), F.count_if(F.col("form") == 1))
    return matches.groupBy(id_column, "line", "license", "text_digest").agg(times.alias("times")) \
        .select(id_column, "line", "license", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time")).drop("time")
