"""Find licences in documents: Dice coefficient over word bigrams against known notices, headers and licence texts.

DataFrame functions only.  Each document is compared in its own row, across line breaks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """


def _gnu(name: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""


# Licence texts and the headers of source files.  The full texts of Apache-2.0, GPL, AGPL and MPL-2.0 end with the header.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS
IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": _BSD + _AS_IS,
    "BSD-3-Clause": _BSD + _BSD_NAMES + _AS_IS,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
# Short notices by which works name their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Released under the 3-Clause BSD License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
}
MIN_DICE = 0.8


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits; everything else separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """Pairs of neighbouring words in order; none for fewer than two words."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def _matches(grams: Column, template: Column, min_dice: float, ratio: float) -> Column:
    """Stretches of a document that match a template: ``license, dice, start, end`` in bigrams, counted from 1."""
    length = template["length"]
    tried = F.sequence(F.ceil(length * ratio - 1e-9).cast("int"), F.floor(length / ratio + 1e-9).cast("int"),
                       F.greatest(F.floor(length / 32), F.lit(1)).cast("int"))
    lengths = F.array_sort(F.array_union(F.array(length), tried))

    def compared(start: Column, size: Column) -> Column:
        return _with(F.slice(grams, start, size), lambda part: F.struct(
            template["license"].alias("license"),
            (2 * F.size(F.array_intersect(part, template["grams"])) / (F.size(F.array_distinct(part)) + F.size(template["grams"]))).alias("dice"),
            start.alias("start"), (start + F.size(part) - 1).alias("end")))

    places = F.filter(F.transform(grams, lambda g, i: F.when(F.array_contains(template["grams"], g), i + 1)), lambda i: i.isNotNull())
    # Of the lengths tried from one start, the best; of equals the shortest.
    best = F.transform(places, lambda start: F.reduce(
        F.transform(lengths, lambda size: compared(start, size)), compared(start, F.lit(1)),
        lambda a, b: F.when(b["dice"] > a["dice"], b).otherwise(a)))
    return F.filter(best, lambda m: m["dice"] >= min_dice)


def scan(docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE) -> DataFrame:
    """Stretches of ``docs (doc_id, text)`` that match a row of ``templates (license, notice)``.

    Returns ``doc_id, license, line`` (from 0, where the stretch begins), ``dice``: for each document and licence the
    best stretch, the earliest of equals.  A stretch is about as long as the template and may span lines or be part of
    one.  Where stretches of several licences overlap, only the closest counts.  The Dice coefficient of sets of a and
    b bigrams is at most 2 min(a, b) / (a + b), so only templates of which a document has enough bigrams are compared
    stretch by stretch.  Null and empty texts match nothing.  Rows that repeat an id count as one document; rows
    without an id come back under a null id."""
    ratio = min_dice / (2 - min_dice)  # the smaller set must have this share of the larger
    grams = bigrams(normal_words(F.col("notice")))
    known = templates.select("license", F.array_distinct(grams).alias("grams"), F.size(grams).alias("length")).where("length > 0")
    known = known.agg(F.collect_list(F.struct("license", "grams", "length")).alias("templates"),
                      F.array_distinct(F.flatten(F.collect_list("grams"))).alias("all_grams"))
    rows = docs.where("text is not null").select("doc_id", "text", bigrams(normal_words(F.col("text"))).alias("words")) \
        .join(F.broadcast(known))
    likely = _with(F.array_intersect("words", "all_grams"), lambda held: F.filter("templates", lambda t: (
        F.size(held) >= F.size(t["grams"]) * ratio - 1e-9) & (F.size(F.array_intersect(t["grams"], held)) >= F.size(t["grams"]) * ratio - 1e-9)))
    found = _with(F.flatten(F.transform(likely, lambda t: _matches(F.col("words"), t, min_dice, ratio))), lambda all_: F.filter(
        all_, lambda a: ~F.exists(all_, lambda b: (b["license"] != a["license"]) & (b["dice"] > a["dice"])
                                  & (b["start"] <= a["end"]) & (a["start"] <= b["end"]))))
    # The line of each word, worked out for documents with a match only.
    lines = F.flatten(F.transform(F.split("text", r"\R"), lambda line, i: F.array_repeat(i, F.size(normal_words(line)))))
    return (rows.select("doc_id", "text", F.explode(found).alias("match"))
            .groupBy("doc_id", "text", "match.license").agg(F.max(F.struct("match.dice", -F.col("match.start"))).alias("best"))
            .select("doc_id", "license", "best.dice", F.element_at(lines, -F.col("best.col2")).alias("line"))
            .groupBy("doc_id", "license").agg(F.max(F.struct("dice", -F.col("line"))).alias("best"))
            .select("doc_id", "license", (-F.col("best.col2")).alias("line"), "best.dice"))


def known_notices(spark) -> DataFrame:
    """The table ``(license, notice)`` of ``NOTICES`` and ``TEXTS``."""
    pairs = [(k, n) for k, ns in NOTICES.items() for n in ns] + list(TEXTS.items())
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(k).alias("license"), F.lit(n).alias("notice")) for k, n in pairs])))
