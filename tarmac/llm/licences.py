"""Licence statements and texts found in documents, by Spark functions only.

A passage is compared with licence templates by the Dice coefficient of their
sets of word pairs. How large a passage's set is tells which templates can
reach the threshold at all, and only those are compared. Texts without any
telling word of a template are passed over.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: licence name and the wording of a notice or of the licence itself
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
        IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version. This program is distributed
        in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
        FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
        as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version. This library is distributed
        in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
        FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details."""),
    ("LGPL-3.0", """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This library is distributed
        in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
        FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details."""),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed
        in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
        FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution. THIS SOFTWARE IS PROVIDED BY THE
        COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
        COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
        DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
        BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
        (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE
        COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
        COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
        DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
        BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
        (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work."""),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("All rights reserved", "All rights reserved."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def _once(value: Column, name: str) -> Column:
    """A generated column, which Spark computes once however often later steps use it."""
    return F.explode(F.array(value)).alias(name)


def _pairs(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.xxhash64(a, b)))


def _telling_words(words: list[str], least: float) -> set[str]:
    """Words of a template of which every passage that reaches ``least`` has one at least.

    Such a passage can lack only so many of the template's pairs. The chosen words, long and
    frequent ones first, take part in more pairs than that.
    """
    pairs = set(zip(words, words[1:]))
    lacking = len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9)
    chosen: set[str] = set()
    while sum(not chosen.isdisjoint(p) for p in pairs) <= lacking:
        rest = set(words) - chosen
        chosen.add(max(rest, key=lambda w: (len(w) > 4, sum(w in p and chosen.isdisjoint(p) for p in pairs), len(w), w)))
    return chosen


def find_licences(docs: DataFrame, key: str, text: str, least: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``key``, ``licence``, ``score`` and ``passage`` for every licence that a text states or holds.

    Passages are a text's lines, its paragraphs and the whole of it. Words are runs of
    letters and digits in lower case. A passage counts for the licence closest to it. ``score`` is the highest Dice coefficient of the
    licence's templates with a passage, ``least`` or more, and ``passage`` the first such
    passage in order of text, in lower case and without punctuation. Texts that are null, or have fewer than two words, state nothing.
    """
    spark = docs.sparkSession
    split = [(name, re.findall(r"[^\W_]+", wording.lower())) for name, wording in templates]
    split = [(number, name, words) for number, (name, words) in enumerate(split) if len(words) > 1]
    known = spark.createDataFrame(split, "template int, licence string, words array<string>")
    known = known.select("licence", _pairs(F.col("words")).alias("template"))
    fewest = F.ceil(F.size("template") * (least / (2 - least)) - 1e-9)
    most = F.floor(F.size("template") * ((2 - least) / least) + 1e-9)
    known = known.withColumn("size", F.explode(F.sequence(fewest.cast("int"), most.cast("int"))))
    smallest, largest = known.agg(F.min("size"), F.max("size")).first()

    telling = "|".join(sorted(set().union(*(_telling_words(words, least) for *_, words in split))))
    lower = docs.select(F.col(key).alias("key"), _once(F.lower(F.col(text).cast("string")), "text"))
    lower = lower.where(F.col("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{telling})(?![\p{{L}}\p{{N}}])"))
    plain = lower.select("key", _once(F.regexp_replace("text", r"[^\p{L}\p{N}\n]+", " "), "text"))
    passages = plain.select("key", F.explode(F.array_distinct(F.concat(
        F.split("text", "\n"), F.split("text", r"\n ?\n"), F.array("text")))).alias("passage"))
    passages = passages.select("key", "passage", _once(F.split(F.trim("passage"), "[ \n]+"), "words"))
    # a passage has no fewer distinct pairs than distinct words but one
    passages = passages.where((F.size("words") > smallest) & (F.size(F.array_distinct("words")) <= largest + 1))
    passages = passages.select("key", "passage", _once(_pairs(F.col("words")), "pairs")).withColumn("size", F.size("pairs"))
    both = passages.join(F.broadcast(known), "size")
    dice = 2 * F.size(F.array_intersect("pairs", "template")) / (F.col("size") + F.size("template"))
    found = both.select("key", "licence", dice.alias("score"), "passage").where(F.col("score") >= least)
    # versions of a licence are worded much alike, so a passage states only the closest
    found = found.groupBy("key", "passage").agg(F.max(F.struct("score", "licence")).alias("best")).select("key", "passage", "best.*")
    best = found.groupBy("key", "licence").agg(F.max(F.struct("score", F.col("passage"))).alias("best"))
    return best.select(F.col("key").alias(key), "licence", "best.score", "best.passage")
