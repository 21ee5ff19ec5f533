"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression on hashed word n-grams tells the licence families apart.  It learns from the templates below, from parts of them, from made-up
notices of other licences, which form the class ``unknown``, and from ordinary sentences that merely speak of licences, copyright or warranties;
paragraphs that it takes for such are no notices.  A family counts only if its probability is above a threshold that was calibrated on held-out
parts, if the paragraph holds enough of one of its templates, and if neither has a condition that the other lacks; else the notice is ``unknown``.
Notices are often wrapped, so lines are joined wherever a known wording goes on across the line break.  The parts of a licence's full text are joined, too.

Everything here runs as DataFrame operations and Spark's own learning library.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: The class of paragraphs that are no notices.
ORDINARY = "ordinary"
#: Usual wordings of each family's notice.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "MIT License", "The MIT License (MIT)", "Licensed under the MIT license. See the LICENSE file for details.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
            "to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0", "Released under the Apache 2.0 license.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later", "Released under the GPL v3 license.", "GPL v3",
            "GNU General Public License, Version 3, 29 June 2007",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only", "Released under the LGPL license.",
             "GNU Lesser General Public License, Version 3, 29 June 2007",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
             "the Free Software Foundation"],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only", "Released under the AGPL v3 license.",
             "GNU Affero General Public License, Version 3, 19 November 2007",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
             "the Free Software Foundation"],
    "BSD": ["Released under the BSD 3-Clause License.", "BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause", "Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0", "Mozilla Public License, Version 2.0"],
    "CC-BY": ["CC BY", "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["CC BY-SA", "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["CC BY-NC", "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND": ["CC BY-ND", "Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA": ["CC BY-NC-SA", "Licensed under CC BY-NC-SA 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND": ["CC BY-NC-ND", "Licensed under CC BY-NC-ND 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC0": ["CC0 1.0", "Dedicated to the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal."],
}
#: Conditions by which licences of similar wording differ, and how notices name them.
CONDITIONS = {
    "no commercial use": r"(?i)\bby[- ]nc\b|non-?commercial", "share alike": r"(?i)\bby[- ](?:nc[- ])?sa\b|share-?alike",
    "no derivatives": r"(?i)\bby[- ](?:nc[- ])?nd\b|no-?deriv", "network use": r"(?i)\baffero\b|\bagpl", "linking": r"(?i)\blesser\s+general\b|\blgpl",
}
#: Notices that a licence does not apply.
DENIAL = r"(?i)\b(?:not|never|no\s+longer|isn.t|aren.t)\s+(?:\w+\s+){0,2}?(?:licen[sc]ed|released|available|distributed|covered|under)\b"
#: Made-up notices of no known family; {} stands for a made-up name.
OTHER_NOTICES = ["Licensed under the {} License.", "Released under the {} license, version 2.", "This work is licensed under the {} Public License.",
                 "Copyright {}. All rights reserved.", "No license is granted to {} this work.", "Use is subject to the {} license terms.",
                 "Provided by {} without warranty of any kind.", "Copyright (c) 2019 {}", "(c) Copyright 2021 {}", "See the {} license terms."]
MADE_UP_NAMES = "Acme Borealis Corvid Dunmore Estuary Fathom Gantry Hollow Inkwell Juniper".split()
#: Made-up sentences that are no notices; {} stands for a word that notices have as well.
ORDINARY_SENTENCES = [
    "He lost his driving {} last spring.", "The {} costs forty dollars a year.", "She applied for a {} at the town hall.", "My {} expires in June.", "Every dog needs a {} here.",
    "The lamp came with a {} of three years.", "They talked about {} for an hour.", "A {} is hard to get in this city.", "Without a {} you can't fish in the lake.", "{} matters to many writers.",
    "The court ruled on {} in the case of the two painters.", "What does {} mean for readers?", "The officer asked to see my {}.", "We wrote a chapter on the history of {}.",
    "The shop refused to honour the {}.", "Our lawyer explains how {} works in most countries.", "The pub was given a {} to sell beer.", "His pilot {} was renewed after the test.",
    "Is the {} still valid after the repair?", "The government plans to change the rules on {} next year.", "The song is old, and {} ended long ago.", "Both companies argued about the {} for the new drug.",
]
ORDINARY_WORDS = ["licence", "license", "copyright", "warranty", "public domain", "redistribution", "licensing", "warranties", "the GPL"]
#: How the longer notices go on; used to join wrapped lines.
LONGER_WORDINGS = [
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal '
    "in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
    "any later version.",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES "
    "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
]
#: Where a part of a licence's full text ends, and how the next one begins.
PART_END = r"(?i)(?:licen[sc]e(?: \(\w+\))?|conditions:|software\.|reserved\.?|disclaimer\.|permission\.|later version\.|more details\.|under the license\.)\s*$|^\W*copyright\b"
PART_BEGIN = (r"(?i)^\W*(?:copyright (?:\(c\)|©|\d{4})|permission is hereby granted|the above copyright notice|the software is provided|this software is provided by"
              r"|redistribution and use in source|redistributions (?:of|in)\b|\d?\W*neither the name|this (?:program|library) is distributed in the hope"
              r"|you should have received a copy of the gnu|unless required by applicable law|licensed under the apache license|you may obtain a copy of the license)")
#: A notice holds one of these; paragraphs without them are not looked at further.
CUES = (r"(?i)licen[sc]e|copyright|spdx|public\s+domain|warrant(?:y|ies)|redistribut|free\s+of\s+charge|creative\s+commons|all\s+rights\s+reserved"
        r"|\bcc[ -]by\b|\bcc0\b|\b[al]?gpl")
WORD = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"
FEATURES = 1 << 14
CLASSES = [UNKNOWN, ORDINARY, *TEMPLATES]
#: The share of a template's word pairs that a paragraph has to hold.
TEMPLATE_SHARE = 0.6
#: Held-out parts whose family may be lost to ``unknown`` when the probability threshold is set.
LOST = 0.05


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _conditions(text: Column) -> Column:
    return F.array(*[text.rlike(pattern) for pattern in CONDITIONS.values()])


def _pairs(words: Column, size: int = 2) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(size)), " ")))


def _known_breaks() -> list[str]:
    """Neighbouring words of all wordings, as ``_paragraphs`` sees them on both sides of a line break."""
    breaks = set()
    for text in [*(t for texts in TEMPLATES.values() for t in texts), *OTHER_NOTICES, *LONGER_WORDINGS]:
        for before, after in zip(text.split(), text.split()[1:]):
            last, first = (re.findall(r"\w+(?:\.\d+)*", part) for part in (before, after))
            if last and first:
                end = "." if re.search(r"[.!?]\W*$", before) else ""
                breaks |= {f"{last[-1].lower()}{end} {word}" for word in (first[0], first[0].upper())}
    return sorted(breaks)


def _paragraphs(text: Column) -> Column:
    """(place, paragraph) of each line, or of several that one wording or licence text runs through; ``place`` is that of the first line, from 0.

    The parts of a licence text may be one blank line apart.
    """
    lines = F.split(text, r"\r?\n")

    def goes_on(line: Column, following: Column) -> Column:
        tail = F.substring(line, -80, 80)
        last = F.lower(F.regexp_extract(tail, rf"({WORD})[^\p{{L}}\p{{N}}]*$", 1))
        end = F.when(tail.rlike(r"[.!?][^\p{L}\p{N}]*$"), ".").otherwise("")
        return F.concat(last, end, F.lit(" "), F.regexp_extract(following, rf"^[^\p{{L}}\p{{N}}]*({WORD})", 1)).isin(_known_breaks())

    def cut(text: Column) -> Column:
        lines = text["lines"]

        def follows(part: Column, following: Column) -> Column:
            return F.coalesce(F.get(text["begins"], following) & F.get(lines, part).rlike(PART_END), F.lit(False))

        def joined(i: Column) -> Column:
            return (goes_on(F.get(lines, i - 1), F.get(lines, i)) | follows(i - 1, i) | follows(i - 1, i + 1) & (F.trim(F.get(lines, i)) == "")
                    | follows(F.greatest(i - 2, F.lit(0)), i) & (F.trim(F.get(lines, i - 1)) == ""))

        starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | ~joined(i))
        return F.transform(F.array(starts), lambda s: F.transform(s, lambda start, i: F.struct(
            start.alias("place"),
            F.array_join(F.slice(lines, start + 1, F.coalesce(F.get(s, i + 1), F.size(lines)) - start), "\n").alias("paragraph"))))[0]

    marked = F.transform(F.array(lines), lambda x: F.struct(x.alias("lines"), F.transform(x, lambda line: line.rlike(PART_BEGIN)).alias("begins")))
    return F.transform(marked, cut)[0]


def _with_features(df: DataFrame) -> DataFrame:
    df = df.withColumn("words", _words(F.col("paragraph")))
    grams = F.concat("words", _pairs(F.col("words")), _pairs(F.col("words"), 3))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(df.withColumn("grams", grams))


def _examples(spark: SparkSession) -> DataFrame:
    """(family, paragraph, part): the templates, all their parts of at least two thirds, other notices, and ordinary sentences."""
    rows = []
    for family, texts in TEMPLATES.items():
        for text in texts:
            words = text.split()
            least = -(-2 * len(words) // 3)
            parts = {" ".join(words[a:b]) for a in range(3) for b in range(a + least, len(words) + 1)} | {text}
            rows += [(family, part, i) for i, part in enumerate(sorted(parts))]
    rows += [(UNKNOWN, notice.format(name), i) for notice in OTHER_NOTICES for i, name in enumerate(MADE_UP_NAMES)]
    rows += [(ORDINARY, sentence.format(word), i) for i, sentence in enumerate(ORDINARY_SENTENCES) for word in ORDINARY_WORDS]
    return spark.createDataFrame(rows, "family string, paragraph string, part int").coalesce(1)


def train_licences(spark: SparkSession) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the least probability at which a family is believed."""
    families = F.array(*[F.lit(f) for f in CLASSES])
    rows = _with_features(_examples(spark)).withColumn("label", (F.array_position(families, F.col("family")) - 1).cast("double")).cache()
    held = F.col("part") % 4 == 3
    model = LogisticRegression(regParam=0.002, maxIter=60).fit(rows.where(~held))
    tested = model.transform(rows.where(held & ~F.col("family").isin(UNKNOWN, ORDINARY)))
    sure = tested.select(F.element_at(vector_to_array("probability"), (F.col("label") + 1).cast("int")).alias("p"))
    threshold = sure.agg(F.percentile("p", F.lit(LOST))).first()[0]
    rows.unpersist()
    return model, min(0.9, float(threshold))


def find_licences(docs: DataFrame) -> DataFrame:
    """The licence notices in documents (doc_id, text), one row for each paragraph that is one.

    Returns doc_id, paragraph (the place of its first line, from 0), notice, licence (a family or ``unknown``), probability and similarity (the share
    of the closest template that the notice holds).

    Paragraphs are lines, or several lines if a known wording or licence text runs through them.  Null and empty texts and empty tables have none; texts of
    any length are read whole.  Repeated rows repeat their notices, a null doc_id stays null, and further columns are ignored.
    """
    spark = docs.sparkSession
    model, threshold = train_licences(spark)
    hits = docs.where(F.col("text").rlike(CUES)).select("doc_id", F.inline(_paragraphs(F.col("text"))))
    scored = model.transform(_with_features(hits.where(F.col("paragraph").rlike(CUES))))
    families = F.array(*[F.lit(f) for f in CLASSES])
    templates = spark.createDataFrame([(f, t) for f, texts in TEMPLATES.items() for t in texts], "family string, template string")
    templates = templates.select("family", _pairs(_words(F.col("template"))).alias("pairs"), _conditions(F.col("template")).alias("conditions"))
    templates = F.broadcast(templates.groupBy("family").agg(F.collect_list("pairs").alias("templates"), F.first("conditions").alias("conditions")))
    own = _pairs(F.col("words"))
    share = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, own)) / F.size(t)))
    found = (scored.withColumn("family", F.element_at(families, (F.col("prediction") + 1).cast("int")))
             .where(F.col("family") != ORDINARY)
             .withColumn("probability", F.array_max(vector_to_array("probability"))).join(templates, "family", "left")
             .withColumn("similarity", F.coalesce(share, F.lit(0.0))))
    sure = ((F.col("probability") >= threshold) & (F.col("similarity") >= TEMPLATE_SHARE)
            & (F.col("conditions") == _conditions(F.col("paragraph"))) & ~F.col("paragraph").rlike(DENIAL))
    return found.select("doc_id", F.col("place").alias("paragraph"), F.col("paragraph").alias("notice"),
                        F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("licence"), "probability", "similarity")
