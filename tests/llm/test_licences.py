from changeflow.llm.licences import find_licences

NOTICES = {
    "Released under the MIT License.": "MIT",
    "This file is licensed under the Apache License, Version 2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Licensed under the Zanzibar Licence.": "unknown",
    "Copyright 2020 Some Company. All rights reserved.": "unknown",
}


def test_families_and_odd_rows(spark):
    text = "\n".join(f"An ordinary line {i}.\n{n}" for i, n in enumerate(NOTICES))
    rows = [(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "nothing to see\n" * 20_000, "x"), (None, "Released under the MIT License.", "x"), (5, None, None)]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string, family string")).collect()
    assert {r["notice"]: r["licence"] for r in got if r["doc_id"] == 1} == NOTICES
    assert sorted(r["paragraph"] for r in got if r["doc_id"] == 1) == list(range(1, 14, 2))
    assert [r["licence"] for r in got if r["doc_id"] is None] == ["MIT"] and len(got) == 8
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software""",
    "GPL": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
}


def test_wrapped_notices_are_one_paragraph(spark):
    text = "\n".join(f"An ordinary line.\n{notice}\nThe next line." for notice in WRAPPED.values())
    got = find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("paragraph").collect()
    assert [(r["licence"], r["notice"]) for r in got] == list(WRAPPED.items())
    assert [r["paragraph"] for r in got] == [1, 8, 13, 18]


def test_short_notices(spark):
    notices = {"All rights reserved.": "unknown", "Photo: CC BY 4.0": "CC-BY", "Text: CC BY-SA": "CC-BY-SA", "Data: CC0 1.0": "CC0", "Code: GPL v3": "GPL", "GPL": "unknown"}
    got = find_licences(spark.createDataFrame([(1, "\n".join(notices))], "doc_id long, text string")).collect()
    assert {r["notice"]: r["licence"] for r in got} == notices


MIT_TEXT = f"""MIT License

Copyright (c) 2020 A. Writer

{WRAPPED["MIT"]}, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""


def test_similar_licences_denials_and_whole_texts(spark):
    notices = {
        "Photo: CC BY-ND 4.0": "CC-BY-ND", "Text: CC BY-NC-SA 4.0": "CC-BY-NC-SA", "Plan: CC BY-NC-ND": "CC-BY-NC-ND", "MIT License": "MIT", "Not released under the MIT License.": "unknown",
        WRAPPED["GPL"].replace("General", "Affero General"): "AGPL",
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation": "LGPL",
        MIT_TEXT: "MIT",
    }
    rows = [(i, f"A line before.\n\n{n}\n\nA line after.") for i, n in enumerate(notices)] * 2
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["notice"], r["licence"]) for r in got) == sorted([(i, *n) for i, n in enumerate(notices.items())] * 2)


def test_ordinary_sentences_are_no_notices(spark):
    """None of these sentences is among those that the classifier learns from."""
    sentences = ["The toaster has a warranty of two years.", "The hunter showed a licence to the warden.", "Copyright law protects authors for decades.", "Entry is free of charge on Sundays.",
                 "Her cousin works in licensing at a film studio.", "Drivers must carry their license at all times.", "The book entered the public domain in 1953."]
    assert find_licences(spark.createDataFrame([(1, "\n".join(sentences))], "doc_id long, text string")).collect() == []
