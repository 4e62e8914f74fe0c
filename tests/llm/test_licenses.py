import pytest

from plotwise.llm import licenses


@pytest.fixture(scope="module")
def model(spark, tables_mid):
    return licenses.fit_license_model(spark.read.parquet(f"{tables_mid}/documents.parquet"))


def test_notices_are_told_apart_and_other_text_is_unknown(spark, model):
    notices = {
        "Apache-2.0": "This file is licensed under the Apache License, Version 2.0 (the License).",
        "MIT": "released under the mit license",
        "GPL-3.0": "The work is licensed under the GNU General Public License, version 3.",
        "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
        "CC-BY-4.0": "Licensed under CC BY 4.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }
    other = ["The driver lost his license.", "Version 3 of the general plan is under review.", "", None, "MIT is a university", "?!"]
    texts = [f"Some words first\n{notice}\nand after" for notice in notices.values()] + other
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, doc string, label string")
    found = licenses.find_licenses(docs, model).orderBy("doc").collect()
    assert [(r.doc, r.place, r.family) for r in found] == [(i, 1, family) for i, family in enumerate(notices)]


def test_versions_and_denials_are_not_mistaken_for_the_known_licence(spark, model):
    notices = {
        "This program is licensed under the GNU General Public License, version 2.": None,
        "Licensed under the GNU Lesser General Public License, version 2.1": None,
        "licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "Licensed under the Apache License, Version 1.1": None,
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "This text is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License": None,
        "This text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "This text is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": None,
        "Licensed under CC BY-ND 4.0": None,
        "Licensed under CC BY 3.0": None,
        "licensed under the 2-Clause BSD License": "BSD",
        "licensed under the 3-Clause BSD License": "BSD",
        "subject to the terms of the Mozilla Public License, v. 1.1": None,
        "subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
        "subject to the terms of the Eclipse Public License, v. 2.0": None,
        "Released under the Artistic License": None,
        "Released under the MIT License": "MIT",
        "This code is not licensed under the Apache License, Version 2.0": None,
        "Not released under the MIT License": None,
        "SPDX-License-Identifier: GPL-2.0-only": None,
        "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
        "SPDX-License-Identifier: MIT": "MIT",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id bigint, text string")
    found = {r.paragraph: r.family for r in licenses.find_licenses(docs, model).collect()}
    assert found == {text: family for text, family in notices.items() if family}


def test_notices_amid_other_words_of_a_line_are_found(spark, tables_mid, model):
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet").where("lang = 'en' and n_chars > 3000 and not text rlike '(?i)licen[sc]e'")
    words = docs.orderBy("doc_id").first().text.split()
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "MIT": "Released under the MIT License",
        "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    }
    rows = [(100 * k + n, " ".join([*words[:n], notice, *words[n:100]]), family) for k, (family, notice) in enumerate(notices.items()) for n in range(0, 100, 7)]
    rows.append((1000, " ".join([*words[:50], notices["MIT"], *words[50:150], notices["Apache-2.0"], *words[150:200]]), "Apache-2.0 MIT"))
    lines = spark.createDataFrame(rows, "doc_id bigint, text string, family string")
    found = {}
    for r in licenses.find_licenses(lines, model).orderBy("doc", "family").collect():
        found[r.doc] = f"{found.get(r.doc, '')} {r.family}".strip()
    assert found == {doc: family for doc, _, family in rows}


def test_every_stored_notice_is_found(spark, tables_mid, model):
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet")
    expected = {r.doc_id for r in docs.where("text rlike '(?i)licensed under|MIT License'").collect()}
    assert {r.doc for r in licenses.find_licenses(docs, model).collect()} == expected


def test_odd_rows(odd_docs, no_docs, model):
    assert licenses.find_licenses(odd_docs, model).count() == licenses.find_licenses(no_docs, model).count() == 0
    assert licenses.find_licenses(odd_docs, licenses.fit_license_model(no_docs)).columns[0] == "doc"
