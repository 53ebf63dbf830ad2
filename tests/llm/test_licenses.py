"""Tests for license detection in documents."""

from __future__ import annotations

import itertools
import random
import textwrap

import pytest

from edgeloom.llm import queries
from edgeloom.llm.license_templates import (
    DISCRIMINATIVE_WORDS,
    MIT,
    VERSIONS,
    LICENSE_TEXTS,
    LicenseTemplate,
    build_standard_templates,
)
from edgeloom.llm.licenses import normalise_words, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    create_documents_df,
    make_near_duplicate,
    assign_doc_ids,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan


def find_best_license_match(
    text: str, templates: list[LicenseTemplate], min_percent: int
) -> tuple:
    """Return ``(dice, license)`` for the best match, comparing every word span with every template."""
    words, matches = normalise_words(text), []
    bigrams = list(itertools.pairwise(words))
    for template in templates:
        template_words = normalise_words(template.text)
        template_bigrams, keywords = (
            set(itertools.pairwise(template_words)),
            DISCRIMINATIVE_WORDS,
        )
        keywords |= (
            VERSIONS if len(VERSIONS.intersection(template_words)) == 1 else set()
        )
        template_keywords = [
            word for word in dict.fromkeys(template_words) if word in keywords
        ]
        hits = {
            index for index, bigram in enumerate(bigrams) if bigram in template_bigrams
        }
        for first, last in itertools.combinations_with_replacement(sorted(hits), 2):
            if (
                first - 1 in hits
                or last + 1 in hits
                or last - first >= 2 * (len(template_words) - 1)
            ):
                continue
            span_bigrams = bigrams[first : last + 1]
            n_shared = len(template_bigrams.intersection(span_bigrams))
            total = (
                n_shared
                + sum(bigram not in template_bigrams for bigram in span_bigrams)
                + len(template_bigrams)
            )
            span_keywords = [
                word
                for word in dict.fromkeys(words[first : last + 2])
                if word in keywords
            ]
            if (
                200 * n_shared >= min_percent * total
                and span_keywords == template_keywords
            ):
                matches.append(
                    (
                        2 * n_shared - len(span_bigrams),
                        2 * n_shared / total,
                        template.license,
                    )
                )
    return max(matches, default=(None,) * 3)[1:]


def test_each_template_matches_its_own_license(spark):
    templates = build_standard_templates()
    result_df = scan_licenses(
        create_documents_df(
            spark, assign_doc_ids(template.text for template in templates)
        )
    )
    expected = [
        (doc_id, template.license, template.category, 1.0)
        for doc_id, template in enumerate(templates)
    ]
    assert_same_rows(
        result_df.select("doc_id", "license", "category", "dice"), expected
    )


@pytest.mark.parametrize("min_percent", [50, 80])
def test_scan_matches_brute_force(spark, min_percent):
    rng = random.Random(min_percent)
    templates = build_standard_templates()
    texts = []
    for seed, template in enumerate(
        templates + [t for t in templates if len(t.text) > 100] * 8
    ):
        words = template.text.split()
        words = words[rng.randint(0, len(words) // 3) :] + ["more"] * rng.randint(0, 2)
        statement = make_near_duplicate(
            " ".join(words), seed, rng.randint(0, len(words) // 8)
        )
        texts.append(
            f"{generate_prose(seed, 20)} {statement} {generate_prose(-seed, seed % 5)} {rng.choice(templates).text[:40]}"
        )
    result_df = scan_licenses(
        create_documents_df(spark, assign_doc_ids(texts)), min_percent=min_percent
    )
    expected = [
        (doc_id, *find_best_license_match(text, templates, min_percent))
        for doc_id, text in assign_doc_ids(texts)
    ]
    assert_same_rows(result_df.select("doc_id", "dice", "license"), expected)


def test_distinguishes_similar_licenses_and_ignores_negated_statements(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution-{} International License."
    lgpl_notice = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
        License, or (at your option) any later version."""
    cases = {
        cc_notice.format("NonCommercial-ShareAlike 4.0"): (
            "restricted",
            ["CC-BY-NC-SA-4.0"],
        ),
        cc_notice.format("NonCommercial-NoDerivatives 4.0"): (
            "restricted",
            ["CC-BY-NC-ND-4.0"],
        ),
        cc_notice.format("Non-Commercial 3.0"): ("restricted", ["CC-BY-NC-3.0"]),
        lgpl_notice: ("copyleft", ["LGPL-2.1"]),
        "This project is licensed under the MIT License.": ("permissive", ["MIT"]),
        "Like it or not. Distributed under the Apache License v2": (
            "permissive",
            ["Apache-2.0"],
        ),
        "Copyright 2020 Acme Inc, all rights reserved.": (
            "restricted",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        "Do not copy. All rights reserved.": (
            "restricted",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        "Not licensed under the MIT License.": (None, []),
        "It isn't released under the MIT License, and is no longer available under CC BY 4.0.": (
            None,
            [],
        ),
        "Licensed under the Eclipse Public License 2.0 or under the terms of the Apache License 1.1": (
            None,
            [],
        ),
    }
    rows = scan_licenses(create_documents_df(spark, assign_doc_ids(cases))).collect()
    assert {row.text: (row.category, row.licenses) for row in rows} == cases


def test_detects_every_license_in_long_notices_file(spark):
    notices = "\n".join(
        f"Package {index} (c) Somebody\n{text}"
        for index, text in enumerate([*LICENSE_TEXTS.values()] * 100)
    )
    assert scan_licenses(
        create_documents_df(spark, [(1, notices)])
    ).first().licenses == sorted(LICENSE_TEXTS)


def test_detects_statements_embedded_in_longer_documents(spark):
    bsd_comment = "\n".join(
        f" * {line}" for line in LICENSE_TEXTS["BSD-3-Clause"].split("\n")
    )
    cases = {
        f"{generate_prose(1, 100_000)}\nReleased under the MIT Licence.": (
            "MIT",
            ["MIT"],
        ),
        f"{generate_prose(2, 50)}. LICENSED UNDER CC BY-NC 4.0. {generate_prose(3, 50)}": (
            "CC-BY-NC-4.0",
            ["CC-BY-NC-4.0"],
        ),
        f"{generate_prose(4, 300)}\r\n\r\n{make_near_duplicate(MIT, 1, 3)}\n\n{generate_prose(5, 300)}": (
            "MIT",
            ["MIT"],
        ),
        f"/* (c) Somebody. All rights reserved.\n *\n{bsd_comment}\n */\n\n{generate_prose(6, 400)}": (
            "BSD-3-Clause",
            ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ),
        "She was licensed to drive, and all seats were reserved.": (None, []),
        "licensed": (None, []),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, [])),
    }
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in cases] * 2),
        "license",
        "dice",
        "licenses",
    )
    rows = scan_licenses(docs_df).select("text", "license", "licenses").collect()
    assert len(rows) == 2 * len(cases)
    assert [(row.license, row.licenses) for row in rows] == [
        cases[row.text] for row in rows
    ]


@pytest.mark.parametrize("width", [30, 80, 10_000])
def test_detects_full_license_texts_delimited_by_single_newlines(spark, width):
    def build_document(license_text: str) -> str:
        paragraphs = [
            generate_prose(1, 600),
            *license_text.split("\n\n"),
            generate_prose(2, 600),
        ]
        return "\n".join(
            textwrap.fill(paragraph, width, break_long_words=False)
            for paragraph in paragraphs
        )

    result_df = scan_licenses(
        create_documents_df(
            spark, assign_doc_ids(map(build_document, LICENSE_TEXTS.values()))
        )
    )
    expected = [
        (doc_id, name, 1.0, [name]) for doc_id, name in enumerate(LICENSE_TEXTS)
    ]
    assert_same_rows(
        result_df.select("doc_id", "license", "dice", "licenses"), expected
    )


def test_custom_templates_and_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, "For internal use only.")])
    assert (
        scan_licenses(
            docs_df, [LicenseTemplate("House", "restricted", "for internal use only")]
        )
        .first()
        .license
        == "House"
    )
    assert scan_licenses(docs_df, []).first().licenses == []
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs_df, [LicenseTemplate("Short", "restricted", "no")])


def test_report_detects_license_lines_without_python_udfs_or_shuffle(spark, medium_dir):
    report_df = queries.licenses(spark, medium_dir)
    assert not any(
        node in physical_plan(report_df)
        for node in ("Python", "Arrow", "Pandas", "Exchange")
    )
    license_by_line = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, [name for line, name in license_by_line.items() if line in text])
        for doc_id, text in docs
    ]
    assert_same_rows(report_df.select("doc_id", "licenses"), expected)
