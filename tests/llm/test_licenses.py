from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from wakeline.llm.license_templates import (
    BASE_PHRASES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
    verbatim_template,
)
from wakeline.llm.licenses import scan_licenses


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_matches(text: str | None, templates) -> tuple:
    words, matches = tokenize_words(text), []
    for template_index, template in enumerate(templates):
        template_words = tokenize_words(template.text)
        stride = next(size for size in (8, 16, 32, 64) if size >= len(template_words))
        for start in range(0, len(words), 1 if template.verbatim else stride):
            block = words[
                start : start
                + (len(template_words) if template.verbatim else 2 * stride)
            ]
            containment = len(set(block) & set(template_words)) / len(
                set(template_words)
            )
            if (
                block == template_words
                if template.verbatim
                else containment >= template.containment
            ):
                matches.append(
                    (
                        start,
                        start + len(block),
                        template_index,
                        template.label,
                        containment,
                    )
                )
    return len(words), tuple(sorted(matches))


def assert_matches_brute_force(spark, rows, templates) -> None:
    conflicting_columns = [
        "row",
        "matches",
        "id",
        "n_words",
        "label",
        "template",
        "start",
    ]
    df = documents(spark, rows).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("x"))
    )
    actual = [
        (row.doc_id, row.n_words, tuple(map(tuple, row.matches)))
        for row in scan_licenses(df, templates).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force_matches(text, templates)) for doc_id, text in rows
    )


def test_candidate_filters_keep_all_matching_blocks(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)]
    weights = [1 / (rank + 3) for rank in range(40)]
    templates = [
        LicenseTemplate(f"t{size}", " ".join(rng.sample(vocabulary, size)), containment)
        for size, containment in [
            (1, 1.0),
            (5, 0.6),
            (5, 0.8),
            (10, 0.7),
            (20, 0.8),
            (20, 0.3),
        ]
    ] + [verbatim_template("pair", "w0 w1"), verbatim_template("echo", "w0 w0")]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 150)))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), templates)


def test_finds_notices_at_any_offset_in_edge_case_long_and_duplicate_rows(spark):
    lines = [
        "Released under the MIT License.",
        "CC-BY-NC cc by nc",
        "under the MIT licenseé",
        "mit license under the",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(offset, offset)} {line}"
            for line in lines
            for offset in range(18)
        ),
    ]
    texts += [f"{generate_text(1, 45)} {notice.text}" for notice in NOTICE_TEMPLATES]
    texts.append(generate_text(2, 20_000) + " Apache License, Version 2.0")
    rows = [*enumerate(texts), (20, texts[20]), (None, "cc by nc")]
    assert_matches_brute_force(spark, rows, (*BASE_PHRASES, *NOTICE_TEMPLATES))


def test_labels_reworded_notice_but_not_ordinary_prose(spark):
    reworded = "Permission is granted, free of charge, to any person getting a copy of this software and documentation files"
    df = documents(
        spark,
        [
            (1, f"{generate_text(1, 70)} {reworded}"),
            (2, "This software is free and any person may copy it."),
        ],
    )
    labels = {
        row.doc_id: {match.label for match in row.matches}
        for row in scan_licenses(df).collect()
    }
    assert labels == {1: {"mit"}, 2: set()}
    assert scan_licenses(df.limit(0)).collect() == []
