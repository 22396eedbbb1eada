"""Tests for license detection: parity with a reference phrase search and fuzzy matching of edited notices."""

import random
import re

import pytest
from pyspark.sql import functions as F

from packhouse.llm import queries
from packhouse.llm.license_templates import TEMPLATES
from packhouse.llm.licenses import find_licenses, summarize_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    index_by_id,
    documents,
    generate_text,
    read_table_rows,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = [template for template in TEMPLATES if template.keys]


def reference_license_search(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min((pos for pos, _ in matches), default=None),
        "last_word": max((pos for pos, _ in matches), default=None),
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def plain_voting(text):
    """Return (start, end, label, score) for each template match, using brute-force word trigram comparison."""

    def extract_trigrams(content):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", content.encode().lower().decode()
        )
        return list(zip(words, words[1:], words[2:]))

    matches = []
    text_trigrams = extract_trigrams(text)
    for template in TEMPLATES:
        template_trigrams, chains = extract_trigrams(template.text), []
        required = {
            template_trigrams.index(trigram)
            for key in template.keys
            for trigram in extract_trigrams(key)
        } or set(range(len(template_trigrams)))
        hits = [
            (text_pos - template_pos, text_pos, template_pos)
            for text_pos, a in enumerate(text_trigrams)
            for template_pos, b in enumerate(template_trigrams)
            if a == b
        ]
        for hit in sorted(hits):
            if not chains or hit[0] - chains[-1][-1][0] > (6 if template.keys else 0):
                chains.append([])
            chains[-1].append(hit)
        for _, text_positions, template_positions in (zip(*chain) for chain in chains):
            start = min(text_positions)
            end = max(text_positions) + 3
            score = len(
                {
                    template_pos + offset
                    for template_pos in template_positions
                    for offset in range(3)
                }
            ) / max(len(template_trigrams) + 2, end - start)
            if required <= set(template_positions) and score >= 0.7:
                matches.append((start, end, template.label, score))
    return sorted(matches)


def test_randomly_edited_templates_match_reference_spans(spark):
    rng = random.Random(3)

    def mutate_template(template):
        word_variants = (
            [word, "", f"{word} {generate_text(1, rng.randint(1, 8))}", "x"]
            for word in template.text.split()
        )
        return " ".join(
            rng.choices(variants, [30, 1, 1, 1])[0] for variants in word_variants
        )

    texts = [
        " ".join(map(mutate_template, rng.choices([*TEMPLATES, *NOTICES * 3], k=3)))
        for _ in range(120)
    ]
    results = index_by_id(find_licenses(documents(spark, texts)))
    spans = [
        sorted((s.start, s.end, s.label, s.score) for s in results[doc_id].licenses)
        for doc_id in sorted(results)
    ]
    assert spans == list(map(plain_voting, texts)) and sum(map(len, spans)) > 150


def test_labels_standard_headers_and_spdx_identifiers(spark):
    gpl_prefix = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    publisher_clause = (
        "General Public License as published by the Free Software Foundation"
    )
    labels = {
        f"{gpl_prefix} Affero {publisher_clause}, either version 3 of the License, or any later version.": "agpl-3",
        f"{gpl_prefix} {publisher_clause}; version 2 of the License.": "gpl-2",
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "# SPDX-License-Identifier: BSD-3-Clause": "bsd,bsd-3-clause",
        "3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.": "bsd-3-clause",
    }
    reports = summarize_licenses(find_licenses(documents(spark, list(labels)))).orderBy(
        "doc_id"
    )
    assert [row.labels for row in reports.collect()] == list(labels.values())


def test_finds_base_phrases_in_edge_case_and_random_texts(spark_at_scale):
    rng = random.Random(2)
    parts = [
        "Under the",
        "MIT license",
        "the mit",
        "apache_LICENSE",
        "version 2.0",
        "version 20",
        "cc-by",
        "nc",
        "ncé",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 3_000,
        f"{EDGE_CASE_TEXTS[-1]} CC BY-NC",
        "under the mİt license",
    ]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300)]
    reports = index_by_id(
        summarize_licenses(find_licenses(documents(spark_at_scale, texts)))
    )
    for doc_id, text in enumerate(texts):
        report = reports[doc_id]
        assert reference_license_search(text).items() <= report.asDict().items()
        assert (report.labels, report.score) == (report.base_labels, report.n_base > 0)


def test_finds_notices_with_inserted_and_deleted_words(spark):
    def mutate_notice(text):
        words = text.split()
        return " ".join(
            [*words[:1], *words[1:-9], "two", "more", *words[-9:-5], *words[-4:]]
        )

    texts = [
        f"{generate_text(1, 40)} {mutate_notice(notice.text)} {generate_text(2, 40)}"
        for notice in NOTICES
    ]
    results = index_by_id(find_licenses(documents(spark, texts), NOTICES))
    for doc_id, notice in enumerate(NOTICES):
        (span,) = results[doc_id].licenses
        assert (span.label, span.start, span.end) == (
            notice.label,
            40,
            results[doc_id].n_words - 40,
        )
        assert 0.85 < span.score < 1


def test_ignores_fragmented_or_partial_notices_and_reports_duplicates_separately(spark):
    mit = next(notice.text for notice in NOTICES if notice.label == "mit")
    words = mit.split()
    fragmented = f" {generate_text(1, 20)} ".join(
        " ".join(words[pos : pos + 8]) for pos in range(0, len(words), 8)
    )
    results = index_by_id(
        find_licenses(
            documents(spark, [fragmented, " ".join(words[:15]), f"{mit} {mit}"])
        )
    )
    assert results[0].licenses == results[1].licenses == []
    assert [(span.start, span.score) for span in results[2].licenses] == [
        (0, 1),
        (results[2].n_words / 2, 1),
    ]


def test_query_matches_reference_without_python_udfs(spark, medium_tables):
    result = queries.license_labels(spark, medium_tables)
    assert_native_plan(result)
    reports = index_by_id(result)
    for doc in read_table_rows(medium_tables, "documents"):
        report = reports[doc["doc_id"]]
        assert reference_license_search(doc["text"]).items() <= report.asDict().items()
        assert ("gpl-3" in report.labels) == (
            "General Public License, version 3" in doc["text"]
        )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs = documents(
        spark, ["cc by nc", "cc by nc", "cc by sa", None], [1, 1, None, None]
    )
    reports = summarize_licenses(
        find_licenses(docs.withColumns({"id": F.lit(5), "words": F.lit("x")}))
    )
    assert sorted(
        (row.labels, row.n_base, row.doc_id) for row in reports.collect()
    ) == [
        ("", 0, None),
        ("cc-by-nc", 1, 1),
        ("cc-by-sa", 0, None),
    ]
    assert find_licenses(docs.limit(0)).isEmpty()


def test_rejects_template_shorter_than_three_words(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(documents(spark, []), [TEMPLATES[0]._replace(text="MIT License")])
