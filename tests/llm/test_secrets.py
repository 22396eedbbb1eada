"""Test secret detection against a regex reference implementation. All keys and passwords are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from packhouse.llm import queries, randomness
from packhouse.llm.secrets import (
    RandomnessTestConfig,
    find_secrets,
    redact_secrets,
    summarize_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    index_by_id,
    documents,
    plan_of,
    generate_text,
    read_table_rows,
)

PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
ORDINARY_TOKENS = (
    "AbstractSingletonProxyFactoryBean2",
    "getElementsByTagNameAndClassName",
    "test_that_version_2_is_read_as_utf8",
    "src/main/resources/log4j2/defaults",
    "2024-03-17T10-15-00Z-backup-weekly",
    "Donaudampfschifffahrtsgesellschaft",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "a1b2c3d4e5f6g7h8i9j0k1l2m3n4",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "31415926535897932384626433",
    "https://example.com/blog/2024/how-to-read-version-2-files",
    "src/test_data/AbstractSingletonProxyFactoryBean2/read-me",
)
RANDOM_TOKEN = "q8ZrT2mXv0LbN7cYh4KdW9sEj1UaP6gF"


def reference_secret_search(text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = {
        f"n_{kind}": sum(span[2] == kind for span in spans) for kind, *_ in PATTERNS
    }
    return {
        **counts,
        "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
    }


def reference_p_value(token):
    alphabets = [
        *(alphabet for _, alphabet in randomness.ENCODINGS),
        randomness.ENCODINGS[-2][1] + "-_",
    ]
    alphabet = next(alphabet for alphabet in alphabets if set(token) <= set(alphabet))
    n, k = len(token), len(alphabet)
    chi_squared = sum(
        (token.count(symbol) - n / k) ** 2 / (n / k) for symbol in alphabet
    )
    uniformity_score = (chi_squared - k + 1) / (2 * (k - 1) * (1 - 1 / n)) ** 0.5

    def classify_symbol(symbol):
        return (
            symbol.lower() in "aeiou"
            if k == 26
            else (symbol.isdigit(), symbol.isupper(), symbol.islower())
        )

    p_pair, p_triple = (
        sum(
            (size / k) ** power
            for size in Counter(map(classify_symbol, alphabet)).values()
        )
        for power in (2, 3)
    )
    excess_runs = sum(
        classify_symbol(a) != classify_symbol(b) for a, b in zip(token, token[1:])
    ) - (n - 1) * (1 - p_pair)
    runs_score = (excess_runs if k == 26 else -excess_runs) / (
        (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (p_triple - p_pair**2)
    ) ** 0.5
    centered_indices = (
        np.array([alphabet.index(symbol) for symbol in token]) - (k - 1) / 2
    )
    serial_score = max(
        abs(centered_indices[lag:] @ centered_indices[:-lag])
        / np.var(range(k))
        / (n - lag) ** 0.5
        for lag in (1, 2)
    )
    observed, baseline = (
        np.array([(s in "aeinorst") - (s in "fjkqvwxyz") for s in t.lower()])
        for t in (token, alphabet)
    )
    letter_frequency_score = (
        alphabet.isalpha()
        * (observed.mean() - baseline.mean())
        / baseline.std()
        * n**0.5
    )
    z = min(
        max(
            math.hypot(
                *(
                    max(score, 0)
                    for score in (
                        uniformity_score,
                        runs_score,
                        serial_score,
                        letter_frequency_score,
                    )
                )
            )
            - 0.85 * n**0.5,
            -20,
        ),
        20,
    )
    return 1 / (1 + math.exp(-1.5976 * z - 0.070566 * z**3))


def reference_random_span_positions(text):
    """Return the offsets covered by random spans, assuming tokens contain only alphanumerics and underscores."""
    tests_by_token = []
    for token in re.finditer(r"(?a)\w{14,}", text):
        candidates = [
            token,
            *re.compile("[A-Za-z0-9]{14,}").finditer(text, *token.span()),
        ]
        weighted = [
            (match, min(2.0 ** (len(match[0]) - 20), 1))
            for match in candidates
            if re.search("[A-Za-z]", match[0])
        ]
        tests_by_token.append(
            [
                (reference_p_value(match[0]) / weight, weight, match.span())
                for match, weight in weighted
            ]
        )
    best_tests = sorted(min(tests) for tests in tests_by_token if tests)
    total_weight = max(sum(weight for _, weight, _ in best_tests), 1)
    threshold = max(
        (
            p
            for rank, (p, *_) in enumerate(best_tests, 1)
            if p * total_weight <= 0.05 * rank
        ),
        default=-1,
    )
    discoveries = [
        test
        for tests in tests_by_token
        if tests and min(tests)[0] <= threshold
        for test in tests
    ]
    return {
        offset for p, _, span in discoveries if p <= 0.05 for offset in range(*span)
    }


def generate_edge_case_texts():
    rng = random.Random(4)
    parts = [
        "token",
        "Api_Key",
        "secret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀é",
        "AKIA",
        "QRSTUVWX",
        "0123456789abcdef",
    ]
    random_texts = [
        "".join(rng.choices([*parts, RANDOM_TOKEN], k=rng.randint(1, 40)))
        for _ in range(500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        "é passwd=12345678 " * 20_000,
        "a1B" * 30_000,
        *random_texts,
    ]


def keys(alphabet, length, n_keys):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(n_keys)]


def test_base_spans_match_reference_on_edge_cases(spark):
    texts = generate_edge_case_texts()
    reports = index_by_id(
        summarize_secrets(find_secrets(documents(spark, texts).repartition(4)))
    )
    for doc_id, text in enumerate(texts):
        report = reports[doc_id]
        assert reference_secret_search(text).items() <= report.asDict().items(), text
        base_spans = ",".join(
            span for span in report.spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == report.base_sha256


def test_redaction_removes_exactly_the_detected_spans(spark):
    docs = documents(spark, generate_edge_case_texts()).repartition(4)
    redacted = index_by_id(redact_secrets(docs, replacement="§"))
    for row in find_secrets(docs).filter("text IS NOT NULL").collect():
        secret_offsets = {
            offset for span in row.secrets for offset in range(span.start, span.end)
        }
        expected = "".join(
            "§" if offset in secret_offsets else char
            for offset, char in enumerate(row.text)
        )
        assert re.sub("§+", "§", redacted[row.doc_id].text) == re.sub(
            "§+", "§", expected
        )
    assert redacted[0].text is None


def test_randomness_scores_are_standard_normal_for_random_tokens(spark):
    tokens_df = documents(
        spark,
        [
            key
            for _, alphabet in randomness.ENCODINGS
            for key in keys(alphabet, 200, 200)
        ],
    )
    with_encoding_df = tokens_df.repartition(4).withColumn(
        "encoding", randomness.infer_encoding(F.col("text"))
    )
    score_fns = (
        randomness.uniformity_score,
        randomness.runs_score,
        randomness.serial_score,
    )
    scores = np.array(
        with_encoding_df.select(
            *(score_fn(F.col("text"), F.col("encoding")) for score_fn in score_fns)
        ).collect()
    )
    assert scores.mean(axis=0) == pytest.approx([0, 0, 0], abs=0.15)
    assert scores.std(axis=0) == pytest.approx([1, 1, 1], abs=0.15)


@pytest.mark.parametrize(("length", "recall"), [(24, 0.8), (32, 0.95), (48, 0.99)])
def test_unlabelled_key_recall_increases_with_length(spark, length, recall):
    texts = [
        f"see {key}."
        for _, alphabet in randomness.ENCODINGS
        for key in keys(alphabet, length, 100)
    ]
    rows = find_secrets(documents(spark, texts).repartition(4)).collect()
    assert (
        np.mean(
            [
                [(span.start, span.end) for span in row.secrets] == [(4, 4 + length)]
                for row in rows
            ]
        )
        >= recall
    )


@pytest.mark.parametrize(
    ("prefix", "signs"),
    [
        ("https://example.com/reset-password/", ""),
        ("https://example.com/hooks/", "-_"),
        ("https://example.com/services/accounts/settings/notifications/webhooks/", ""),
        ("sk_", "+/"),
    ],
)
def test_keys_in_urls_and_after_prefixes_are_detected_once_and_redacted(
    spark, prefix, signs
):
    # The URLs and keys are synthetic test data.
    leading_text = f"é😀 {prefix}"
    alphabet = dict(randomness.ENCODINGS)["base62"] + signs
    docs = documents(
        spark, [f"{leading_text}{key} é" for key in keys(alphabet, 40, 200)]
    )
    rows = redact_secrets(find_secrets(docs)).collect()
    assert all(len(row.secrets) <= 1 for row in rows)
    full_matches = [
        (row, span)
        for row in rows
        for span in row.secrets
        if span.start <= len(leading_text) == span.end - 40
    ]
    assert len(full_matches) >= 0.97 * len(rows)
    assert all(
        row.text == f"{leading_text[: span.start]}[REDACTED] é"
        for row, span in full_matches
    )


def test_prefixes_do_not_reduce_recall_across_encodings(spark):
    # The URLs and keys are synthetic test data.
    prefixes = [
        "",
        "sk_live_",
        "https://example.com/hooks/",
        "https://example.com/services/accounts/hooks/",
    ]
    lengths = {"base16": 24, "base26": 40, "base32": 32, "base36": 32}
    keys_by_encoding = [
        keys(dict(randomness.ENCODINGS)[name], length, 100)
        for name, length in lengths.items()
    ]
    cases = [
        (prefix, key)
        for encoding_keys in keys_by_encoding
        for prefix in prefixes
        for key in encoding_keys
    ]
    redacted = index_by_id(
        redact_secrets(
            documents(spark, [prefix + key for prefix, key in cases]), replacement=""
        )
    )
    is_removed = [
        prefix.startswith(redacted[doc_id].text)
        for doc_id, (prefix, _) in enumerate(cases)
    ]
    recalls = np.reshape(is_removed, (len(lengths), len(prefixes), -1)).mean(axis=2)
    assert recalls.min() >= 0.8 and (recalls >= recalls[:, :1]).all()


def test_randomness_tests_match_reference_and_recall_drops_gradually_for_short_keys(
    spark,
):
    rng = random.Random(6)
    alphabets = [alphabet for _, alphabet in randomness.ENCODINGS if alphabet.isalnum()]

    def generate_token():
        key = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(10, 36)))
        word = generate_text(
            rng.randrange(999), rng.randint(2, 6), rng.choice(["ka", "sk"])
        ).replace(" ", "")
        return rng.choice([key, word, f"sk_{key}", f"{word}_{key}_v2", word.title()])

    texts = [
        " é ".join(generate_token() for _ in range(rng.randint(1, 9)))
        for _ in range(400)
    ]
    texts = [text for text in texts if not re.search("[0-9a-f]{32}", text)]
    short_keys = [
        key
        for length in range(13, 21)
        for key in keys(string.ascii_letters + string.digits, length, 100)
    ]
    rows_by_id = index_by_id(
        find_secrets(documents(spark, [*short_keys, *texts]).repartition(4))
    )
    for row in rows_by_id.values():
        assert {
            offset for span in row.secrets for offset in range(span.start, span.end)
        } == reference_random_span_positions(row.text), row.text
    recalls = np.reshape(
        [bool(rows_by_id[doc_id].secrets) for doc_id in range(len(short_keys))],
        (-1, 100),
    ).mean(axis=1)
    assert (
        RandomnessTestConfig().min_chars == 14
        and recalls[-1] > 0.75
        and np.diff(recalls).max() < 0.35
    )


def test_mixed_tokens_are_tested_by_segment_with_whole_token_fallback(spark):
    # The paths and keys are synthetic test data.
    password = f"{RANDOM_TOKEN[:10]}+-{RANDOM_TOKEN[10:22]}_/{RANDOM_TOKEN[22:]}"
    texts = [
        f"é a-/{RANDOM_TOKEN}/-b-/{RANDOM_TOKEN}",
        f"é {password}",
        f"{RANDOM_TOKEN}/{RANDOM_TOKEN}-" * 50,
    ]
    rows = find_secrets(documents(spark, texts)).collect()
    spans = [[(span.start, span.end) for span in row.secrets] for row in rows]
    assert spans == [[(4, 38), (41, 74)], [(2, 38)], [(0, len(texts[2]))]]


def test_ordinary_long_tokens_are_not_flagged(spark):
    result_df = find_secrets(
        documents(spark, [*ORDINARY_TOKENS, " ".join(ORDINARY_TOKENS)])
    )
    assert [row.text for row in result_df.collect() if row.secrets] == []


def test_benjamini_hochberg_threshold_uses_step_up_procedure(spark):
    cases = ([0.04], [0.04, 0.9], [0.04, 0.03], [0.001, 0.3, 0.024, 0.04])
    thresholds = (
        spark.range(1)
        .select(
            *(randomness.benjamini_hochberg_threshold(F.lit(p), 0.05) for p in cases)
        )
        .first()
    )
    assert tuple(thresholds) == (0.04, None, 0.04, 0.024)


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, medium_tables):
    result_df = queries.document_secrets(spark, medium_tables)
    assert_native_plan(result_df)
    assert "Exchange" not in plan_of(result_df)
    reports = index_by_id(result_df)
    for doc in read_table_rows(medium_tables, "documents"):
        assert (
            reference_secret_search(doc["text"]).items()
            <= reports[doc["doc_id"]].asDict().items()
        )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, [f"token={RANDOM_TOKEN} {RANDOM_TOKEN}"] * 3, [1, 1, None])
    reports_df = summarize_secrets(
        find_secrets(
            docs.withColumns({"secrets": F.lit(0), "spans": F.lit(0), "x": F.lit(1)})
        )
    )
    assert [(row.spans, row.x) for row in reports_df.collect()] == [
        ("assign:0:38,random:39:71", 1)
    ] * 3
    assert find_secrets(redact_secrets(docs.limit(0))).isEmpty()
