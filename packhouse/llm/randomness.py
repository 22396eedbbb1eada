"""Statistical randomness tests for tokens, implemented as Spark SQL expressions.

A token's encoding is the smallest alphabet containing all its symbols. Three statistics are standard normal if the
symbols are drawn uniformly and independently from that alphabet: chi-squared uniformity, the number of character-class
runs, and the serial correlation of adjacent symbols. For names, paths and words they grow with the square root of the
length. The null hypothesis is therefore "this is ordinary text", and short tokens give weaker evidence against it.

Letter-only tokens are mostly words and have no digits to help classify them. Single-case tokens use vowels and
consonants as their character classes, and all letter-only tokens are also tested for uniformity over the pooled
common and rare letters.
"""

import math
import re
import string
from collections import Counter
from statistics import fmean, pvariance

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.llm.array_functions import let, total

# Common key encodings, smallest first. Digits, uppercase, lowercase and punctuation are contiguous in each alphabet.
ENCODINGS = (
    ("base16", string.digits + "abcdef"),
    ("base16", string.digits + "ABCDEF"),
    ("base26", string.ascii_lowercase),
    ("base26", string.ascii_uppercase),
    ("base32", "234567" + string.ascii_uppercase),
    ("base36", string.digits + string.ascii_uppercase),
    ("base36", string.digits + string.ascii_lowercase),
    ("base52", string.ascii_uppercase + string.ascii_lowercase),
    ("base62", string.digits + string.ascii_uppercase + string.ascii_lowercase),
    ("base64", string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/"),
    (
        "base64url",
        string.digits + string.ascii_uppercase + string.ascii_lowercase + "-_",
    ),
)
# No standard encoding mixes base64 and base64url punctuation, but a generated password may.
_MIXED_ENCODING = (
    "mixed",
    string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/-_",
)
_ONE_CASE = "base26"
_LETTERS_ONLY = ("base26", "base52")

# Vowels, and the most and least frequent letters in Latin-script languages.
_VOWELS = "aeiou"
_COMMON_LETTERS = "aeinorst"
_RARE_LETTERS = "fjkqvwxyz"
_CHAR_CLASS_RUN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"
_VOWEL_OR_CONSONANT_RUN = f"(?i)[{_VOWELS}]+|[^{_VOWELS}]+"


def infer_encoding(token: Column) -> Column:
    """Return the token's encoding as a struct of ``name``, ``alphabet`` and test parameters, or null if none matches."""
    candidates = []
    for name, alphabet in (*ENCODINGS, _MIXED_ENCODING):
        classes = (
            (
                s.isdigit(),
                s.isupper(),
                s.islower(),
                name == _ONE_CASE and s.lower() in _VOWELS,
            )
            for s in alphabet
        )
        class_sizes = Counter(classes).values()
        p_same_pair, p_same_triple = (
            sum((size / len(alphabet)) ** n for size in class_sizes) for n in (2, 3)
        )
        letter_weights = [
            (symbol in _COMMON_LETTERS) - (symbol in _RARE_LETTERS)
            for symbol in alphabet.lower()
        ]
        fields = {
            "name": name,
            "alphabet": alphabet,
            "two_alike": p_same_pair,
            "three_alike": p_same_triple,
        }
        fields |= {
            "leaning": fmean(letter_weights),
            "leaning_variance": float(pvariance(letter_weights)),
        }
        encoding = F.struct(
            *(F.lit(value).alias(field) for field, value in fields.items())
        )
        candidates.append(
            F.when(token.rlike(rf"\A[{re.escape(alphabet)}]+\z"), encoding)
        )
    return F.coalesce(*candidates)


def uniformity_score(token: Column, encoding: Column) -> Column:
    """Return Pearson's chi-squared statistic over the alphabet, standardised by its exact mean and variance."""
    n = F.length(token).cast("double")
    k = F.length(encoding["alphabet"])
    symbols = F.split(encoding["alphabet"], "")
    sum_of_squares = total(
        F.transform(
            symbols, lambda symbol: (n - F.length(F.replace(token, symbol))) ** 2
        )
    )
    return (k * sum_of_squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))


def common_letters_score(token: Column, encoding: Column) -> Column:
    """Return the z-score of common minus rare letter counts, a chi-squared component with one degree of freedom."""
    n = F.length(token)
    n_common, n_rare = (
        F.regexp_count(token, F.lit(f"(?i)[{chars}]"))
        for chars in (_COMMON_LETTERS, _RARE_LETTERS)
    )
    return (n_common - n_rare - n * encoding["leaning"]) / F.sqrt(
        n * encoding["leaning_variance"]
    )


def runs_score(token: Column, encoding: Column) -> Column:
    """Return the z-score of the number of character-class transitions (vowel/consonant for single-case letters)."""
    n = F.length(token)
    p2 = encoding["two_alike"]
    p3 = encoding["three_alike"]
    letter_runs, class_runs = (
        F.regexp_count(token, F.lit(regex))
        for regex in (_VOWEL_OR_CONSONANT_RUN, _CHAR_CLASS_RUN)
    )
    transitions = (
        F.when(encoding["name"] == _ONE_CASE, letter_runs).otherwise(class_runs) - 1
    )
    return (transitions - (n - 1) * (1 - p2)) / F.sqrt(
        (n - 1) * p2 * (1 - p2) + 2.0 * (n - 2) * (p3 - p2**2)
    )


def serial_score(token: Column, encoding: Column, lag: int = 1) -> Column:
    """Return the standardised serial correlation of the symbols' alphabet positions at the given ``lag``."""
    n_pairs = F.length(token) - lag
    alphabet = encoding["alphabet"]
    k = F.length(alphabet)

    def multiply_lagged(values: Column) -> Column:
        return F.transform(
            F.slice(values, lag + 1, n_pairs), lambda value, i: value * values[i]
        )

    centred = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - (k + 1) / 2
    )
    return total(let(centred, multiply_lagged)) / ((k * k - 1) / 12 * F.sqrt(n_pairs))


def ordinary_text_p_value(token: Column, encoding: Column, min_effect: float) -> Column:
    """Return the p-value of the combined tests under the null hypothesis that the token is ordinary text.

    Ordinary text has non-uniform symbol frequencies, too few character-class transitions, too many vowel/consonant
    transitions, or serial correlation. Its score vector is assumed to lie at least ``min_effect * sqrt(length)`` from
    the origin in these directions.
    """
    name, zero = encoding["name"], F.lit(0.0)
    uniformity_z = F.greatest(uniformity_score(token, encoding), zero)
    letters_z = F.greatest(
        F.when(name.isin(*_LETTERS_ONLY), common_letters_score(token, encoding)), zero
    )
    runs_z = F.greatest(
        runs_score(token, encoding) * F.when(name == _ONE_CASE, 1).otherwise(-1), zero
    )
    serial_z = F.greatest(
        *(F.abs(serial_score(token, encoding, lag)) for lag in (1, 2))
    )
    score_norm = F.sqrt(uniformity_z**2 + letters_z**2 + runs_z**2 + serial_z**2)
    statistic = score_norm - min_effect * F.sqrt(F.length(token))
    return let(statistic, lambda z: 1 / (1 + F.exp(-_normal_logit(z))))


def min_p_value(length: int, min_effect: float) -> float:
    """Return the lower bound of `ordinary_text_p_value` for this token length, reached when all scores are zero."""
    return 1 / (1 + math.exp(-_normal_logit(-min_effect * math.sqrt(length))))


def benjamini_hochberg_threshold(
    p_values: Column, false_discovery_rate: Column | float
) -> Column:
    """Return the largest p-value that is significant under the Benjamini-Hochberg procedure, or null if none is."""

    def find_threshold(sorted_p: Column) -> Column:
        return F.array_max(
            F.filter(
                sorted_p,
                lambda p, i: p * F.size(sorted_p) <= false_discovery_rate * (i + 1),
            )
        )

    return let(F.sort_array(p_values), find_threshold)


def _normal_logit(z: Column | float) -> Column | float:
    """Approximate the log odds of the standard normal CDF, following Page (1977)."""
    return 1.5976 * z + 0.070566 * z**3
