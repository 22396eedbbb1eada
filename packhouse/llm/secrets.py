"""Detect and redact secrets in documents using only Spark SQL functions, with no shuffle.

Three base regex patterns match known secret formats. Tokens are also run through a set of randomness tests, with the
false discovery rate controlled per document. Both the full token and its separator-delimited substrings are tested,
each under its own inferred encoding, so a key in a URL or after a prefix is detected as reliably as a standalone key.
"""

import itertools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm import randomness
from packhouse.llm.array_functions import let, running, total
from packhouse.llm.frames import column, text_or_empty, with_struct_fields

# The order of these kinds breaks ties between spans with the same start offset.
BASE_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
RANDOM_KIND = "random"

_MIN_ASSIGNED_CHARS = 8
_SECRET_KINDS = (*BASE_PATTERNS, RANDOM_KIND)
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_ENCODED_CHARS = ("[A-Za-z0-9+/]", "[A-Za-z0-9_-]")
_ALPHANUMERIC = "[A-Za-z0-9]"
# Text that can surround a key without being part of it: numbers and lowercase, uppercase or capitalised words.
_PLAIN_TOKEN_PATTERN = r"\A(?:[^A-Za-z]*|[^0-9a-z]*|[A-Z]?[^0-9A-Z]*)\z"


@dataclass(frozen=True)
class RandomnessTestConfig:
    """Randomness test settings: minimum effect size of ordinary text, false discovery rate and typical key length.

    Short ordinary tokens are more common than long ones, so each character below ``key_chars`` halves a test's weight
    in the procedure of Genovese et al., "False Discovery Control with p-Value Weighting" (2006).
    """

    min_effect: float = 0.85
    false_discovery_rate: float = 0.05
    key_chars: int = 20

    def weight(self, length: Column) -> Column:
        """Return the p-value weight for a token of the given length."""
        return F.pow(2.0, F.least(length - self.key_chars, F.lit(0)))

    @property
    def min_chars(self) -> int:
        """The minimum token length that can reach significance. Shorter tokens do not need to be tested."""

        def is_detectable(length: int) -> bool:
            weight = 2.0 ** min(length - self.key_chars, 0)
            return (
                randomness.min_p_value(length, self.min_effect)
                <= weight * self.false_discovery_rate
            )

        return next(filter(is_detectable, itertools.count(3)))


def find_secrets(
    docs: DataFrame,
    config: RandomnessTestConfig = RandomnessTestConfig(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of spans with ``kind``, ``start`` and exclusive ``end`` (zero-based code point offsets).

    The full text is scanned. Spans are sorted by start, then kind, and spans of the same kind never overlap. A token
    contained in a base span is not reported again as `RANDOM_KIND`. Tokens with no letters are not reported as random
    either, because ordinary numbers are as random as keys. Null or empty text yields no spans. Rows are processed
    independently, so duplicates are preserved with identical results and empty input gives empty output. An existing
    ``secrets`` column is overwritten; all other columns are preserved.
    """

    def to_output_span(span: Column) -> Column:
        kind = F.lit(list(_SECRET_KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return docs.withColumn(
        "secrets",
        F.transform(
            _find_spans(text_or_empty(text_col), config, in_bytes=False), to_output_span
        ),
    )


def redact_secrets(
    docs: DataFrame,
    config: RandomnessTestConfig = RandomnessTestConfig(),
    *,
    text_col: str = "text",
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans detected by `find_secrets`, merging overlaps. All other text, including nulls, is unchanged."""
    text = column(text_col)

    # Slice by byte offset so that the cost of a substring does not grow with its position in the text.
    def replace_spans(spans: Column, text_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(replacement)),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""),
            slice_text(F.array_max(max_ends), F.length(text_bytes)),
        )

    def redact(spans: Column) -> Column:
        max_ends = running(spans["end"], lambda acc, x: F.greatest(acc, x))
        redacted = let(
            text.cast("binary"),
            lambda text_bytes: let(
                max_ends, lambda ends: replace_spans(spans, text_bytes, ends)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        text_col,
        let(_find_spans(text_or_empty(text_col), config, in_bytes=True), redact),
    )


def summarize_secrets(secrets_df: DataFrame) -> DataFrame:
    """Add span counts per kind, all ``spans`` formatted as ``kind:start:end``, and a SHA-256 of the base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(
        format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)), 256
    )
    summary_cols = (
        *map(count_spans, BASE_PATTERNS),
        digest.alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
    return with_struct_fields(
        secrets_df, F.struct(*summary_cols, count_spans(RANDOM_KIND))
    )


def _find_spans(
    text: Column, config: RandomnessTestConfig, *, in_bytes: bool
) -> Column:
    """Return all secret spans in sorted order, with each kind encoded as an index into `_SECRET_KINDS`."""

    def find_matches(kind: str, pattern: str) -> Column:
        return _find_pattern_spans(text, pattern, _SECRET_KINDS.index(kind), in_bytes)

    def has_min_value_length(span: Column) -> Column:
        return (
            F.length(F.regexp_extract(span["token"], BASE_PATTERNS["assign"], 2))
            >= _MIN_ASSIGNED_CHARS
        )

    assign_spans, *other_spans = (
        find_matches(kind, pattern) for kind, pattern in BASE_PATTERNS.items()
    )
    candidates = F.transform(
        find_matches(RANDOM_KIND, _long_run_pattern(_TOKEN_CHAR, config)),
        lambda span: _extract_key_candidates(span, config),
    )
    spans = F.sort_array(
        F.concat(
            F.filter(assign_spans, has_min_value_length),
            *other_spans,
            _merge_overlapping_spans(
                _filter_significant_candidates(candidates, config)
            ),
        )
    )

    def drop_contained_random_spans(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                return (
                    (span["kind"] != _SECRET_KINDS.index(RANDOM_KIND))
                    | (index == 0)
                    | (span["end"] > F.get(max_ends, index - 1))
                )

            return F.filter(sorted_spans, should_keep)

        return let(
            running(sorted_spans["end"], lambda acc, x: F.greatest(acc, x)),
            filter_spans,
        )

    return let(spans, drop_contained_random_spans)


def _find_pattern_spans(
    text: Column, pattern: str, kind: int, in_bytes: bool
) -> Column:
    """Return a pattern's leftmost matches as spans, with offsets derived from cumulative match and gap lengths."""
    length = F.octet_length if in_bytes else F.length

    def locate_matches(tokens: Column) -> Column:
        gaps = F.slice(
            F.when(F.size(tokens) > 0, F.split(text, pattern)).otherwise(tokens),
            1,
            F.size(tokens),
        )
        strides = F.zip_with(
            gaps, tokens, lambda gap, token: (length(gap) + length(token)).cast("long")
        )

        def build_span(token: Column, end: Column) -> Column:
            return _span_struct(end - length(token), kind, end, token)

        return F.zip_with(tokens, running(strides, operator.add), build_span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _span_struct(start: Column, kind: int, end: Column, token: Column) -> Column:
    return F.struct(
        start.alias("start"),
        F.lit(kind).alias("kind"),
        end.alias("end"),
        token.alias("token"),
    )


def _long_run_pattern(char_class: str, config: RandomnessTestConfig) -> str:
    return f"(?<!{char_class}){char_class}{{{config.min_chars},}}"


def _extract_key_candidates(span: Column, config: RandomnessTestConfig) -> Column:
    """Return a token's distinct key candidates: its long base64, base64url and alphanumeric runs.

    A token that mixes base64 and base64url symbols is not itself such a run. It is added as a candidate too, unless
    removing the runs of one encoding leaves only plain words.
    """
    token = span["token"]
    kind = _SECRET_KINDS.index(RANDOM_KIND)
    encoding_patterns = [
        _long_run_pattern(char_class, config) for char_class in _ENCODED_CHARS
    ]

    # Tokens are ASCII, so byte and code point offsets within a token are identical.
    def to_absolute_span(run: Column) -> Column:
        return _span_struct(
            span["start"] + run["start"], kind, span["start"] + run["end"], run["token"]
        )

    def deduplicate(sorted_runs: Column) -> Column:
        return F.filter(
            sorted_runs,
            lambda run, index: ~run.eqNullSafe(F.get(sorted_runs, index - 1)),
        )

    matches = (
        _find_pattern_spans(token, pattern, kind, in_bytes=True)
        for pattern in (*encoding_patterns, _long_run_pattern(_ALPHANUMERIC, config))
    )
    runs = let(F.sort_array(F.concat(*matches)), deduplicate)
    remainder_is_plain = operator.or_(
        *(
            F.regexp_replace(token, pattern, "").rlike(_PLAIN_TOKEN_PATTERN)
            for pattern in encoding_patterns
        )
    )
    parts = F.concat(
        F.transform(runs, to_absolute_span),
        F.filter(F.array(span), lambda _: ~remainder_is_plain),
    )
    candidates = F.when(token.rlike(rf"\A{_ALPHANUMERIC}+\z"), F.array(span)).otherwise(
        parts
    )
    return F.filter(candidates, lambda candidate: candidate["token"].rlike("[A-Za-z]"))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Sort `RANDOM_KIND` spans and merge those that overlap. The returned spans have an empty ``token``."""

    def merge_intervals(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, index: (index == 0) | (start >= F.get(max_ends, index - 1)),
        )
        merged_ends = F.filter(
            max_ends,
            lambda end, index: F.coalesce(F.get(starts, index + 1), end) >= end,
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: _span_struct(
                start, _SECRET_KINDS.index(RANDOM_KIND), end, F.lit("")
            ),
        )

    def merge_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = running(sorted_spans["end"], lambda acc, x: F.greatest(acc, x))
        return let(
            sorted_spans["start"],
            lambda starts: let(max_ends, lambda ends: merge_intervals(starts, ends)),
        )

    return let(F.sort_array(spans), merge_sorted_spans)


def _filter_significant_candidates(
    candidates_by_token: Column, config: RandomnessTestConfig
) -> Column:
    """Return the candidates that reject the "ordinary text" null hypothesis at the per-document false discovery rate.

    Each token counts as one test, using its lowest weighted p-value, so a prefix does not penalise a key. For a
    significant token, every candidate that would be significant on its own is returned, so the full key is covered
    even if a substring has a lower p-value.
    """

    def score_candidate(span: Column) -> Column:
        def compute_p_value(encoding: Column) -> Column:
            return randomness.ordinary_text_p_value(
                span["token"], encoding, config.min_effect
            )

        weight = config.weight(F.length(span["token"]))
        weighted_p = (
            let(randomness.infer_encoding(span["token"]), compute_p_value) / weight
        )
        return F.struct(
            weighted_p.alias("p"), weight.alias("weight"), span.alias("span")
        )

    def compute_threshold(best_results: Column) -> Column:
        # Normalise weights to a mean of 1. The sum is floored at 1 so that a single short token never gets full weight.
        mean_weight = F.greatest(
            total(best_results["weight"]), F.lit(1.0)
        ) / F.greatest(F.size(best_results), F.lit(1))
        scaled_fdr = config.false_discovery_rate / mean_weight
        return let(
            scaled_fdr,
            lambda fdr: randomness.benjamini_hochberg_threshold(best_results["p"], fdr),
        )

    def select_significant_spans(results_by_token: Column) -> Column:
        def apply_threshold(threshold: Column) -> Column:
            significant_tokens = F.filter(
                results_by_token, lambda results: F.array_min(results["p"]) <= threshold
            )
            return F.filter(
                F.flatten(significant_tokens),
                lambda result: result["p"] <= config.false_discovery_rate,
            )

        return let(
            let(
                F.array_compact(
                    F.transform(results_by_token, lambda results: F.array_min(results))
                ),
                compute_threshold,
            ),
            apply_threshold,
        )["span"]

    return let(
        F.transform(
            candidates_by_token,
            lambda candidates: F.transform(candidates, score_candidate),
        ),
        select_significant_spans,
    )
