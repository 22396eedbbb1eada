"""Fill-in-the-middle (FIM) transformation: move the middle of a text to the end so that a model learns to infill.

The formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Texts are
split at unit boundaries. The `regex` library captures every repetition of the group in a single match of ``(unit)*``,
so the unit count and both split offsets come from the list of capture end positions.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.array_functions import let
from packhouse.llm.frames import prepare_workers, text_or_empty, with_struct_fields

PLAIN, PSM, SPM = "plain", "psm", "spm"

_HEX_DIGITS_PER_DRAW = 8
# Match possessively in batches of this many units, so the regex engine frees its backtracking state after each batch.
_UNITS_PER_BATCH = 4_096
_SPLIT_POINTS_TYPE = pa.struct(
    [("n", pa.int64()), ("prefix_end", pa.int32()), ("middle_end", pa.int32())]
)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: the percentage of texts to transform, the percentage of those in SPM order, and the sentinels.

    ``unit`` is a regex without capture groups that must match at every position and never match the empty string.
    """

    seed: int = 1
    rate_percent: int = 90
    spm_percent: int = 20
    unit: str = r"[A-Za-z]+|[^A-Za-z]"
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        # Overlapping sentinels could match across a segment/sentinel boundary, making the text impossible to restore.
        has_nested = any(
            inner in outer for inner, outer in itertools.permutations(self.marks, 2)
        )
        suffixes = tuple(
            sentinel[start:]
            for sentinel in self.marks
            for start in range(1, len(sentinel))
        )
        if has_nested or any(sentinel.startswith(suffixes) for sentinel in self.marks):
            raise ValueError(
                f"the marks {self.marks} must not hold or overlap each other"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinels."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply FIM to each full text, adding ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Split points and format are derived from the SHA-256 of the seed and id, so retries and reruns are deterministic.
    A text stays `PLAIN`, with null lengths, if it is not sampled, is empty, or contains a sentinel. Null texts and ids
    are treated as empty, and invalid UTF-8 bytes become U+FFFD. Equal split points give an empty middle.

    No shuffle is needed. Duplicate rows are kept and get identical results, and empty input gives empty output. Other
    columns are preserved unless an output column of the same name overwrites them.
    """
    prepare_workers(docs.sparkSession)
    text = F.make_valid_utf8(text_or_empty(text_col))
    first_draw, second_draw, sample_draw, order_draw = _random_draws(
        config.seed, text_or_empty(id_col)
    )
    has_sentinel = F.greatest(*(text.contains(sentinel) for sentinel in config.marks))
    form = (
        F.when(
            (text == "") | has_sentinel | (sample_draw % 100 >= config.rate_percent),
            PLAIN,
        )
        .when(order_draw % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )

    def apply_fim(inputs: Column) -> Column:
        full_text = inputs["text"]
        form = inputs["form"]
        splits = inputs["cuts"]
        start = splits["prefix_end"]
        end = splits["middle_end"]
        prefix = F.concat(F.lit(config.prefix_mark), F.substring(full_text, 1, start))
        suffix = F.concat(F.lit(config.suffix_mark), F.substr(full_text, end + 1))
        middle = F.concat(
            F.lit(config.middle_mark), F.substring(full_text, start + 1, end - start)
        )
        context = F.when(form == PSM, F.concat(prefix, suffix)).otherwise(
            F.concat(suffix, prefix)
        )
        return F.struct(
            splits["n"].alias("n"),
            form.alias("form"),
            F.when(form != PLAIN, start).cast("long").alias("prefix_chars"),
            F.when(form != PLAIN, end - start).cast("long").alias("middle_chars"),
            F.when(form != PLAIN, F.concat(context, middle))
            .otherwise(full_text)
            .alias("output"),
        )

    splits = _find_split_points(config.unit, text, first_draw, second_draw)
    return with_struct_fields(
        docs,
        let(
            F.struct(text.alias("text"), form.alias("form"), splits.alias("cuts")),
            apply_fim,
        ),
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Invert `fill_in_middle`, reconstructing the original text from only the output and its format."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix_mark, suffix_mark, middle_mark = config.marks
    middle = F.substring_index(output, middle_mark, -1)
    return (
        F.when(
            form == PSM,
            F.concat(
                extract_between(prefix_mark, suffix_mark),
                middle,
                extract_between(suffix_mark, middle_mark),
            ),
        )
        .when(
            form == SPM,
            F.concat(
                extract_between(prefix_mark, middle_mark),
                middle,
                extract_between(suffix_mark, prefix_mark),
            ),
        )
        .otherwise(output)
    )


def _random_draws(seed: int, key: Column) -> Iterator[Column]:
    """Derive four independent pseudorandom unsigned 32-bit integers from the seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    return (
        F.conv(
            F.substring(digest, 1 + _HEX_DIGITS_PER_DRAW * i, _HEX_DIGITS_PER_DRAW),
            16,
            10,
        ).cast("long")
        for i in range(4)
    )


def _find_split_points(
    unit: str, text: Column, first_draw: Column, second_draw: Column
) -> Column:
    """Return the unit count and the code point offsets of the two sampled unit boundaries, in ascending order."""

    @F.arrow_udf("n long, prefix_end int, middle_end int")
    def find_splits(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        units_regex = regex.compile(f"(?:({unit}){{1,{_UNITS_PER_BATCH}}}+)*+")
        rows = zip(texts.to_pylist(), first_draws.to_pylist(), second_draws.to_pylist())
        return pa.array(
            [_compute_split_offsets(units_regex, *row) for row in rows],
            _SPLIT_POINTS_TYPE,
        )

    return find_splits(text, first_draw, second_draw)


def _compute_split_offsets(
    units_regex: regex.Pattern, text: str, *draws: int
) -> tuple[int, int, int]:
    match = units_regex.fullmatch(text)
    if match is None:
        raise ValueError(
            f"{units_regex.pattern!r} does not cover every character of a text"
        )
    unit_ends = match.ends(1)
    boundaries = sorted(draw % (len(unit_ends) + 1) for draw in draws)
    return len(unit_ends), *(
        unit_ends[boundary - 1] if boundary else 0 for boundary in boundaries
    )
