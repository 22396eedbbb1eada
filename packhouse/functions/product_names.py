"""Normalise and tokenise product names from forms, baskets and grower lots for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.functions import ColumnOrName
from packhouse.functions.cells import normalise_text

# Offer details that do not identify the product: a promotion marker, or a price left in the label.
_PROMOTION = r"promo(?:ç|c\p{M}?)(?:ã|a\p{M}?)o\b"
_OFFER = rf"(?isu) - {_PROMOTION}.*|\b{_PROMOTION}|(?:\p{{Pd}} ?)?R\$.*"
# Possible remarks: marketing words, and text in parentheses (even unclosed), in quotes, or after a newline or dash.
_MARKETING_WORD = "extra|especial|novidade|oferta|selecionad[ao]s?"
_REMARK = rf"""(?is)\b(?:{_MARKETING_WORD})\b|\([^)]*+\)*+|"[^"]*+"|\n.*| - .*"""
_LINKING_WORD = r"\bd[aeo]s?\b"

# Generic seller phrases, as normalised by `tokenise_name`: marketing, freshness, growing method and availability.
REMARK_PHRASES = (
    _MARKETING_WORD,
    "dia|hoje|semana|epoca|estacao|fresc[ao]|fresquinh[ao]|(?:colheita|safra)(?: nova)?|colhid[ao](?: no)?",
    "sem (?:veneno|agrotoxico)",
    "lote|sob encomenda|(?:ultima|pouca) unidade",
)

# Portuguese plural suffixes and their singular replacements, applied in order.
_PLURALS = {"[ao]es": "ao", "ns": "m", "(?<=[aeiou][rz])es": "", "(?<=[a-z]{3})s": ""}


def singularise(text: Column) -> Column:
    """Convert plural words in normalised text to their singular form."""
    for plural_suffix, singular_suffix in _PLURALS.items():
        text = F.regexp_replace(text, rf"{plural_suffix}\b", singular_suffix)
    return text


def strip_offer(name: ColumnOrName) -> Column:
    """Remove any promotion marker or price from the name."""
    return F.trim(F.regexp_replace(name, _OFFER, ""))


def tokenise_name(name: ColumnOrName) -> Column:
    """Split a name into lowercase singular tokens, dropping accents, punctuation and linking words."""
    normalised = F.regexp_replace(
        F.regexp_replace(normalise_text(strip_offer(name)), r"\p{M}", ""),
        _LINKING_WORD,
        "",
    )
    return F.regexp_extract_all(
        singularise(normalised), F.lit(r"\p{L}+|\d+(?:[.,/]\d+)?"), 0
    )


def name_key(name: ColumnOrName) -> Column:
    """Return a match key shared by variants like ``couve-flor`` and ``couveflor``, or null if there are no tokens."""
    return F.nullif(F.array_join(tokenise_name(name), ""), F.lit(""))


def strip_remarks(name: ColumnOrName) -> Column:
    """Remove remarks such as ``(sem veneno)`` or ``"do dia"`` from the name."""
    return F.regexp_replace(name, _REMARK, " ")


def short_name(name: Column) -> Column:
    """The wording up to its first linking word, which leaves ``Rapadura`` of ``Rapadura da Serra``."""
    return F.regexp_replace(name, f"(?is){_LINKING_WORD}.*", "")
